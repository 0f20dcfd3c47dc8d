"""Operators that prepare text for training language models, on whole document tables."""
