"""Readers for the engine's tables and the raw post source."""
