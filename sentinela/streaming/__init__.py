"""Structured Streaming jobs: continuous ingest, enrichment and live counts."""
