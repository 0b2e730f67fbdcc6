"""Structured Streaming jobs: incremental ingest and running driver totals."""
