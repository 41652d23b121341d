"""Structured Streaming jobs: incremental upload ingestion and request scoring."""
