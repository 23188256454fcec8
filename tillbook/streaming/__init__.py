"""Structured Streaming jobs: feed ingestion and incrementally maintained outputs."""
