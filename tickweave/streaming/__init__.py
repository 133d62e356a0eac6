"""Structured Streaming jobs: the whole job on streams and continuous feed ingestion."""
