"""Structured Streaming ingest of the history feed."""
