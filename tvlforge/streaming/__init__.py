"""Incremental ingest with Structured Streaming: fold landed rows into the facts as they arrive."""
