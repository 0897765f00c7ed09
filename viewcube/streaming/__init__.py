"""Incremental chart ingestion with Structured Streaming."""
