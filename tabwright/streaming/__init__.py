"""Streaming file ingestion with exactly-once processing across restarts."""
