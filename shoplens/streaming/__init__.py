"""Structured Streaming versions of the event-log aggregates and the CSV ingest."""
