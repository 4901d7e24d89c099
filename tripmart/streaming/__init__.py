"""Structured Streaming versions of the bronze ingest and the fact load."""
