"""Structured Streaming versions of the ingest, silver and reporting steps."""
