"""Structured Streaming ingest, running counts and upserts over the feeds."""
