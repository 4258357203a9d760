"""Structured Streaming jobs, from feed ingestion to live alerts."""
