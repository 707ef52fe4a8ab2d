"""Structured Streaming front ends of the load and ingest jobs."""
