"""Structured Streaming versions of the ingest, counting, closest-relative and report jobs."""
