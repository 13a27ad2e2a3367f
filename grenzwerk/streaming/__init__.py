"""Structured Streaming versions of the link, bridge and enrichment jobs."""
