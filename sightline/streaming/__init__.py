"""Structured Streaming forms of the deduplication, counts, ranking and alerts."""
