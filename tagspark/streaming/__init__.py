"""Structured Streaming jobs: the incrementally maintained tag index."""
