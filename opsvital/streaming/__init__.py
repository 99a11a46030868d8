"""Structured Streaming versions of the diagnostic, statement and run summaries."""
