"""Structured Streaming jobs over the document log."""
