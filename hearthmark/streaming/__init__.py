"""Structured Streaming jobs that incrementally update the typed and serving tables."""
