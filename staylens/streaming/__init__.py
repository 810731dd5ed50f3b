"""Structured Streaming jobs that read scoring records from a landing folder."""
