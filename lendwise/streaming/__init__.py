"""Structured Streaming jobs over landing files of loan records."""
