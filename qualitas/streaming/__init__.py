"""Structured Streaming jobs over message feeds."""
