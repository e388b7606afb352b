"""Structured Streaming jobs over a topic of report messages."""
