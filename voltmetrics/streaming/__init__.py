"""Structured Streaming jobs over the reading and incident feeds."""
