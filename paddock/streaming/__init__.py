"""Structured Streaming jobs over the timing and results feeds."""
