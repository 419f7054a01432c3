"""Structured Streaming jobs over captured event feeds."""
