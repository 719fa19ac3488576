"""Structured Streaming jobs over landed wage lines."""
