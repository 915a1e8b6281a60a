"""Structured Streaming jobs over recipe lines."""
