"""Structured Streaming jobs over arriving listing rows."""
