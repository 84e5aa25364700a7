"""Structured Streaming jobs over arriving download rows and files."""
