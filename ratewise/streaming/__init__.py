"""Structured Streaming jobs over the rating feed and delivered files."""
