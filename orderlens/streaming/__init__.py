"""Structured Streaming jobs over files landing in an inbox folder."""
