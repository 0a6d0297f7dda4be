"""Structured Streaming jobs over message files."""
