"""Structured Streaming versions of the report over arriving landing files."""
