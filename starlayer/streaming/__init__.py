"""Structured Streaming jobs over arriving match result files."""
