"""Structured Streaming jobs over arriving collector records and captured output files."""
