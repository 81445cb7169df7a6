"""Structured Streaming jobs over arriving packet log files."""
