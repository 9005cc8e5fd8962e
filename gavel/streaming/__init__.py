"""Structured Streaming jobs over extract rows arriving as files."""
