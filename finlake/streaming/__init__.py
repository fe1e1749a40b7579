"""Structured Streaming jobs over payload feeds arriving as files."""
