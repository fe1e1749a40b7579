"""Decoders for raw payload tables, and scans of stored tables."""
