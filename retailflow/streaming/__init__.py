"""Structured Streaming jobs over landing folders of point-of-sale files."""
