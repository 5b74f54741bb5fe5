"""Structured Streaming jobs over landing folders of review lines."""
