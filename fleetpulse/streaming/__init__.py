"""Structured Streaming queries over topic streams and the archive."""
