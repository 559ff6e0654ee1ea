"""Structured Streaming jobs over arriving encounter extracts."""
