"""Structured Streaming jobs over append-only tables."""
