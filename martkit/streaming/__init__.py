"""Structured Streaming jobs over order lines."""
