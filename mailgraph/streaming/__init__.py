"""Structured Streaming jobs over the stored message table."""
