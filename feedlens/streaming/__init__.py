"""Structured Streaming jobs over the ratings and raw rating lines."""
