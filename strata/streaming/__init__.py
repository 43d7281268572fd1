"""Structured Streaming jobs over arriving order lines and customer records."""
