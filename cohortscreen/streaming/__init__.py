"""Structured Streaming jobs over the arrivals feed."""
