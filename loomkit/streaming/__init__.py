"""Structured Streaming jobs over the market feed."""
