"""Structured Streaming jobs over the trip and enriched topics."""
