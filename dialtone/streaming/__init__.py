"""Structured Streaming jobs over the incoming call feed."""
