"""Structured Streaming jobs over the contact feed."""
