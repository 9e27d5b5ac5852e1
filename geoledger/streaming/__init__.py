"""Structured Streaming jobs over raw occurrence files arriving in a landing folder."""
