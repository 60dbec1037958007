"""Structured Streaming jobs over the action log, landing files and ratings."""
