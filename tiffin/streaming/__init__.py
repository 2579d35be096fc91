"""Structured Streaming jobs that keep running tables up to date."""
