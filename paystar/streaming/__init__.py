"""Structured Streaming jobs that keep results current as payments arrive."""
