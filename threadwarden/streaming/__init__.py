"""Structured Streaming jobs that score, monitor and report on comments as they arrive."""
