"""Structured Streaming jobs with exactly-once, keyed upserts."""
