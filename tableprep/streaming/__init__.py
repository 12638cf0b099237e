"""Structured Streaming jobs with exactly-once semantics across restarts."""
