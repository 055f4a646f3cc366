"""Structured Streaming table writes with exactly-once semantics for each micro-batch."""
