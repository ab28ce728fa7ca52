"""Structured Streaming jobs that incrementally update graph tables with exactly-once semantics."""
