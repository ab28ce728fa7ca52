"""Scalable query patterns: staged tables, skew-safe joins, tiled pair generation and distributed ranking."""
