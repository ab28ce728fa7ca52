"""Readers and writers for input tables, edge-list files, job outputs and incrementally maintained tables."""
