"""Shared test helpers: test data builders, brute-force reference implementations and assertions."""
