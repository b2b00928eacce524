"""Structured Streaming jobs. Each run processes the available data, updates its table and stops."""
