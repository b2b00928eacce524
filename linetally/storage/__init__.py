"""Idempotent table writes and shared scratch storage for intermediate results."""
