"""Idempotent batch jobs that write files or update tables."""
