"""Readers and writers for the feed's formats: usage files, landing areas, tables, summary text."""
