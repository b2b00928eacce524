"""Read-only reports on the usage feed."""
