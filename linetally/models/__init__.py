"""Models trained on the usage history."""
