"""The user registry."""
