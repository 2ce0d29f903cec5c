"""Recorded tables replayed through the streaming jobs."""
