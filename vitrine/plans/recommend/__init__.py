"""Recommendations for outfit requests."""
