"""Brute-force Python reference implementations. They share no logic with the library jobs they cross-check."""
