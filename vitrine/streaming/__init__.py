"""Structured Streaming jobs.

Each ``*_writer`` takes streams ordered by arrival time and returns a writer that only needs a trigger and
``start()``. Results are independent of micro-batch boundaries and query restarts.
"""
