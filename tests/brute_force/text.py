"""Helpers for parsing numbers, JSON and text files."""

import json
import math
import re


def integer(text, bits=32):
    if (
        text is not None
        and re.fullmatch(r"[+-]?[0-9]+", text)
        and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)
    ):
        return int(text)
    return None


def number(text):
    if (
        text is not None
        and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
        and math.isfinite(float(text))
    ):
        return float(text)
    return None


def parse_json(text, expected_type):
    """Parse ``text`` as JSON, returning None if it is invalid or not of ``expected_type``."""
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, expected_type) else None


def files(data, pattern):
    """Return ``(path, text)`` for each file matching ``pattern``, where ``*`` matches within one path segment."""
    regex = re.escape(pattern).replace(r"\*", "[^/]*")
    return [
        (row["path"], row["content"].decode(errors="replace"))
        for row in data.rows("dataset_files")
        if re.fullmatch(regex, row["path"])
    ]


def lines(text):
    """Return ``(line number, line)`` pairs for all lines, numbered from 1."""
    return list(enumerate(re.split(r"\r?\n", text), 1))
