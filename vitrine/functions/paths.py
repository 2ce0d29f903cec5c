"""Column expressions for parsing and matching relative, slash-separated paths."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    md5,
    regexp_extract,
    split_part,
    substring_index,
)


def matches_glob(path: Column, pattern: str) -> Column:
    """Return whether the path matches a glob; ``*`` matches within one path segment and ``**`` across segments.

    The literal prefix is a separate predicate so that Parquet can use it to skip row groups.
    """
    regex = re.escape(pattern).replace(r"\*\*", ".*").replace(r"\*", "[^/]*")
    return path.startswith(pattern.partition("*")[0]) & path.rlike(rf"(?s)\A{regex}\z")


def folder_at(path: Column, depth: int) -> Column:
    """Return the folder name at the zero-based ``depth``."""
    return split_part(path, lit("/"), lit(depth + 1))


def file_name(path: Column) -> Column:
    """Return the last path segment."""
    return substring_index(path, "/", -1)


def file_stem(path: Column) -> Column:
    """Return the file name up to its first dot."""
    return substring_index(file_name(path), ".", 1)


def file_extension(path: Column) -> Column:
    """Return the extension after the file name's last dot, or an empty string if there is no dot."""
    return regexp_extract(path, r"\.([^./]*)\z", 1)


def asset_path(folder: str, key: Column, extension: str = "png") -> Column:
    """Build a deterministic storage path, unique per key, from the key's MD5 hash."""
    return concat(lit(folder), md5(key.cast("string")), lit(f".{extension}"))
