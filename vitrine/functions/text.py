"""Column expressions for tokenization, list handling and strict numeric parsing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    concat,
    lit,
    map_from_arrays,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    trim,
    try_element_at,
    when,
)

from vitrine.vocabulary import STYLE_SPELLINGS

# Placeholders that catalog files use for missing values.
NULL_PLACEHOLDERS = ("", "-1")

_INTEGER = r"\A[+-]?[0-9]+\z"
_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def null_if_placeholder(text: Column) -> Column:
    """Replace missing-value placeholders with null."""
    return when(~text.isin(*NULL_PLACEHOLDERS), text)


def strip_bom(text: Column) -> Column:
    """Remove a leading byte order mark, if present."""
    return when(text.startswith("\N{BYTE ORDER MARK}"), substr(text, lit(2))).otherwise(
        text
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), value)


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits as an integer; null for anything else, including whitespace and overflow."""
    return when(text.rlike(_INTEGER), text.try_cast(data_type))


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double. A plain cast would also accept ``1d`` or ``NaN``."""
    return when(text.rlike(_NUMBER), finite_or_null(text.try_cast("double")))


def build_tokens(*cols: Column | str) -> Column:
    """Split the columns on spaces into one token array, keeping order and empty tokens; null if any column is null."""
    return concat(*(split(col, " ") for col in cols))


def split_list(text: Column, strip_spaces: bool = False) -> Column:
    """Split a comma-separated list into an array, dropping empty elements."""
    if strip_spaces:
        text = replace(text, lit(" "))
    return array_remove(split(text, ","), "")


def normalize_styles(
    text: Column, spellings: Mapping[str, str] = STYLE_SPELLINGS
) -> Column:
    """Trim each style in a comma-separated list and map it to its canonical spelling. Unmapped styles pass through."""
    spelling_map = map_from_arrays(
        lit(list(spellings)).cast("array<string>"),
        lit(list(spellings.values())).cast("array<string>"),
    )
    styles = transform(
        split(text, ","),
        lambda style: coalesce(try_element_at(spelling_map, trim(style)), trim(style)),
    )
    return array_join(array_remove(styles, ""), ",")


def extract_quoted_values(text: Column) -> Column:
    """Extract single-quoted substrings, pairing quotes from left to right within each line."""
    return regexp_extract_all(text, lit(r"'([^'\n]*)'"))


def parse_list_literal(text: Column) -> Column:
    """Parse a list literal such as ``['a', 'b']`` into an array. Other non-null text becomes a one-element array."""
    is_list = text.rlike(r"\A\[ *(?:'[^']*+'(?: *, *'[^']*+')*+)? *\]\z")
    return when(is_list, extract_quoted_values(text)).when(
        text.isNotNull(), array(text)
    )


def format_list_literal(values: Column) -> Column:
    """Format an array as a list literal; the inverse of :func:`parse_list_literal`."""
    formatted = concat(lit("['"), array_join(values, "', '"), lit("']"))
    return when(size(values) == 0, "[]").otherwise(formatted)
