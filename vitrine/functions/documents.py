"""Strict JSON parsing and editing on the VARIANT type."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    lit,
    ltrim,
    map_filter,
    map_from_arrays,
    map_zip_with,
    octet_length,
    size,
    to_variant_object,
    try_parse_json,
    try_variant_get,
    when,
)

from vitrine.functions.arrays import let

_OBJECT = "map<string, variant>"
_LIST = "array<variant>"


def parse_json_object(spark: SparkSession, text: Column) -> Column:
    """Parse ``text`` as a variant, returning null unless the entire string is one valid JSON object.

    Spark's parser stops after the first value and ignores the rest. To detect trailing content, the text is
    wrapped in an array with its own length as a sentinel, which must parse as the second and last element.

    For duplicate keys, the last value is kept. Spark only supports this through a session config that it reads
    at execution time, so this function enables the config and leaves it enabled.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    length = octet_length(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), length.cast("string"), lit("]"))
    )

    def unwrap(values: Column) -> Column:
        is_single_value = (try_variant_get(values, "$[1]", "int") == length) & member(
            values, "$[2]"
        ).isNull()
        return when(is_single_value, member(values, "$[0]"))

    return when(ltrim(text, lit(" \t\r\n")).startswith("{"), let(wrapped, unwrap))


def json_path(*steps: str | int) -> str:
    """Build a JSON path from object keys and array indices."""
    return "$" + "".join(
        f"[{step}]" if isinstance(step, int) else f'["{step}"]' for step in steps
    )


def member(value: Column, path: str) -> Column:
    """Return the variant at ``path``, or null if the path does not exist."""
    return try_variant_get(value, path, "variant")


def members(value: Column, path: str = "$") -> Column:
    """Return the object at ``path`` as a map of variants, or null if it is missing or not an object."""
    return try_variant_get(value, path, _OBJECT)


def update_fields(
    value: Column, updates: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Set each field named in the ``updates`` map to ``merge(old value, update)``.

    A field is left unchanged if ``merge`` returns null. A non-object value is treated as an empty object.
    """
    current = coalesce(members(value), create_map().cast(_OBJECT))
    merged = map_zip_with(
        current,
        updates,
        lambda _, old, update: coalesce(
            when(update.isNotNull(), merge(old, update)), old
        ),
    )
    return let(
        map_filter(merged, lambda _, item: item.isNotNull()),
        lambda result: when(size(result) > 0, to_variant_object(result)).otherwise(
            value
        ),
    )


def with_fields(value: Column, updates: Mapping[str, Column]) -> Column:
    """Add or overwrite the object's fields with the variants in ``updates``."""
    return update_fields(
        value,
        map_from_arrays(lit(list(updates)), array(*updates.values())),
        lambda _, new: new,
    )


def replace_first(values: Column, replacement: Column) -> Column:
    """Replace the first element of a variant array. A non-array value is treated as an empty array."""
    tail = F.filter(try_variant_get(values, "$", _LIST), lambda _, index: index > 0)
    return to_variant_object(
        concat(array(replacement), coalesce(tail, array().cast(_LIST)))
    )
