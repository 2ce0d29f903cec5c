"""Helpers for building array expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    get,
    lit,
    sequence,
    transform,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), body)[0]


def name_at_index(index: Column, names: Sequence[str]) -> Column:
    """Return the name at a zero-based index, or null if the index is null or out of range."""
    return get(lit(list(names)), index)


def one_hot(label: Column, num_classes: int = 10) -> Column:
    """One-hot encode the label as an array with 1 at its index and 0 elsewhere."""
    return transform(
        sequence(lit(0), lit(num_classes - 1)),
        lambda index: (index == label).cast("int"),
    )


def array_sum(values: Column) -> Column:
    """Sum a numeric array in double precision."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two dense vectors in double precision."""
    return array_sum(zip_with(left, right, lambda a, b: a.cast("double") * b))
