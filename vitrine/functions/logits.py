"""Column expressions for classifier logits. Ties are broken by the lowest class index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    exp,
    get,
    lit,
    log,
    sort_array,
    struct,
    transform,
)

from vitrine.functions.arrays import let


def best_class(logits: Column) -> Column:
    """Return the zero-based index of the maximum logit (argmax)."""
    return (array_position(logits, array_max(logits)) - 1).cast("int")


def ranked_classes(logits: Column) -> Column:
    """Return all class indices sorted by descending logit."""
    sort_keys = transform(
        logits,
        lambda logit, index: struct((-logit).alias("order"), index.alias("index")),
    )
    return sort_array(sort_keys)["index"]


def _softmax_denominator(logits: Column) -> Column:
    """Compute the softmax denominator, subtracting the maximum logit so that ``exp`` does not overflow."""
    return let(
        array_max(logits).cast("double"),
        lambda max_logit: aggregate(
            logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
        ),
    )


def best_probability(logits: Column) -> Column:
    """Return the softmax probability of the predicted class."""
    return 1.0 / _softmax_denominator(logits)


def cross_entropy(logits: Column, label: Column) -> Column:
    """Compute the cross-entropy loss: the negative log of the label's softmax probability."""
    return log(_softmax_denominator(logits)) + (
        array_max(logits).cast("double") - get(logits, label)
    )
