"""Distributed quickselect: find the k-th smallest key of a DataFrame without a full sort or shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, struct, xxhash64

from vitrine.llm.frames import checkpoint_with_metrics


def kth_key(
    df: DataFrame, columns: Sequence[str], k: int, n_pivots: int = 32, seed: int = 0
) -> Column:
    """Return the ``k``-th smallest (1-based) struct of the integer ``columns``, as a literal for use in comparisons.

    Each iteration samples random pivots from the remaining candidate keys and counts exactly how many keys are less
    than and equal to each. Either a pivot is the result, or the candidates are narrowed to the keys between two
    adjacent pivots. Only pivots and counts are collected to the driver. Keys may repeat but must not contain nulls.
    """
    key = struct(*columns)
    candidates = df.select(*(col(name).cast("bigint") for name in columns))
    for iteration in count():
        pivot_rows = sorted(
            set(
                candidates.orderBy(xxhash64(lit(seed), lit(iteration), *columns)).take(
                    n_pivots
                )
            )
        )
        if not pivot_rows:
            raise ValueError("k must lie between 1 and the number of rows")
        pivots = [
            expr(
                f"struct({', '.join(f'{value}L AS `{name}`' for name, value in zip(columns, row, strict=True))})"
            )
            for row in pivot_rows
        ]
        candidates, counts = checkpoint_with_metrics(
            candidates,
            **{f"below{i}": count_if(key < pivot) for i, pivot in enumerate(pivots)},
            **{f"equal{i}": count_if(key == pivot) for i, pivot in enumerate(pivots)},
        )
        n_skipped = 0
        lower_filter = lit(True)
        upper_filter = lit(True)
        for i, pivot in enumerate(pivots):
            if k <= counts[f"below{i}"]:
                upper_filter = key < pivot
                break
            n_skipped = counts[f"below{i}"] + counts[f"equal{i}"]
            lower_filter = key > pivot
            if k <= n_skipped:
                return pivot
        candidates = candidates.filter(lower_filter & upper_filter)
        k = k - n_skipped
