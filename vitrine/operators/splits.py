"""Train/validation/test splits, folds and batches with exact sizes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bround, col, expr, floor, lit, when

from vitrine.functions.randomness import DEFAULT_SEED, random_key
from vitrine.operators.ranking import Order, number_rows


def _assign_splits(
    numbered: DataFrame, test: float, valid: float, round_fn: Callable[[Column], Column]
) -> DataFrame:
    """Assign numbered rows to the test, validation and train splits, in that order.

    ``valid`` is a fraction of the non-test rows. Decimal arithmetic keeps the sizes exact.
    """
    position = col("position")
    total = col("total")
    test_end = round_fn(total * lit(Decimal(str(test)))).cast("long")
    valid_end = test_end + round_fn((total - test_end) * lit(Decimal(str(valid)))).cast(
        "long"
    )
    in_test = position < test_end
    in_valid = position < valid_end
    return numbered.withColumns(
        {
            "split": when(in_test, "test").when(in_valid, "valid").otherwise("train"),
            "split_index": position
            - when(in_test, 0).when(in_valid, test_end).otherwise(valid_end),
        }
    ).drop("position", "total")


def positional_split(
    df: DataFrame,
    order: Order,
    by: Sequence[str] = (),
    test: float = 0.3,
    valid: float = 0.2,
) -> DataFrame:
    """Add ``split`` and ``split_index`` by row position. Split sizes use half-even rounding."""
    return _assign_splits(number_rows(df, order, by), test, valid, bround)


def shuffle_rows(
    df: DataFrame, key: str, by: Sequence[str] = (), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``position``, a reproducible random permutation of each group, and the group size as ``total``."""
    with_random_key = df.withColumn("_draw", random_key(seed, "shuffle", key))
    return number_rows(with_random_key, ["_draw", key], by).drop("_draw")


def random_split(
    df: DataFrame,
    key: str,
    by: Sequence[str] = (),
    test: float = 0.3,
    valid: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly assign ``split`` and ``split_index``. Unlike ``randomSplit``, sizes are exact (rounded down)."""
    return _assign_splits(shuffle_rows(df, key, by, seed), test, valid, floor)


def assign_contiguous_folds(
    df: DataFrame, order: Order, n_folds: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``fold``. Remainder rows go to the first folds; groups smaller than ``n_folds`` are dropped."""
    fold_size = f"(total DIV {n_folds})"
    remainder = f"(total % {n_folds})"
    fold = expr(
        f"int(1 + greatest(position DIV ({fold_size} + 1), (position - {remainder}) DIV {fold_size}))"
    )
    return (
        number_rows(df, order, by)
        .filter(f"total >= {n_folds}")
        .withColumn("fold", fold)
        .drop("position", "total")
    )


def assign_batches(
    df: DataFrame, key: str, size: int, seed: int | None = None
) -> DataFrame:
    """Add ``position`` and ``batch``, in key order or shuffled by ``seed``. Only the last batch may be partial."""
    numbered = (
        number_rows(df, [key]) if seed is None else shuffle_rows(df, key, seed=seed)
    )
    return numbered.withColumn("batch", expr(f"position DIV {size}")).drop("total")
