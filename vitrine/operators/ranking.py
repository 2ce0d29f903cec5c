"""Skew-resistant row numbering, running totals and top-k per group.

A window function sorts each group in a single task. These operators either range-partition a group or
limit it before the shuffle, so a skewed group holding most of the table does not become a bottleneck.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from vitrine.operators.layout import prepare_lookup
from vitrine.workspace import materialize

Order = Sequence[Column | str]


def partition_by_range(df: DataFrame, order_by: Order, by: Sequence[str]) -> DataFrame:
    """Sort into balanced range partitions, identified by ``_range``. Checkpointing keeps the sampled bounds stable."""
    sort_keys = [*by, *order_by]
    partitioned = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return materialize(
        partitioned.withColumns(
            {
                "_group": struct(*by) if by else lit(0),
                "_range": spark_partition_id(),
                "_serial": monotonically_increasing_id(),
            }
        )
    )


def _with_range_offsets(partitioned: DataFrame, amount: Column) -> DataFrame:
    """Add each group's sum of ``amount`` over preceding partitions (``_offset``) and all partitions (``total``).

    The window only processes one row per group and partition.
    """
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(F.sum(amount).alias("amount"), F.min("_serial").alias("_first"))
        .selectExpr(
            "_group",
            "_range",
            "_first",
            "sum(amount) OVER (PARTITION BY _group ORDER BY _range) - amount AS _offset",
            "sum(amount) OVER (PARTITION BY _group) AS total",
        )
    )
    return partitioned.join(prepare_lookup(offsets), ["_group", "_range"])


def number_rows(df: DataFrame, order_by: Order, by: Sequence[str] = ()) -> DataFrame:
    """Add the zero-based row number within each group as ``position``, and the group's row count as ``total``.

    ``order_by`` must end with a unique key.
    """
    with_offsets = _with_range_offsets(partition_by_range(df, order_by, by), lit(1))
    return with_offsets.select(
        *df.columns, expr("_serial - _first + _offset").alias("position"), "total"
    )


def running_total(
    df: DataFrame, amount_col: str, order_by: Order, by: Sequence[str] = ()
) -> DataFrame:
    """Add the sum of ``amount_col`` over the group's preceding rows as ``before``, and the group's sum as ``total``."""
    partition_window = Window.partitionBy("_group", "_range").orderBy("_serial")
    preceding_sum = (
        col("_offset") + F.sum(amount_col).over(partition_window) - col(amount_col)
    )
    with_offsets = _with_range_offsets(
        partition_by_range(df, order_by, by), col(amount_col)
    )
    return with_offsets.select(*df.columns, preceding_sum.alias("before"), "total")


def top_per_group(df: DataFrame, by: Order, order_by: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows per group with a one-based ``rank``. Each task shuffles at most ``n`` per group."""

    def rank_and_limit(input_df: DataFrame, group_keys: Order) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
        return input_df.withColumn("rank", rank).filter(f"rank <= {n}")

    # Spark only pushes the limit below the shuffle automatically up to this threshold.
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df.withColumn("_split", spark_partition_id()), [*by, "_split"]
        ).drop("_split")
    return rank_and_limit(df, by)


def diversified_top_k(
    df: DataFrame, by: Order, order_by: Order, k: int, cap: Column | int | None
) -> DataFrame:
    """Return the top ``k`` rows per group, with at most ``cap`` rows per ``category``."""
    if isinstance(cap, int):
        df = top_per_group(df, [*by, "category"], order_by, cap)
    elif cap is not None:
        df = top_per_group(df, [*by, "category"], order_by, k).filter(
            col("rank") <= cap
        )
    return top_per_group(df, by, order_by, k)
