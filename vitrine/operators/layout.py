"""Helpers that tune the physical plan without changing query results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    concat_ws,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from vitrine.workspace import get_file_size, materialize_with_metrics

BROADCAST_BYTES = 64 * 1024 * 1024
_MIN_BYTES_PER_TASK = 64 * 1024
_MAX_BYTES_PER_TASK = 128 * 1024 * 1024


def _value_size_sql(value: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _value_size_sql(f"{value}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType | MapType):
        return f"coalesce(24L + 16L * size({value}) + octet_length(string({value})), 8)"
    if isinstance(data_type, StringType | BinaryType):
        return f"coalesce(16L + octet_length({value}), 8)"
    return "8"


def row_size_sql(schema: StructType) -> str:
    """Build a SQL expression that estimates a row's in-memory size in bytes."""
    return " + ".join(
        [
            "16L",
            *(_value_size_sql(f"`{field.name}`", field.dataType) for field in schema),
        ]
    )


def broadcast_if_small(df: DataFrame, size: int) -> DataFrame:
    """Broadcast ``df`` if its measured ``size`` is within the broadcast threshold.

    Otherwise hint a plain sort-merge join, the plan shape adaptive query execution needs to split skewed partitions.
    """
    return broadcast(df) if size <= BROADCAST_BYTES else df.hint("merge")


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Prepare the right side of a join whose left side may have hot keys: checkpoint and measure it in one pass."""
    materialized, metrics = materialize_with_metrics(
        df, size=expr(f"sum({row_size_sql(df.schema)})")
    )
    return broadcast_if_small(materialized, metrics["size"] or 0)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition before an expensive step if the input has too few files to use every core.

    The shuffle is skipped for large inputs, and for inputs so small that extra tasks would only add overhead.
    """
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    input_bytes = (
        sum(get_file_size(spark, file) for file in files)
        if len(files) < num_cores
        else 0
    )
    num_tasks = min(num_cores, input_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks)
        if len(files) < num_tasks and input_bytes < num_cores * _MAX_BYTES_PER_TASK
        else df
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, falling back to the default parallelism."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(
        initial
        or spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def widen(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` to a fixed partition count before a fan-out that adaptive coalescing cannot predict."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    right_id: str,
    block: int = 500,
) -> DataFrame:
    """Perform a many-to-many inner join, salting skewed keys to distribute them across tasks.

    Each key's right rows are hashed into buckets of about ``block`` rows, and left rows are replicated to every bucket.
    """
    skewed_keys = prepare_lookup(
        right.groupBy(*keys)
        .agg(expr(f"int(ceil(count(*) / {block})) AS _blocks"))
        .filter("_blocks > 1")
    )
    num_buckets = coalesce("_blocks", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return widen(
            df.join(skewed_keys, list(keys), "left")
            .withColumn("_salt", salt)
            .drop("_blocks"),
            *keys,
            "_salt",
        )

    salted_left = add_salt(left, explode(sequence(lit(0), num_buckets - 1)))
    salted_right = add_salt(right, pmod(xxhash64(right_id), num_buckets).cast("int"))
    return salted_left.join(salted_right.hint("merge"), [*keys, "_salt"]).drop("_salt")


def fingerprint(*columns: Column | str) -> Column:
    """Hash a wide key with no nulls into a 128-bit surrogate key that is much cheaper to sort and join on."""
    return concat_ws(":", F.hex(xxhash64(*columns)), F.hex(xxhash64(lit(1), *columns)))


def once(value: Column) -> Column:
    """Wrap an expensive expression in a ``select`` so that downstream filters reuse it instead of recomputing it.

    For the same reason, expensive arrays are unnested with ``explode_outer``: a plain ``explode`` of a column adds a
    filter for empty arrays, which Spark pushes down together with a copy of the computation.
    """
    return explode(array(value))
