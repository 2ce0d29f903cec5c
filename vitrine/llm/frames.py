"""Helpers for passing Spark rows to NumPy via Arrow and checkpointing intermediate results."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitrine.session import temporary_settings
from vitrine.workspace import materialize, materialize_with_metrics

# Intermediate arrays take roughly 50 times as much memory as the input text.
CHUNK_BYTES = 1024 * 1024

# Spark's 64 MB default would be buffered off-heap several times for each running task.
BATCH_BYTES = 4 * CHUNK_BYTES
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# An operator holds several lookup tables at once, so the broadcast threshold is lower than for a single table.
LOOKUP_BYTES = 16 * 1024 * 1024

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` reliably and clean up its upstream shuffle files, which retries no longer need."""
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df.select("*"))


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` as in :func:`checkpoint` and compute the named aggregates in the same pass."""
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_with_metrics(df, **metrics)


def lookup(df: DataFrame, array_bytes: Column | int = 0) -> DataFrame:
    """Checkpoint one side of a join and broadcast it if it is small enough. Otherwise, hint a sort-merge join.

    Columns must be numeric or short keys, except for arrays whose per-row size is given by ``array_bytes``.
    """
    checkpointed, metrics = checkpoint_with_metrics(
        df, size=F.sum(lit(24 * len(df.columns)) + array_bytes)
    )
    return (
        broadcast(checkpointed)
        if (metrics["size"] or 0) <= LOOKUP_BYTES
        else checkpointed.hint("merge")
    )


def utf8(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as the empty string."""
    return coalesce(text, lit("")).cast("binary")


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with the empty string and invalid UTF-8 with U+FFFD so that Python can decode the text."""
    return make_valid_utf8(coalesce(text, lit("")))


def columns_except(
    df: DataFrame, names: Iterable[str], struct_col: str = ""
) -> list[Column]:
    """Return the columns of ``df`` not in ``names``, referenced as fields of ``struct_col`` if it is given."""
    excluded = {name.lower() for name in names}
    escaped_names = (
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    )
    return [
        col(f"{struct_col}.`{name}`" if struct_col else f"`{name}`")
        for name in escaped_names
    ]


def chunk_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` for chunks with a total size of at most ``limit``. Oversized items get their own chunk."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, stop
        start = stop


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that split ``texts`` into chunks of about ``limit`` bytes."""
    return (
        slice(*bounds)
        for bounds in chunk_bounds(pc.binary_length(texts).to_numpy(), limit)
    )


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of positions where any key differs from its previous value. The first is always true."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, with ``sizes`` values per element."""
    offsets = pa.array(sizes_to_offsets(sizes) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(sizes),
        [None, offsets.buffers()[1], pa.py_buffer(values.tobytes())],
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured. The setting is not restored, as evaluation is lazy."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))


def _release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise hold peak memory while idle."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _to_record_batch(columns: Sequence[Any], schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def arrow_udf_columns(
    compute: Callable[..., Sequence[Any]],
    inputs: Sequence[Column | str],
    outputs: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Build a ``select`` expression that evaluates an Arrow UDF once and expands to the DDL schema ``outputs``.

    ``compute`` takes one Arrow array per input and returns one sequence per output column. The first input must be a
    non-null text column, and each call receives about ``chunk_bytes`` of it.
    """
    spark_schema = StructType.fromDDL(outputs)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            results = (
                compute(*batch[chunk].flatten())
                for chunk in text_chunks(batch.field(0), chunk_bytes)
            )
            yield pa.concat_batches(
                [_to_record_batch(result, arrow_schema) for result in results]
            ).to_struct_array()
        _release_memory()

    _limit_arrow_batch_size(SparkSession.active())
    # Unlike struct field access, a generator is not duplicated into downstream filters by predicate pushdown.
    return inline(array(arrow_udf(run, spark_schema)(struct(*inputs))))


def with_arrow_udf_columns(
    df: DataFrame,
    compute: Callable[..., Sequence[Any]],
    inputs: Sequence[Column | str],
    outputs: str,
) -> DataFrame:
    """Add the columns from :func:`arrow_udf_columns` to ``df``, replacing existing columns with the same names."""
    return df.select(
        *columns_except(df, StructType.fromDDL(outputs).names),
        arrow_udf_columns(compute, inputs, outputs),
    )


def map_batches(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence[Any]]],
    outputs: str,
) -> DataFrame:
    """Apply ``compute`` to each partition's Arrow batches. Each result it yields has one sequence per output column."""
    spark_schema = StructType.fromDDL(outputs)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(result, arrow_schema) for result in compute(batches)
        )
        _release_memory()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(run, spark_schema)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer column ``key`` into about ``rows`` rows per batch, never splitting a key."""
    pending: list[pa.RecordBatch] = []
    pending_rows, last_key = 0, None
    for batch in batches:
        keys, start = batch[key].to_numpy(), 0
        boundaries = np.flatnonzero(run_starts(keys))[int(keys[0] == last_key) :]
        while (
            index := np.searchsorted(boundaries, start + max(rows - pending_rows, 0))
        ) < len(boundaries):
            yield pa.concat_batches([*pending, batch[start : boundaries[index]]])
            pending = []
            pending_rows = 0
            start = int(boundaries[index])
        pending.append(batch[start:])
        pending_rows = pending_rows + len(keys) - start
        last_key = keys[-1]
    if pending:
        yield pa.concat_batches(pending)
