"""Replay historical tables through a streaming job in arrival order, for backfills and audits.

The tables are staged once as files range-partitioned by arrival time. A single query reads a few files per trigger.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, struct, to_json, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from vitrine.operators.layout import get_shuffle_partitions
from vitrine.session import ROCKSDB_STATE_STORE_SETTINGS, temporary_settings
from vitrine.sources.sinks import PICTURE_PARQUET
from vitrine.workspace import mark_output_folder, date_in_order, exists, touch

MIN_BATCHES = 3
ROWS_PER_BATCH = 50_000_000
ROWS_PER_FILE = 500_000

# A single writer, or an upstream writer followed by the downstream writers that consume its output.
Writers = DataStreamWriter | Sequence[DataStreamWriter]


def drain(spark: SparkSession, writers: Writers) -> None:
    """Resume the job from its checkpoint, process all available data, and stop."""
    upstream_writer, *downstream_writers = (
        writers if isinstance(writers, Sequence) else [writers]
    )
    # A query copies the session config when it starts. Adaptive query execution cannot size state partitions.
    streaming_settings = {
        **ROCKSDB_STATE_STORE_SETTINGS,
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
        "spark.sql.streaming.noDataMicroBatches.enabled": "true",
        "spark.sql.streaming.pollingDelay": "100ms",
    }
    with ExitStack() as stack:
        queries = []
        with temporary_settings(spark, streaming_settings):
            for writer in (
                upstream_writer.trigger(availableNow=True),
                *downstream_writers,
            ):
                queries.append(writer.start())
                stack.callback(queries[-1].stop)
        queries[0].awaitTermination()
        for downstream_query in queries[1:]:
            downstream_query.processAllAvailable()


def with_end_marker(table: DataFrame, arrival_col: str) -> DataFrame:
    """Append an otherwise null row with a far-future timestamp, which advances the watermark at the end of input."""
    sentinel_df = table.sparkSession.range(1).selectExpr(
        f"TIMESTAMP '9999-12-31 23:59:59Z' AS {arrival_col}"
    )
    return table.unionByName(sentinel_df, allowMissingColumns=True)


def _count_and_checksum(df: DataFrame) -> tuple[int, int]:
    """Return the row count and a checksum of all values.

    ``xxhash64`` skips nulls, so rows are hashed as JSON, which pairs each non-null value with its column name.
    """
    row_hash = xxhash64(
        to_json(
            struct("*"), {"timestampFormat": "yyyyMMddHHmmssSSSSSS", "timeZone": "UTC"}
        )
    )
    row_count, checksum = df.agg(
        count("*"), F.sum(row_hash.cast("decimal(20)"))
    ).first()
    return row_count, int(checksum or 0)


def _union_tables(
    tables: Mapping[str, DataFrame], arrival_col: str | Mapping[str, str]
) -> DataFrame:
    """Union the tables, nesting each in a struct column named after it, so that they share batch boundaries."""
    time_cols = (
        dict.fromkeys(tables, arrival_col)
        if isinstance(arrival_col, str)
        else arrival_col
    )
    nested_dfs = (
        table.selectExpr(f"{time_cols[name]} AS arrival", f"struct(*) AS {name}")
        for name, table in tables.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), nested_dfs)


def replay(
    tables: Mapping[str, DataFrame],
    arrival_col: str | Mapping[str, str],
    folder: str,
    job: Callable[..., Writers],
) -> None:
    """Stream ``tables`` through ``job`` in batches ordered by each table's ``arrival_col`` timestamp, nulls last.

    ``job`` receives each stream as a keyword argument named after its table. Spark reads files in modification time
    order. If modification times cannot be set, as on an object store, all input is processed in a single batch.

    Calling this again with the same ``folder`` resumes from the checkpoint. It raises ``ValueError`` if any row has
    since been added, removed or updated, because the change would belong in batches that are already published.
    """
    combined_df = _union_tables(tables, arrival_col)
    spark = combined_df.sparkSession
    staging_path = f"{folder}/recording"
    mark_output_folder(spark, folder)
    row_count, checksum = _count_and_checksum(combined_df)
    num_batches = max(MIN_BATCHES, math.ceil(row_count / ROWS_PER_BATCH))
    input_marker = f"{staging_path}/_INPUT_{row_count}_{checksum}"
    if not exists(spark, input_marker):
        if exists(spark, f"{folder}/checkpoint"):
            raise ValueError(
                f"the tables have changed since the replay in {folder} began; use a new folder"
            )
        num_partitions = num_batches * math.ceil(
            max(get_shuffle_partitions(spark), row_count / ROWS_PER_FILE) / num_batches
        )
        PICTURE_PARQUET.write(
            combined_df.repartitionByRange(num_partitions, asc_nulls_last("arrival")),
            staging_path,
        )
        touch(spark, input_marker)

    # Sort by length first: file names differ only in the partition number, which exceeds its zero padding at 100,000.
    files = sorted(
        PICTURE_PARQUET.read(spark, staging_path, combined_df.schema).inputFiles(),
        key=lambda uri: (len(uri), uri),
    )
    files_per_batch = (
        math.ceil(len(files) / num_batches)
        if date_in_order(spark, files)
        else len(files)
    )
    stream = (
        spark.readStream.schema(combined_df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(staging_path)
    )
    drain(
        spark,
        job(
            **{
                name: stream.filter(col(name).isNotNull()).select(f"{name}.*")
                for name in tables
            }
        ),
    )
