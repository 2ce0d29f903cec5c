"""Idempotent writers. Each one either overwrites a job's previous output or appends only new rows."""

from __future__ import annotations

import secrets
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, substring_index, to_date, when
from pyspark.sql.types import StructType

from vitrine.workspace import check_safe_to_overwrite, exists, is_committed, materialize


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and the options needed to round-trip data through it."""

    source: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self, spark: SparkSession, path: str | list[str], schema: StructType | str
    ) -> DataFrame:
        """Read files in this format from one or more paths."""
        return (
            spark.read.format(self.source)
            .options(**self.options)
            .schema(schema)
            .load(path)
        )

    def write(
        self,
        df: DataFrame,
        path: str,
        partition_by: Sequence[str] = (),
        mode: str = "overwrite",
    ) -> None:
        """Write ``df`` with the given save mode, partitioned by ``partition_by``."""
        writer = (
            df.write.format(self.source)
            .options(**self.options)
            .partitionBy(*partition_by)
            .mode(mode)
        )
        if mode == "overwrite":
            check_safe_to_overwrite(df.sparkSession, path)
        if mode == "append":
            # With the default attempt id, the job would also commit completed task output left by a killed append.
            writer = writer.option(
                "mapreduce.job.application.attempt.id", secrets.randbits(31)
            )
        writer.save(path)

    def write_if_absent(self, df: DataFrame, path: str) -> None:
        """Write unless a previous write committed. Spark's ``ignore`` mode would treat partial output as complete."""
        if not is_committed(df.sparkSession, path):
            self.write(df, path)

    def append_new(self, df: DataFrame, path: str, key_cols: Sequence[str]) -> None:
        """Append the rows whose key is not already stored, creating the folder if needed."""
        if exists(df.sparkSession, path):
            existing_keys = self.read(df.sparkSession, path, df.schema).select(
                *key_cols
            )
            df = df.join(existing_keys, list(key_cols), "left_anti").select(*df.columns)
        self.write(df, path, mode="append")


def delimited(separator: str, null_value: str = "", header: bool = True) -> FileFormat:
    """Return a delimited text format that preserves whitespace and line breaks and escapes quotes by doubling them."""
    options = {
        "sep": separator,
        "header": str(header).lower(),
        "nullValue": null_value,
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    return FileFormat("csv", options)


PARQUET = FileFormat("parquet")
JSON_LINES = FileFormat("json", {"ignoreNullFields": "false"})
TEXT = FileFormat("text", {"lineSep": "\n"})

# By default Parquet buffers 100 rows before checking the page size, which is too many for megabyte-sized rows.
PICTURE_PARQUET = FileFormat(
    "parquet",
    {
        "parquet.page.size.row.check.min": "1",
        "parquet.enable.dictionary#pixels": "false",
        "parquet.column.statistics.enabled#pixels": "false",
    },
)


def save_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: FileFormat = PARQUET,
) -> DataFrame:
    """Write ``df`` and read it back, so that downstream actions do not recompute it."""
    file_format.write(df, path, partition_by)
    return file_format.read(df.sparkSession, path, df.schema).select(*df.columns)


def save_with_quarantine(
    df: DataFrame,
    path: str,
    is_rejected: Column,
    partition_by: Sequence[str] = (),
    file_format: FileFormat = PARQUET,
) -> DataFrame:
    """Sort rows into ``outcome=accepted`` and ``outcome=quarantined`` in one pass, and return them all."""
    labeled_df = df.withColumn(
        "outcome", when(is_rejected, "quarantined").otherwise("accepted")
    )
    return save_table(labeled_df, path, ["outcome", *partition_by], file_format).drop(
        "outcome"
    )


def upsert(
    df: DataFrame, path: str, key_cols: Sequence[str], partition_col: str
) -> None:
    """Upsert ``df`` into the table at ``path``, matching rows on ``key_cols``.

    A key must always map to the same partition. Only the partitions present in ``df`` are rewritten.
    """
    spark = df.sparkSession
    if exists(spark, path):
        existing_df = PARQUET.read(spark, path, df.schema).join(
            df.select(partition_col).distinct(), partition_col, "left_semi"
        )
        df = materialize(
            df.unionByName(
                existing_df.join(df.select(*key_cols), list(key_cols), "left_anti")
            )
        )
    dynamic_overwrite = FileFormat("parquet", {"partitionOverwriteMode": "dynamic"})
    dynamic_overwrite.write(df.hint("rebalance", partition_col), path, [partition_col])


def append_daily_log(entries: DataFrame, path: str) -> DataFrame:
    """Append each entry's ``line`` to the text log for its ``day`` and return the entries now in the log.

    Lines have no key, so idempotency relies on counts: only the occurrences missing from the log are appended.
    """
    spark = entries.sparkSession
    # Multi-line entries are matched on their first line.
    entries = entries.withColumn("opening", substring_index("line", "\n", 1))

    def count_logged_lines() -> DataFrame:
        lines = TEXT.read(spark, path, "opening string, day string")
        return lines.groupBy(to_date("day").alias("day"), "opening").agg(
            count("*").alias("logged")
        )

    pending_lines = entries.select("day", "line")
    if exists(spark, path):
        expected_counts = entries.groupBy("day", "opening", "line").count()
        pending_lines = (
            expected_counts.join(count_logged_lines(), ["day", "opening"], "left")
            .selectExpr("day", "line", "count - coalesce(logged, 0) AS lacking")
            .filter("lacking > 0")
            .selectExpr("day", "explode(array_repeat(line, int(lacking))) AS line")
        )
    TEXT.write(pending_lines.hint("rebalance", "day"), path, ["day"], mode="append")
    return entries.join(count_logged_lines(), ["day", "opening"], "left_semi").drop(
        "opening"
    )
