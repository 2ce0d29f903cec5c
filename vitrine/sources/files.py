"""Read directory trees as DataFrames of ``path``, ``modified`` and ``content``.

All parsers in this package take such a DataFrame. It can be read from a directory with
:func:`read_file_tree`, or from Parquet, which scales better to many millions of small files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, make_valid_utf8, split, substr

from vitrine.functions.paths import file_name, matches_glob
from vitrine.operators.layout import once, widen
from vitrine.sources.tables import read_table
from vitrine.workspace import qualify_path

# Finder metadata, which ends up in every directory tree copied from macOS.
MACOS_METADATA_FILE = ".DS_Store"

_LINES_PER_CHUNK = 256


def read_file_tree(spark: SparkSession, root: str, name_glob: str = "*") -> DataFrame:
    """Read all non-hidden files under ``root``, with paths relative to it. Content is read only if it is selected."""
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup="true", pathGlobFilter=name_glob)
        .load(root)
    )
    relative_path = substr("path", lit(len(qualify_path(spark, root).rstrip("/")) + 2))
    return files.select(
        relative_path.alias("path"),
        col("modificationTime").alias("modified"),
        "content",
    )


def filter_files_by_glob(files: DataFrame, *patterns: str) -> DataFrame:
    """Return the files whose path matches any of the glob patterns, excluding macOS metadata files."""
    path = col("path")
    is_match = matches_glob(path, patterns[0])
    for pattern in patterns[1:]:
        is_match |= matches_glob(path, pattern)
    return files.filter(is_match & (file_name(path) != MACOS_METADATA_FILE))


def dataset_files(spark: SparkSession, data_dir: str, *patterns: str) -> DataFrame:
    """Read the files in the ``dataset_files`` table that match any of the glob patterns."""
    return filter_files_by_glob(read_table(spark, data_dir, "dataset_files"), *patterns)


def decode_file_content() -> Column:
    """Decode ``content`` as UTF-8. Invalid or truncated byte sequences are replaced rather than failing the job."""
    return make_valid_utf8(col("content").cast("string"))


def read_text_lines(
    files: DataFrame, parse_header: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Return one row per non-empty ``line``, with ``path`` and a 1-based ``line_no`` that counts empty lines too.

    If ``parse_header`` is given, each file's first line is parsed once and added to the remaining rows as ``header``.
    """
    lines_df = files.select(
        "path", split(decode_file_content(), r"\r?\n").alias("lines")
    )
    header_columns = [] if parse_header is None else ["header"]
    if parse_header is not None:
        lines_df = lines_df.withColumn("header", once(parse_header(col("lines")[0])))
    # Repartition by chunks of lines rather than by file, so that a huge file is not parsed by a single task.
    return widen(
        lines_df.selectExpr(
            "path", *header_columns, "posexplode_outer(lines) AS (index, line)"
        )
        .filter(f"line != '' AND index >= {len(header_columns)}")
        .selectExpr("path", "index + 1 AS line_no", "line", *header_columns),
        "path",
        expr(f"line_no DIV {_LINES_PER_CHUNK}"),
    )
