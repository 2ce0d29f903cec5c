"""Find and remove every byte window that occurs more than once in a corpus, using a depth-limited suffix sort.

Suffixes are sorted by MSD radix sort, only up to the window width. The first pass is a Spark shuffle keyed on the
window's minimizer, which is the same for equal windows and stays constant over a segment (or "stretch") of a few dozen
consecutive windows. Each segment is therefore shuffled as one row, and a segment that is alone in its bucket is pruned
without shuffling its bytes. Later passes use the bytes themselves as digits, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    inline,
    sort_array,
    struct,
    xxhash64,
)

from vitrine.llm.frames import (
    columns_except,
    arrow_udf_columns,
    list_array,
    map_batches,
    checkpoint,
    checkpoint_with_metrics,
    utf8,
    rebatch_by_key,
    with_arrow_udf_columns,
)
from vitrine.llm.suffix_sort import find_segments, find_repeated_ranges
from vitrine.operators.layout import fingerprint, widen

_SEGMENTS_PER_SORT = 2048


def _document_key() -> Column:
    """Build a join key that works even if ``doc_id`` is null or duplicated. Rows with equal keys have equal spans."""
    return struct(col("doc_id").alias("id"), xxhash64(utf8()).alias("text"))


def _compute_segments(data: Column, width: int, ngram_size: int) -> Column:
    def segment_texts(texts: pa.Array) -> list[pa.Array]:
        segments = find_segments(texts, width, ngram_size)
        counts = np.bincount(segments.owners, minlength=len(texts))
        columns = (
            segments.buckets,
            segments.starts,
            segments.windows + width - 1,
            segments.periodic,
        )
        return [list_array(column, counts) for column in columns]

    return arrow_udf_columns(
        segment_texts,
        [data],
        "bucket array<bigint>, offset array<int>, length array<int>, periodic array<boolean>",
    )


def _explode_segments() -> Column:
    return inline(arrays_zip("bucket", "offset", "length", "periodic"))


def _segment_bytes() -> Column:
    return expr("substring(data, offset + 1, length) AS data")


def _find_candidate_segments(docs: DataFrame, width: int, ngram_size: int) -> DataFrame:
    """Return the segments that share a bucket or may contain internal repeats, along with their bytes."""
    texts = docs.select(_document_key().alias("document"), utf8().alias("data"))
    segments = checkpoint(
        texts.select("document", _compute_segments(col("data"), width, ngram_size))
    )
    segments = segments.select("document", _explode_segments())
    is_candidate = expr("count(*) > 1 OR any(periodic) AS unfinished")
    candidate_buckets = checkpoint(
        segments.groupBy("bucket")
        .agg(is_candidate)
        .filter("unfinished")
        .select("bucket")
    )
    candidates_by_doc = checkpoint(
        segments.join(candidate_buckets, "bucket", "left_semi")
        .groupBy("document")
        .agg(collect_set(struct("offset", "length", "bucket")).alias("stretches"))
    )
    return checkpoint(
        texts.join(candidates_by_doc, "document")
        .select("document", "data", inline(sort_array("stretches")))
        .select("document", col("offset").alias("start"), "bucket", _segment_bytes())
    )


def _split_skewed_buckets(
    stretches: DataFrame, width: int, ngram_size: int, limit: int
) -> Iterator[DataFrame]:
    """Split buckets with more than ``limit`` distinct segments, using minimizers of progressively longer n-grams.

    In the worst case the n-gram grows to the full window, and each bucket holds only copies of a single window.
    """
    while ngram_size < width:
        distinct_counts = stretches.groupBy("bucket").agg(
            count_distinct(xxhash64("data")).alias("variety")
        )
        skewed_buckets, metrics = checkpoint_with_metrics(
            distinct_counts.filter(f"variety > {limit}").select("bucket"),
            rows=count("*"),
        )
        if not metrics["rows"]:
            break
        yield stretches.join(skewed_buckets, "bucket", "left_anti")
        ngram_size = width - (width - ngram_size) // 4
        stretches = checkpoint(
            stretches.join(skewed_buckets, "bucket", "left_semi")
            .select(
                "document",
                "start",
                "data",
                _compute_segments(col("data"), width, ngram_size),
            )
            .select("document", "start", "data", _explode_segments())
            .select(
                "document", expr("start + offset AS start"), "bucket", _segment_bytes()
            )
        )
    yield stretches


def _sort_buckets(stretches: DataFrame, width: int) -> DataFrame:
    """Return the repeated byte ranges of each distinct segment. Duplicates are counted first and sorted only once."""

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Any]]:
        for batch in rebatch_by_key(batches, "bucket", _SEGMENTS_PER_SORT):
            segment_indices, *bounds = find_repeated_ranges(
                batch["data"],
                batch["bucket"].to_numpy(),
                batch["count"].to_numpy(),
                width,
            )
            yield [batch["stretch"].take(segment_indices), *bounds]

    distinct_segments = widen(
        stretches.groupBy("bucket", "data").count(), "bucket"
    ).sortWithinPartitions("bucket")
    return map_batches(
        distinct_segments.withColumn("stretch", fingerprint("data")),
        sort_partition,
        "stretch string, low int, high int",
    )


def find_repeated_spans(
    docs: DataFrame, width: int = 200, bucket_stretches: int = 8192
) -> DataFrame:
    """Add ``spans``: the maximal byte ranges of ``text`` covered by ``width``-byte windows that occur more than once.

    Spans are sorted structs of ``start`` (inclusive) and ``end`` (exclusive) UTF-8 byte offsets. A window never crosses
    a document boundary, but may repeat within a document, even with overlap. Every occurrence is marked, including the
    first. Null text is treated as empty, and texts shorter than ``width`` have no spans. Each input row produces one
    output row regardless of ``doc_id``, and duplicate rows count as repeats of each other. Empty input returns no rows.
    An existing ``spans`` column is replaced, and all other columns are preserved.

    ``bucket_stretches`` limits how many segments a task sorts at once and does not affect the result.
    """
    ngram_size = max(width // 4, 1)
    candidates = _find_candidate_segments(docs, width, ngram_size)
    segments = reduce(
        DataFrame.unionByName,
        _split_skewed_buckets(candidates, width, ngram_size, bucket_stretches),
    )
    runs_by_doc = checkpoint(
        segments.select("document", "start", fingerprint("data").alias("stretch"))
        .join(checkpoint(_sort_buckets(segments, width)), "stretch")
        .groupBy("document")
        .agg(
            expr(
                "sort_array(collect_set(struct(start + low AS start, start + high AS end))) AS runs"
            )
        )
    )
    # Runs contain disjoint sets of equal-width windows, so sorting by start also sorts by end.
    starts = "filter(runs, (run, i) -> i = 0 OR run.start > runs[i - 1].end)"
    ends = "filter(runs, (run, i) -> i = size(runs) - 1 OR run.end < runs[i + 1].start)"
    spans = expr(
        f"coalesce(zip_with({starts}, {ends}, (a, b) -> struct(a.start AS start, b.end AS end)), array())"
    )
    keyed_docs = docs.select(
        struct("*").alias("row"), _document_key().alias("document")
    )
    return keyed_docs.join(runs_by_doc, "document", "left").select(
        *columns_except(docs, ["spans"], "row"), spans.alias("spans")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for text, text_spans in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        starts, ends = [0, *(span["end"] for span in text_spans)], [
            *(span["start"] for span in text_spans),
            len(text),
        ]
        yield [text[start:end] for start, end in zip(starts, ends, strict=True)]


def with_kept_bytes(docs_with_spans: DataFrame) -> DataFrame:
    """Add ``kept_bytes``: the exact bytes of ``text`` outside ``spans``. The result may not be valid UTF-8."""

    def extract_kept_bytes(texts: pa.Array, spans: pa.Array) -> list[list[bytes]]:
        return [[b"".join(fragments) for fragments in _remove_spans(texts, spans)]]

    return with_arrow_udf_columns(
        docs_with_spans, extract_kept_bytes, [utf8(), "spans"], "kept_bytes binary"
    )


def with_kept_text(docs_with_spans: DataFrame) -> DataFrame:
    """Add ``kept_text``: the text outside ``spans``. Characters partially covered by a span are also removed."""

    def extract_kept_text(texts: pa.Array, spans: pa.Array) -> list[list[str]]:
        return [
            [
                "".join(fragment.decode(errors="ignore") for fragment in fragments)
                for fragments in _remove_spans(texts, spans)
            ]
        ]

    return with_arrow_udf_columns(
        docs_with_spans, extract_kept_text, [utf8(), "spans"], "kept_text string"
    )
