"""Select documents that resemble a target corpus by importance resampling on hashed n-grams (Xie et al., 2023).

Each corpus is aggregated into a small feature histogram. A document's log importance weight is the sum of the two
histograms' log ratios (``gains``) over its features. Adding Gumbel noise and taking the top k scores samples without
replacement in proportion to the importance weights. Quickselect finds the cutoff score, so only selected rows are
sorted. Logarithms are stored as fixed-point integers scaled by 1000, which makes every sum exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    count_if,
    expr,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
)

from vitrine.llm.frames import (
    columns_except,
    map_batches,
    sizes_to_offsets,
    checkpoint_with_metrics,
    text_chunks,
    utf8,
    with_arrow_udf_columns,
)
from vitrine.llm.hashed_ngrams import alphanumeric_words, ngram_checksums
from vitrine.llm.quickselect import kth_key
from vitrine.operators.ranking import number_rows
from vitrine.workspace import run_concurrently

_LOG_UNITS = 1000


class FeatureSpace(NamedTuple):
    """Word n-gram features of up to ``longest`` words, hashed into ``buckets`` by CRC-32."""

    longest: int = 3
    buckets: int = 10_000


class ImportanceModel(NamedTuple):
    """Per-bucket log likelihood ratios of the target corpus to the source corpus."""

    space: FeatureSpace
    gains: np.ndarray


def bucket_counts(docs: DataFrame, space: FeatureSpace = FeatureSpace()) -> np.ndarray:
    """Count features per hash bucket over the full text of all documents. Each task emits at most one histogram."""

    def count_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[np.ndarray]]:
        counts = np.zeros(space.buckets, np.int64)
        for batch in batches:
            for rows in text_chunks(batch["text"]):
                for checksums, _ in ngram_checksums(
                    alphanumeric_words(batch["text"][rows]), space.longest
                ):
                    counts += np.bincount(
                        checksums % space.buckets, minlength=space.buckets
                    )
        yield [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_batches(
        docs.select(utf8().alias("text")), count_partition, "bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(space.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def fit_importance(
    docs: DataFrame, target: DataFrame, space: FeatureSpace = FeatureSpace()
) -> ImportanceModel:
    """Fit per-bucket log ratios of ``target`` to ``docs`` from their ``text`` columns, with add-one smoothing.

    Duplicate rows are all counted. Null and empty texts have no features, and empty input gives a uniform distribution.
    """
    source_counts, target_counts = run_concurrently(
        docs.sparkSession, *(partial(bucket_counts, df, space) for df in (docs, target))
    )
    ratios = (
        (target_counts + 1.0)
        * float(source_counts.sum() + space.buckets)
        / ((source_counts + 1.0) * float(target_counts.sum() + space.buckets))
    )
    return ImportanceModel(
        space, np.array([math.floor(_LOG_UNITS * math.log(ratio)) for ratio in ratios])
    )


def with_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` for each row's full text, in one pass without a shuffle.

    All three are 0 for null or empty text. Texts are never split, and processing one takes roughly 30 times its size in
    memory. Each input row produces one output row. Columns with these names are replaced; all others are preserved.
    """

    def compute_weights(texts: pa.Array) -> list[np.ndarray]:
        words = alphanumeric_words(texts)
        feature_counts, weights = np.zeros((2, len(texts)), np.int64)
        for checksums, counts in ngram_checksums(words, model.space.longest):
            feature_counts += counts
            weights += np.diff(
                sizes_to_offsets(model.gains[checksums % model.space.buckets])[
                    sizes_to_offsets(counts)
                ]
            )
        return [words.counts, feature_counts, weights]

    return with_arrow_udf_columns(
        docs,
        compute_weights,
        [utf8()],
        "n_words bigint, n_features bigint, weight bigint",
    )


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from only the seed and ``doc_id``, so it is deterministic across retries and reruns."""
    hash_prefix = substring(
        sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256), 1, 8
    )
    return floor(
        -_LOG_UNITS
        * log(-log((conv(hash_prefix, 16, 10).cast("double") + 0.5) / 2**32))
    )


def resample(
    weighted_df: DataFrame, share: float = 0.05, min_words: int = 20, seed: int = 42
) -> DataFrame:
    """Sample a fraction ``share`` (rounded down) of the :func:`with_weights` rows with at least ``min_words`` words.

    Adds a noisy ``score`` and a 1-based ``rank``, which is null for unselected rows. Ties go to the smaller id.
    Duplicate rows are separate candidates with consecutive ranks. Rows with a null id have a null score and are never
    selected. Empty input produces no rows. Existing ``score`` and ``rank`` columns are replaced; all others are
    preserved. Every row is checkpointed once, so drop the text first if only ids are needed.
    """
    scored_df, metrics = checkpoint_with_metrics(
        weighted_df.select(
            struct("*").alias("document"),
            expr(f"n_words >= {min_words} AND doc_id IS NOT NULL AS candidate"),
            (-col("weight") - _gumbel_noise(seed)).alias("cost"),
            col("doc_id").cast("bigint"),
            monotonically_increasing_id().alias("row"),
        ),
        candidates=count_if("candidate"),
    )
    sort_key = ["cost", "doc_id", "row"]
    k = math.floor(Fraction(str(share)) * metrics["candidates"])
    is_selected = (
        col("candidate")
        & (struct(*sort_key) <= kth_key(scored_df.filter("candidate"), sort_key, k))
        if k
        else lit(False)
    )
    ranked_df = number_rows(scored_df.filter(is_selected), sort_key).unionByName(
        scored_df.filter(~is_selected), allowMissingColumns=True
    )
    new_columns = [(-col("cost")).alias("score"), (col("position") + 1).alias("rank")]
    return ranked_df.select(
        *columns_except(weighted_df, ["score", "rank"], "document"), *new_columns
    )
