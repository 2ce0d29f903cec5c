"""Cosine similarity and nearest-neighbour search for dense vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, sqrt, try_divide

from vitrine.functions.arrays import dot
from vitrine.operators.cosine_blocks import levels
from vitrine.operators.layout import prepare_lookup, fingerprint, once
from vitrine.operators.metric_blocks import (
    BlockVectors,
    split_into_blocks,
    build_block_pairs,
)
from vitrine.operators.ranking import top_per_group
from vitrine.workspace import materialize, materialize_with_metrics


def normalize_embeddings(embeddings: DataFrame, dimensions: int) -> DataFrame:
    """Return labelled, finite vectors of the expected size, L2-normalized as ``unit``. Zero vectors stay zero."""
    vector = col("embedding")
    with_norm = embeddings.filter(
        f"label IS NOT NULL AND size(embedding) = {dimensions}"
    ).withColumn("length", once(sqrt(dot(vector, vector))))
    return with_norm.filter("length < double('inf')").selectExpr(
        "vec_id",
        "label",
        "transform(embedding, value -> coalesce(try_divide(double(value), length), 0D)) AS unit",
    )


def mean_cosines(embeddings: DataFrame, dimensions: int = 64) -> DataFrame:
    """Compute each vector's mean cosine similarity to the other vectors with its label, counted in ``others``.

    A dot product with the sum of the label's unit vectors gives the sum of similarities, which avoids a self-join.
    """
    normalized = normalize_embeddings(embeddings, dimensions)
    label_totals = (
        normalized.selectExpr("label", "posexplode_outer(unit) AS (dimension, value)")
        .groupBy("label", "dimension")
        .agg(F.sum("value").alias("total"), count("*").alias("members"))
        .groupBy("label")
        .agg(
            expr("sort_array(collect_list(struct(dimension, total))).total AS total"),
            expr("max(members) - 1 AS others"),
        )
    )
    unit = col("unit")
    mean = try_divide(dot(unit, col("total")) - dot(unit, unit), "others")
    return normalized.join(prepare_lookup(label_totals), "label").select(
        "vec_id", "label", "others", mean.alias("mean_cosine")
    )


def _top_k_above_thresholds(
    scores: np.ndarray, queries: BlockVectors, candidates: BlockVectors, k: int
) -> list[np.ndarray]:
    rows, columns = np.nonzero(scores >= queries.floors[:, None])
    query_ids = queries.ids[rows]
    candidate_ids = candidates.ids[columns]
    pair_scores = scores[rows, columns]
    order = np.lexsort((candidate_ids, -levels(pair_scores), rows))
    order = order[query_ids[order] != candidate_ids[order]]
    top_k = order[np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k]
    return [
        query_ids[top_k],
        candidate_ids[top_k],
        pair_scores[top_k],
        levels(pair_scores[top_k]),
    ]


def _find_nearest_neighbours(unit_vectors: DataFrame, k: int, block: int) -> DataFrame:
    def score_block_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, left_members, right_members in zip(*batch.columns, strict=True):
                left = BlockVectors.of(left_members.values)
                right = (
                    BlockVectors.of(right_members.values)
                    if len(right_members)
                    else left
                )
                scores = left.units @ right.units.T
                directions = [(scores, left, right)] + [(scores.T, right, left)] * (
                    right is not left
                )
                for matches in (
                    _top_k_above_thresholds(*direction, k) for direction in directions
                ):
                    columns = [pa.repeat(label, len(matches[0])), *matches]
                    yield pa.record_batch(
                        columns, names=["label", "vec_id", "other_id", "score", "level"]
                    )

    candidates = build_block_pairs(
        split_into_blocks(unit_vectors, k, block), block
    ).mapInArrow(
        score_block_pairs,
        "label int, vec_id bigint, other_id bigint, score double, level bigint",
    )
    top_k = top_per_group(candidates, ["vec_id"], [desc("level"), "other_id"], k)
    return top_k.select("vec_id", "rank", "label", "other_id", "score")


def nearest_in_label(
    embeddings: DataFrame, k: int = 5, dimensions: int = 64, block: int = 2048
) -> DataFrame:
    """Find each vector's exact ``k`` nearest neighbours within its label, ranked by rounded cosine similarity, then id.

    Each label, however large, is split into blocks of at most ``block`` nearby vectors. Each candidate block pair is
    scored in both directions with a single matrix product. Among duplicate vectors, only the ``k + 1`` lowest ids are
    searched: the rest can never rank in a top ``k``, and they reuse the neighbours of the last searched duplicate.
    """
    if k < 1:
        raise ValueError("k must be positive")
    normalized = normalize_embeddings(embeddings, dimensions).withColumn(
        "point", fingerprint("label", "unit")
    )
    representatives, metrics = materialize_with_metrics(
        top_per_group(normalized, ["point"], ["vec_id"], k + 1),
        crowded=count_if(col("rank") > k),
    )
    neighbours = _find_nearest_neighbours(representatives, k, block)
    if not metrics["crowded"]:
        return neighbours
    neighbours = materialize(neighbours)
    shared_neighbours = (
        representatives.filter(col("rank") > k)
        .select("point", "vec_id")
        .join(neighbours, "vec_id")
    )
    propagated = normalized.select("point", "vec_id").join(
        prepare_lookup(shared_neighbours.withColumnRenamed("vec_id", "last")), "point"
    )
    return neighbours.unionByName(
        propagated.filter("vec_id > last").drop("point", "last")
    )
