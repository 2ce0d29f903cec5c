"""Blocking and block-pair pruning for exact nearest-neighbour search over unit vectors.

Each block has a centre and an angular radius. A vector's ``k``-th highest similarity within its block is a lower bound
(``floor``) on its ``k``-th highest overall. By the triangle inequality, all its neighbours therefore lie within a known
angle of the block's centre. The largest such angle is the block's search radius (``reach``). Two blocks are compared
only if the angle between their centres is at most one's search radius plus the other's radius. Block assignment affects
only how many comparisons are pruned. A zero vector is treated as orthogonal to every other vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, ceil, count, expr, xxhash64

from vitrine.operators.cosine_blocks import SCORE_DECIMALS, levels
from vitrine.operators.layout import prepare_lookup, widen
from vitrine.workspace import materialize

DISTRICT_BLOCKS = 1024
_PIVOTS = 256
_PIVOT_RANKS = 3
# Unrelated high-dimensional vectors are nearly orthogonal, so wider clusters would not be separable.
_CLUSTER_COSINE = math.cos(math.radians(35))
_MIN_CLUSTER_SIZE = 16
# Allows for floating-point error in arccos near 1.
_ANGLE_TOLERANCE = 1e-6

_BLOCK_SCHEMA = """
    label int, block bigint, size bigint, centre array<double>, radius double, reach double,
    members array<struct<vec_id bigint, floor double, unit array<double>>>"""
_ASSIGNMENT_SCHEMA = "host bigint, district bigint, party bigint, block bigint"


class BlockVectors(NamedTuple):
    """Unit vectors, each with the minimum cosine similarity a candidate needs to be its neighbour."""

    ids: np.ndarray
    floors: np.ndarray
    units: np.ndarray

    @classmethod
    def of(cls, members: pa.StructArray) -> BlockVectors:
        """Convert the members of one or more blocks from Arrow to NumPy."""
        ids, thresholds, unit_vectors = members.flatten()
        return cls(ids.to_numpy(), thresholds.to_numpy(), _to_matrix(unit_vectors))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _sort_by_nearest_pivots(unit_vectors: DataFrame) -> DataFrame:
    """Sort each label's vectors by their nearest sampled pivots, so that a cluster spans few partitions."""
    sample = unit_vectors.orderBy(xxhash64("vec_id")).select("unit").take(_PIVOTS)
    pivots = np.array([row.unit for row in sample])

    @arrow_udf("bigint")
    def nearest_pivots(vectors: pa.Array) -> pa.Array:
        ranked = np.argsort(-_to_matrix(vectors) @ pivots.T, axis=1)[:, :_PIVOT_RANKS]
        return pa.array(ranked @ _PIVOTS ** np.arange(ranked.shape[1])[::-1])

    sort_keys = ["label", "cell", "vec_id"]
    return (
        unit_vectors.withColumn("cell", nearest_pivots("unit"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )


def _find_clusters(unit_vectors: np.ndarray, min_size: int) -> Iterator[np.ndarray]:
    """Yield each tight cluster's row indices, then the unassigned rows. Leaders are resampled until no cluster forms."""
    unassigned, rng = np.arange(len(unit_vectors)), np.random.default_rng(0)
    while len(unassigned) >= min_size:
        is_near = (
            unit_vectors[unassigned]
            @ unit_vectors[rng.permutation(unassigned)[:_PIVOTS]].T
            >= _CLUSTER_COSINE
        )
        leaders = np.where(is_near.any(axis=1), is_near.argmax(axis=1), _PIVOTS)
        valid_leaders = np.flatnonzero(np.bincount(leaders)[:_PIVOTS] >= min_size)
        if not len(valid_leaders):
            break
        yield from (unassigned[leaders == leader] for leader in valid_leaders)
        unassigned = unassigned[~np.isin(leaders, valid_leaders)]
    yield unassigned


def _bisect_rows(
    unit_vectors: np.ndarray, rows: np.ndarray, size: int
) -> Iterator[np.ndarray]:
    """Recursively bisect ``rows`` along their direction of widest spread until each part has at most ``size`` rows."""
    if len(rows) > size:
        vectors = unit_vectors[rows]
        farthest = vectors[np.argmin(vectors @ vectors.sum(axis=0))]
        projections = vectors @ (farthest - vectors[np.argmin(vectors @ farthest)])
        for half in np.array_split(rows[np.argsort(projections)], 2):
            yield from _bisect_rows(unit_vectors, half, size)
    elif len(rows):
        yield rows


def _summarize_block(
    ids: np.ndarray, unit_vectors: np.ndarray, k: int
) -> dict[str, Any]:
    centre = unit_vectors.sum(axis=0)
    centre /= np.linalg.norm(centre) or 1
    scores = unit_vectors @ unit_vectors.T
    np.fill_diagonal(scores, -1)
    kth_scores = (
        np.partition(scores, -k, axis=1)[:, -k]
        if len(ids) > k
        else np.full(len(ids), -1.0)
    )
    # A slightly lower score can round to the same value and then win the tie-break on id.
    thresholds = (levels(kth_scores) - 0.51) / 10**SCORE_DECIMALS
    centre_angles = _angles(unit_vectors @ centre) + _ANGLE_TOLERANCE
    vectors = pa.ListArray.from_arrays(
        np.arange(len(ids) + 1, dtype=np.int32) * unit_vectors.shape[1],
        unit_vectors.ravel(),
    )
    members = pa.StructArray.from_arrays(
        [ids, thresholds, vectors], ["vec_id", "floor", "unit"]
    )
    return {
        "block": [ids.min()],
        "size": [len(ids)],
        "centre": [centre],
        "radius": [centre_angles.max()],
        "reach": [(centre_angles + _angles(thresholds)).max()],
        "members": pa.ListArray.from_arrays([0, len(ids)], members),
    }


def split_into_blocks(unit_vectors: DataFrame, k: int, size: int) -> DataFrame:
    """Split each label's ``unit`` vectors into blocks of at most ``size`` for a ``k``-nearest-neighbour search."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label_offsets = np.unique(batch["label"].to_numpy(), return_index=True)[1]
            for label_batch in (
                batch[start:end]
                for start, end in pairwise([*label_offsets, len(batch)])
            ):
                ids = label_batch["vec_id"].to_numpy()
                vectors = _to_matrix(label_batch["unit"])
                for cluster in _find_clusters(vectors, max(_MIN_CLUSTER_SIZE, k + 1)):
                    for rows in _bisect_rows(vectors, cluster, size):
                        yield pa.record_batch(
                            {
                                "label": label_batch["label"][:1],
                                **_summarize_block(ids[rows], vectors[rows], k),
                            }
                        )

    return materialize(
        _sort_by_nearest_pivots(
            unit_vectors.select("vec_id", "label", "unit")
        ).mapInArrow(split_batches, _BLOCK_SCHEMA)
    )


def _assign_block_pairs(
    left: pa.StructArray, right: pa.StructArray, bucket: int, size: int
) -> pa.RecordBatch:
    """Assign candidate block pairs to chunks of about ``size`` vectors, keyed by the larger block (``host``)."""

    def get_pairwise_field(name: str) -> tuple[np.ndarray, np.ndarray]:
        return left.field(name).to_numpy()[:, None], right.field(name).to_numpy()

    (left_id, right_id), (left_size, right_size) = get_pairwise_field(
        "block"
    ), get_pairwise_field("size")
    (left_radius, right_radius), (left_reach, right_reach) = get_pairwise_field(
        "radius"
    ), get_pairwise_field("reach")
    centre_angles = _angles(
        _to_matrix(left.field("centre")) @ _to_matrix(right.field("centre")).T
    )
    in_range = centre_angles <= np.maximum(
        left_reach + right_radius, left_radius + right_reach
    )
    is_candidate = in_range & (
        (right_size < left_size) | ((right_size == left_size) & (right_id < left_id))
    )
    chunk_ids = np.where(
        right_id == left_id,
        -1,
        (np.cumsum(is_candidate * right_size, axis=1) - 1) // size,
    )
    rows, columns = np.nonzero(is_candidate | (right_id == left_id))
    group_keys = np.column_stack(
        [left_id[rows, 0], np.full(len(rows), bucket), chunk_ids[rows, columns]]
    )
    assignments = np.vstack(
        [
            np.column_stack([group_keys, block_ids])
            for block_ids in (right_id[columns], left_id[rows, 0])
        ]
    )
    return pa.record_batch(
        list(np.unique(assignments, axis=0).T),
        names=["host", "district", "party", "block"],
    )


def build_block_pairs(blocks: DataFrame, size: int) -> DataFrame:
    """Return rows of left (``hosts``) and right (``guests``) vectors that cover each candidate block pair exactly once.

    Each block also gets one self-comparison row with empty ``guests``. Pairs are selected by comparing only block
    centres, one pair of hash buckets (``district``) at a time.
    """

    def assign_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left_blocks, right_blocks, bucket in zip(
                batch["hosts"], batch["guests"], batch["visiting"], strict=True
            ):
                yield _assign_block_pairs(
                    left_blocks.values, right_blocks.values, bucket.as_py(), size
                )

    bucket_counts = prepare_lookup(
        blocks.groupBy("label").agg(
            ceil(count("*") / DISTRICT_BLOCKS).alias("districts")
        )
    )
    buckets = (
        blocks.join(bucket_counts, "label")
        .groupBy(
            "label", "districts", expr("pmod(xxhash64(block), districts) AS district")
        )
        .agg(
            expr(
                "sort_array(collect_list(struct(block, size, centre, radius, reach))) AS balls"
            )
        )
    )
    all_buckets_sql = "explode(sequence(0, districts - 1))"
    join_keys = ["label", "hosting", "visiting"]
    left = buckets.selectExpr(
        "label",
        "district AS hosting",
        f"{all_buckets_sql} AS visiting",
        "balls AS hosts",
    )
    right = buckets.selectExpr(
        "label",
        f"{all_buckets_sql} AS hosting",
        "district AS visiting",
        "balls AS guests",
    )
    assignments = (
        widen(left, *join_keys)
        .join(widen(right, *join_keys).hint("merge"), join_keys)
        .mapInArrow(assign_pairs, _ASSIGNMENT_SCHEMA)
    )

    group_keys = ["host", "district", "party"]
    members = widen(blocks.select("block", "label", "members"), "block")
    assigned_members = widen(assignments, "block").join(members.hint("merge"), "block")
    return (
        widen(assigned_members, *group_keys)
        .groupBy(*group_keys, "label")
        .agg(
            expr("flatten(collect_list(members) FILTER (WHERE block = host)) AS hosts"),
            expr(
                "flatten(collect_list(members) FILTER (WHERE block != host)) AS guests"
            ),
        )
        .select("label", "hosts", "guests")
    )
