"""Tests for cosine similarity between dense vectors, checked against the full NumPy similarity matrix."""

import numpy as np
import pytest

from tests.support import assert_rows
from vitrine.operators import metric_blocks
from vitrine.operators.embeddings import (
    mean_cosines,
    nearest_in_label,
    normalize_embeddings,
)
from vitrine.sources.tables import SCHEMAS, rows_to_dataframe


def create_embeddings_df(spark, vectors, labels):
    return rows_to_dataframe(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        SCHEMAS["embeddings"],
    )


def cosine_rows(vectors, labels):
    """Yield each vector's id, the ids of the other vectors with its label, and its cosine similarity to each."""
    stored_vectors = vectors.astype(np.float32).astype(float)
    unit_vectors = stored_vectors / np.maximum(
        np.linalg.norm(stored_vectors, axis=1, keepdims=True), 1e-300
    )
    for vec_id, label in enumerate(labels):
        other_ids = np.flatnonzero(
            (labels == label) & (np.arange(len(labels)) != vec_id)
        )
        yield vec_id, other_ids, unit_vectors[other_ids] @ unit_vectors[vec_id]


def brute_force_neighbours(vectors, labels, k):
    return [
        {
            "vec_id": vec_id,
            "rank": rank,
            "label": labels[vec_id],
            "other_id": other_ids[idx],
            "score": scores[idx],
        }
        for vec_id, other_ids, scores in cosine_rows(vectors, labels)
        for rank, idx in enumerate(np.lexsort((other_ids, -scores.round(6)))[:k], 1)
    ]


def make_clustered_vectors(clusters, size, outliers):
    rng = np.random.default_rng(1)
    members = rng.normal(size=(clusters, 64)).repeat(size, axis=0) + 0.2 * rng.normal(
        size=(clusters * size, 64)
    )
    return rng.permutation(np.vstack([members, rng.normal(size=(outliers, 64))]))


@pytest.fixture(scope="module")
def awkward():
    """Low-dimensional edge cases: many ties and duplicates, scaled and zero vectors, and labels with 1-3 members."""
    rng = np.random.default_rng(0)
    lattice = rng.integers(-2, 3, (300, 3)).astype(float)
    vectors = np.vstack(
        [
            lattice,
            np.tile([1.0, 2, 3], (200, 1)),
            np.zeros((9, 3)),
            rng.normal(size=(200, 3)),
        ]
    )
    labels = np.concatenate([[7, 8, 8, 9, 9, 9], rng.integers(0, 2, len(vectors) - 6)])
    return rng.permutation(vectors), labels


@pytest.mark.parametrize(("k", "block"), [(5, 24), (1, 2048), (7, 6)])
def test_neighbours_match_numpy_across_blocks_and_districts(
    spark, as_on_a_cluster, monkeypatch, awkward, k, block
):
    monkeypatch.setattr(metric_blocks, "DISTRICT_BLOCKS", 8)
    assert_rows(
        nearest_in_label(
            create_embeddings_df(spark, *awkward), k, dimensions=3, block=block
        ),
        brute_force_neighbours(*awkward, k),
    )


def test_blocking_prunes_most_pairs_of_clustered_vectors_without_losing_neighbours(
    spark,
):
    vectors = make_clustered_vectors(clusters=40, size=100, outliers=40)
    labels = np.zeros(len(vectors), int)
    embeddings_df = create_embeddings_df(spark, vectors, labels)
    blocks = metric_blocks.split_into_blocks(
        normalize_embeddings(embeddings_df, 64), k=5, size=64
    )
    pair_count_expr = (
        "sum(size(hosts) * if(size(guests) > 0, size(guests), size(hosts)))"
    )
    assert (
        metric_blocks.build_block_pairs(blocks, 64)
        .selectExpr(pair_count_expr)
        .first()[0]
        < 0.05 * len(vectors) ** 2
    )
    assert_rows(
        nearest_in_label(embeddings_df, block=64),
        brute_force_neighbours(vectors, labels, 5),
    )


def test_mean_cosines_match_similarity_matrix_row_means(spark, awkward):
    expected = [
        {
            "vec_id": vec_id,
            "label": awkward[1][vec_id],
            "others": len(ids),
            "mean_cosine": row.mean() if len(ids) else None,
        }
        for vec_id, ids, row in cosine_rows(*awkward)
    ]
    assert_rows(
        mean_cosines(create_embeddings_df(spark, *awkward), dimensions=3), expected
    )


def test_empty_input_returns_no_neighbours(spark):
    assert not nearest_in_label(
        rows_to_dataframe(spark, [], SCHEMAS["embeddings"])
    ).collect()
