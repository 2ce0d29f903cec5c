"""Tests for approximate nearest neighbours: recall, exact scores and bounded cost. All catalogs are synthetic."""

import numpy as np
import pytest

from tests.support import collect_rows
from vitrine.operators import hashed_blocking
from vitrine.operators.similarity import find_similar_items_approx
from vitrine.sources.tables import rows_to_dataframe

SCHEMA = "item_id bigint, tokens array<string>"


def make_uniform_tokens(count, length):
    """Sample a style, a category and materials (from 30 words). No token is rare, so exact search compares all pairs."""
    rng = np.random.default_rng(length)
    return np.column_stack(
        [
            rng.integers(0, 5, (count, 2)) + [0, 5],
            rng.integers(10, 40, (count, length - 2)),
        ]
    )


def create_catalog_df(spark, tokens):
    return rows_to_dataframe(spark, enumerate(tokens.astype(str).tolist()), SCHEMA)


@pytest.mark.parametrize("length", [3, 9, 20])
def test_recall_against_brute_force_is_at_least_90_percent(spark, length):
    tokens = make_uniform_tokens(4000, length)
    counts = (tokens[:, :, None] == np.arange(40)).sum(axis=1)
    vectors = counts * np.log(4001 / ((counts > 0).sum(axis=0) + 1))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    exact_scores = vectors @ vectors.T
    np.fill_diagonal(exact_scores, -1)

    result = (
        find_similar_items_approx(create_catalog_df(spark, tokens))
        .orderBy("item_id", "rank")
        .toArrow()
    )
    item_ids, ranks, other_ids, scores = (
        column.to_numpy().reshape(4000, 5) for column in result.columns
    )
    assert (ranks == np.arange(1, 6)).all() and np.diff(np.sort(other_ids)).all()
    assert (
        np.allclose(scores, exact_scores[item_ids, other_ids], rtol=0, atol=1e-9)
        and (np.diff(scores.round(6)) <= 0).all()
    )
    assert (scores >= np.partition(exact_scores, -5)[:, [-5]] - 1e-6).mean() >= 0.9


def test_candidate_pairs_scale_roughly_linearly_with_item_count(spark, monkeypatch):
    original_widen = hashed_blocking.widen
    captured_dfs = []
    monkeypatch.setattr(
        hashed_blocking,
        "widen",
        lambda df, *keys: captured_dfs.append(df) or original_widen(df, *keys),
    )
    for count in (4000, 8000):
        find_similar_items_approx(
            create_catalog_df(spark, make_uniform_tokens(count, 9))
        )
    small, large = (
        df.groupBy("pass", "block").count().toArrow()["count"].to_numpy()
        for df in captured_dfs
    )
    assert (
        large.max() <= hashed_blocking.BLOCK_DESCRIPTIONS
        and (large**2).sum() < 2.4 * (small**2).sum()
    )


def test_duplicate_and_unrelated_items_get_k_neighbours_regardless_of_partitioning(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(hashed_blocking, "BLOCK_DESCRIPTIONS", 1)
    rows = [(n, ["all", "hot" if n % 3 == 0 else f"own{n}"]) for n in range(90)] + [
        (91, ["all"])
    ]
    first, second = (
        collect_rows(
            find_similar_items_approx(
                rows_to_dataframe(spark, rows, SCHEMA).repartition(num_partitions)
            ).orderBy("item_id", "rank")
        )
        for num_partitions in (1, 7)
    )
    assert first == second and len(
        {(row["item_id"], row["other_id"]) for row in first}
    ) == 5 * len(rows)
    assert all(
        row["score"] == pytest.approx(float(row["item_id"] % 3 == 0)) for row in first
    )


@pytest.mark.parametrize("count", [0, 3])
def test_tiny_catalog_returns_all_other_items(spark, count):
    items_df = rows_to_dataframe(spark, [(n, [str(n)]) for n in range(count)], SCHEMA)
    assert find_similar_items_approx(items_df).count() == count * (count - 1)
