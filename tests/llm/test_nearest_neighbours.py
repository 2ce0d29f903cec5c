"""Tests for the pruned-graph index against brute-force search."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size, spark_partition_id

from tests.llm.brute_force import create_df
from vitrine.llm import nearest_neighbours
from vitrine.llm.nearest_neighbours import build_index, measure_recall, search_index
from vitrine.llm.pruned_graph import GraphSettings, robust_prune

SCHEMA = "vec_id bigint, embedding array<float>"


def test_pruning_keeps_diverse_edges_and_relaxation_adds_long_edge():
    points = np.array([[0, 0], [1, 0], [2, 0], [0, 1.5], [10, 0]], np.float32)

    def prune_edges(relaxation):
        candidates = np.array([[4, -1, 3, 2, 1]])
        return robust_prune(
            points, np.array([0]), candidates, GraphSettings(4, relaxation=relaxation)
        )[0].tolist()

    assert (prune_edges(1.0), prune_edges(1.2)) == ([1, 3, -1, -1], [1, 3, 4, -1])


@pytest.mark.parametrize("length_spread", [0, 0.5])
def test_recall_with_dense_cluster_and_duplicate_vectors(spark, length_spread):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 48))
    vectors[1::15] = vectors[1] + 0.05 * vectors[1::15]
    vectors *= rng.lognormal(0, length_spread, (6000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32).astype(float)
    vectors_df = create_df(spark, enumerate(vectors.tolist()), SCHEMA)
    index = build_index(vectors_df, shard_rows=2000)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result_df = search_index(index, queries_df, k=20, block_rows=100)
    actual, ground_truth = result_df.collect(), set()
    for query_id in range(0, 6000, 20):
        ranked_ids = np.argsort(
            -(vectors * vectors[query_id]).sum(axis=1), kind="stable"
        )
        ground_truth |= {
            (query_id, vec_id) for vec_id in ranked_ids[ranked_ids != query_id][:20]
        }
    recall = len(ground_truth & {(row.query_id, row.vec_id) for row in actual}) / len(
        ground_truth
    )
    assert len(actual) == len(ground_truth) and recall >= 0.95
    assert all(
        row.score == (vectors[row.query_id] * vectors[row.vec_id]).sum()
        for row in actual
    )
    assert measure_recall(index, queries_df, result_df, 20) == pytest.approx(recall)


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    valid = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [0, 2]),
        (2, [0, -3]),
        (3, [-(2.0**100), 0]),
        (4, [1, 1, 1]),
    ]
    invalid = [
        (5, None),
        (6, []),
        (7, [0, 0]),
        (8, [1, None]),
        (9, [np.nan, 1]),
        (10, [-np.inf, 1]),
        (None, [1, 1]),
    ]
    vectors_df = create_df(spark, valid + invalid, SCHEMA).withColumns(
        {"shard": lit("x"), "score": lit(0)}
    )
    actual = sorted(
        map(tuple, search_index(build_index(vectors_df), vectors_df, k=20).collect())
    )
    assert actual[:3] == [(0, 1, 1, 0.0), (0, 2, 2, 0.0), (0, 3, 3, -(2.0**100))]
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in range(4) for rank in (1, 2, 3)
    ]
    assert not search_index(
        build_index(vectors_df.limit(0)), vectors_df, k=20
    ).collect()


def test_skewed_id_does_not_exceed_shard_size_limit(spark):
    vectors_df = spark.range(3000).selectExpr(
        "7L AS vec_id", "array(1F, float(id % 600)) AS embedding"
    )
    shard_sizes = [
        len(shard.ids) // 8
        for shard in build_index(vectors_df, shard_rows=100).collect()
    ]
    assert sum(shard_sizes) == 600 and max(shard_sizes) <= 100


def test_duplicate_query_id_uses_smallest_vector(spark):
    index = build_index(create_df(spark, [(1, [1, 0]), (2, [0, 1])], SCHEMA))
    result_df = search_index(
        index, create_df(spark, [(0, [2, 1]), (0, [1, 3])], SCHEMA), k=20
    )
    assert sorted(result_df.collect()) == [(0, 1, 2, 3.0), (0, 2, 1, 1.0)]


def test_queries_to_one_shard_are_spread_across_tasks(spark, monkeypatch):
    vectors_df = spark.range(1, 401).selectExpr(
        "id AS vec_id", "array(float(sin(id)), float(cos(id))) AS embedding"
    )
    index = build_index(vectors_df)
    map_batches = nearest_neighbours.map_batches
    inputs = []
    monkeypatch.setattr(
        nearest_neighbours,
        "map_batches",
        lambda *args: inputs.append(args[0]) or map_batches(*args),
    )
    assert search_index(index, vectors_df, k=1, block_rows=4).count() == 400
    queries_per_partition = (
        inputs[0].groupBy(spark_partition_id()).agg(F.sum(size("queries"))).collect()
    )
    assert index.count() == 1 and max(count for _, count in queries_per_partition) < 200
