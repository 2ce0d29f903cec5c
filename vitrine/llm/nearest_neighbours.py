"""Approximate maximum inner product search (MIPS) using a pruned neighbour graph per shard.

Distinct rows are hash-partitioned into shards of bounded size, so clusters, hot ids and duplicates cannot cause skew.
Each index row holds one shard and its graph. Queries run against every shard in batches of bounded size, and the
per-shard results are merged into a global top k.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from vitrine.llm.frames import (
    map_batches,
    sizes_to_offsets,
    concat_ranges,
    checkpoint,
    rebatch_by_key,
)
from vitrine.llm.pruned_graph import GraphSettings, beam_search, build_graph
from vitrine.operators.layout import prepare_lookup, widen
from vitrine.operators.ranking import top_per_group

# Each shard stores its distinct vectors, the row count and row ids for each vector, and the graph.
_INDEX_SCHEMA = "dimension int, shard bigint, vectors binary, copies binary, ids binary, graph binary"
_QUERIES_PER_STEP = 256
# Query blocks per shard replica. Together, these blocks are about the same size as the shard.
_BLOCKS_PER_VISIT = 4

SearchFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "x IS NOT NULL AND abs(x) < double('inf')"
    rows = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", "size(embedding) AS dimension"
    )
    return rows.filter(
        f"vec_id IS NOT NULL AND forall(embedding, x -> {is_finite}) AND exists(embedding, x -> x != 0)"
    )


def _assign_hash_buckets(rows: DataFrame, name: str, size: int) -> DataFrame:
    """Add hash bucket column ``name``, with up to roughly ``size`` distinct rows per dimension and bucket."""
    bucket_counts = prepare_lookup(
        rows.groupBy("dimension").agg(ceil(count("*") / size).alias("hands"))
    )
    bucket = pmod(xxhash64("vec_id", "embedding"), col("hands"))
    return rows.join(bucket_counts, "dimension").withColumn(name, bucket).drop("hands")


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Rescale to float32, which suffices for graph traversal. Scaling preserves inner product and distance rankings."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _build_shard_index(
    ids: np.ndarray, vectors: np.ndarray, settings: GraphSettings
) -> list[bytes]:
    distinct, nodes = np.unique(vectors, axis=0, return_inverse=True)
    sq_norms = (_scale_to_float32(distinct).astype(np.float64) ** 2).sum(axis=1)
    # Insert high-norm vectors first because they rank highest in most searches. Shuffle vectors with similar norms.
    order = np.lexsort(
        (
            np.random.default_rng(0).random(len(distinct)),
            -np.round(np.log(sq_norms + 1e-30), 1),
        )
    )
    node_id_pairs = np.unique(np.column_stack([np.argsort(order)[nodes], ids]), axis=0)
    distinct = distinct[order]
    # Add a coordinate that equalises all norms, reducing MIPS to Euclidean nearest neighbour search.
    augmented = np.column_stack(
        [_scale_to_float32(distinct), np.sqrt(sq_norms.max() - sq_norms[order])]
    )
    graph = build_graph(augmented.astype(np.float32), settings)
    return [
        part.tobytes()
        for part in (
            distinct,
            np.bincount(node_id_pairs[:, 0]),
            node_id_pairs[:, 1],
            graph,
        )
    ]


def build_index(
    vectors: DataFrame,
    shard_rows: int = 8192,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Index each ``embedding`` by ``vec_id``, returning a DataFrame that can be saved and reused across searches.

    Rows are skipped if the id is null, or the vector is null, all zeros, or contains a null or non-finite value.
    Exact duplicates are dropped, but different vectors with the same id are kept as separate rows. Vectors of different
    dimensions are indexed separately. Other columns are ignored.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Any]]:
        for rows in rebatch_by_key(batches, "key"):
            parts = _build_shard_index(
                rows["vec_id"].to_numpy(), _to_matrix(rows["embedding"]), settings
            )
            yield [
                rows["dimension"][:1],
                rows["shard"][:1],
                *([part] for part in parts),
            ]

    sharded = _assign_hash_buckets(
        _filter_valid_vectors(vectors), "shard", shard_rows
    ).withColumn("key", expr("shiftleft(shard, 31) + dimension"))
    return checkpoint(
        map_batches(
            widen(sharded.distinct(), "key").sortWithinPartitions("key"),
            build_shards,
            _INDEX_SCHEMA,
        )
    )


def _search_shard(
    shard: dict[str, Any], queries: pa.StructArray, k: int, search_fn: SearchFn
) -> Iterator[list[np.ndarray]]:
    """Yield each query's top ``k`` rows among the candidates from ``search_fn``, rescored on the original vectors."""
    vectors = np.frombuffer(shard["vectors"]).reshape(-1, shard["dimension"])
    graph = np.frombuffer(shard["graph"], np.int32).reshape(len(vectors), -1)
    rows_per_node = np.frombuffer(shard["copies"], np.int64)
    ids = np.frombuffer(shard["ids"], np.int64)
    for start in range(0, len(queries), _QUERIES_PER_STEP):
        batch = queries[start : start + _QUERIES_PER_STEP]
        query_ids, query_vectors = batch.field("vec_id").to_numpy(), _to_matrix(
            batch.field("embedding")
        )
        candidates = search_fn(vectors, graph, query_vectors)
        scores = np.column_stack(
            [(vectors[nodes] * query_vectors).sum(axis=1) for nodes in candidates.T]
        )
        # Only a node's k smallest ids can reach the top k. Take one extra in case the query's own id is among them.
        counts = np.where(
            candidates >= 0, np.minimum(rows_per_node[candidates], k + 1), 0
        )
        candidate_ids = ids[
            concat_ranges(
                sizes_to_offsets(rows_per_node)[candidates.ravel()], counts.ravel()
            )
        ]
        query_indices = np.repeat(np.arange(len(batch)), counts.sum(axis=1))
        scores = np.repeat(scores, counts.ravel())
        order = np.lexsort((candidate_ids, -scores, query_indices))
        order = order[candidate_ids[order] != query_ids[query_indices[order]]]
        top_k = order[
            np.arange(len(order))
            - np.searchsorted(query_indices[order], query_indices[order])
            < k
        ]
        yield [query_ids[query_indices[top_k]], candidate_ids[top_k], scores[top_k]]


def _search(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int, search_fn: SearchFn
) -> DataFrame:
    def search_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[np.ndarray]]:
        for batch in batches:
            for row, block in enumerate(batch["queries"]):
                (shard,) = batch.drop_columns(["queries"])[row : row + 1].to_pylist()
                yield from _search_shard(shard, block.values, k, search_fn)

    valid_queries = _filter_valid_vectors(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    query_blocks = checkpoint(
        _assign_hash_buckets(valid_queries, "block", block_rows)
        .groupBy("dimension", "block")
        .agg(collect_list(struct("vec_id", "embedding")).alias("queries"))
        .selectExpr("dimension", "queries", f"block DIV {_BLOCKS_PER_VISIT} AS wave")
    )

    def replicate_by(name: str, rows: DataFrame, other_side: DataFrame) -> DataFrame:
        max_bucket = prepare_lookup(
            other_side.groupBy("dimension").agg(F.max(name).alias("last"))
        )
        replicated = rows.join(max_bucket, "dimension").withColumn(
            name, expr("explode(sequence(0, last))")
        )
        return widen(replicated.drop("last"), *join_keys)

    join_keys = ["dimension", "shard", "wave"]
    block_shard_pairs = replicate_by("shard", query_blocks, index).join(
        replicate_by("wave", index, query_blocks).hint("merge"), join_keys
    )
    candidates = map_batches(
        block_shard_pairs,
        search_partition,
        "query_id bigint, vec_id bigint, score double",
    )
    top_k = top_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score")


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int = 96,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the exact inner product in double precision, with ties broken by the smaller id. A query never matches
    its own id. Queries use the same schema and validation as indexed rows. A query returns fewer than ``k`` rows if too
    few candidates share its dimension, and none if the index is empty. If several query vectors share an id, only the
    lexicographically smallest is used. A larger ``beam_width`` improves recall at the cost of search time.
    """

    def search_graph(
        vectors: np.ndarray, graph: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        return beam_search(
            _scale_to_float32(vectors),
            graph,
            _scale_to_float32(query_vectors, axis=1),
            max(beam_width, k + 1),
        )

    return _search(index, queries, k, block_rows, search_graph)


def measure_recall(
    index: DataFrame,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    block_rows: int = 4096,
) -> float:
    """Compute recall@k of ``results`` against a brute-force search. Return 1 if there are no true neighbours."""

    def search_brute_force(
        vectors: np.ndarray, graph: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        return np.argsort(-query_vectors @ vectors.T, axis=1)[:, : k + 1]

    hits = results.select("query_id", "vec_id", lit(1).alias("hit"))
    ground_truth = _search(index, queries, k, block_rows, search_brute_force).join(
        hits, ["query_id", "vec_id"], "left"
    )
    return ground_truth.agg(
        expr("coalesce(try_divide(count(hit), count(*)), 1D)")
    ).first()[0]
