"""Approximate nearest-neighbour search by cosine similarity, in O(n log n) regardless of token distribution.

Each pass orders a description's tokens by a hash biased towards high weights, as in weighted MinHash. Distinct
descriptions are sorted by those token lists and split into blocks, so descriptions with high weighted overlap tend to
share a block. Scores within a block are exact, and each description keeps its top matches across all passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    log,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from vitrine.operators.cosine_blocks import (
    Terms,
    cosine_similarities,
    top_k_columns,
    levels,
)
from vitrine.operators.cosine_index import description_key, weighted_vectors
from vitrine.operators.layout import widen
from vitrine.operators.ranking import number_rows, top_per_group
from vitrine.workspace import materialize_with_metrics

BLOCK_DESCRIPTIONS = 512
_HASH_RANGE = 1 << 52
_MATCHES_SCHEMA = (
    "key string, matches array<struct<cost bigint, item_id bigint, score double>>"
)


def get_num_passes(blocks: int) -> int:
    """Return the pass count, which grows by three when ``blocks`` quadruples. A single block is exact in one pass."""
    return 1 if blocks <= 1 else 4 + math.ceil(1.5 * math.log2(blocks))


def _weighted_sampling_key(term: Column) -> Column:
    """Pair a token with its exponentially distributed sort key for the current ``pass``.

    The rate cycles through the weight, its square and 1, so that neighbours sharing common tokens are also found.
    """
    uniform_sample = (
        pmod(xxhash64("pass", term["token"]), lit(_HASH_RANGE)) + 0.5
    ) / _HASH_RANGE
    rate = F.pow(term["weight"] + 1e-6, col("pass") % 3)
    return struct(
        (-log(uniform_sample) / rate).alias("wait"), term["token"].alias("token")
    )


def _top_k_in_block(members: pa.StructArray, k: int) -> pa.RecordBatch:
    """Return each description's ``k`` nearest items within its block, ranked by rounded score, then id."""
    terms = Terms.of(members)
    id_lists = members.field("ids")
    ids = id_lists.flatten().to_numpy()
    id_order = np.argsort(ids)
    member_indices = np.repeat(
        np.arange(len(members)), pc.list_value_length(id_lists).to_numpy()
    )
    scores = cosine_similarities(terms, terms)[:, member_indices[id_order]]
    top_k = top_k_columns(np.arange(len(ids)) - len(ids) * levels(scores), k)
    top_scores = np.take_along_axis(scores, top_k, axis=1).ravel()
    flat_matches = pa.StructArray.from_arrays(
        [-levels(top_scores), ids[id_order[top_k.ravel()]], top_scores],
        ["cost", "item_id", "score"],
    )
    matches = pa.ListArray.from_arrays(
        np.arange(len(members) + 1) * top_k.shape[1], flat_matches
    )
    return pa.record_batch([members.field("key"), matches], names=["key", "matches"])


def find_approximate_matches(
    items: DataFrame, weights: DataFrame, k: int, passes: int | None = None
) -> DataFrame:
    """Return approximate top-``k`` ``matches`` (``item_id`` and exact ``score``) per description ``key``, best first.

    ``items`` and ``weights`` come from a single-scope ``CosineIndex``. A description's own items count as candidates,
    and it has fewer than ``k`` matches only if there are fewer than ``k`` items. More ``passes`` improve recall at the
    cost of runtime. The result is deterministic and independent of input partitioning.
    """

    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _top_k_in_block(block.values, k)
            for batch in batches
            for block in batch["members"]
        )

    keyed_items = items.select(
        "scope",
        "item_id",
        sort_array("tokens").alias("tokens"),
        description_key().alias("key"),
    )
    descriptions = (
        top_per_group(keyed_items, ["key"], ["item_id"], k)
        .groupBy("scope", "key", "tokens")
        .agg(sort_array(collect_list("item_id")).alias("ids"))
    )
    vectors, metrics = materialize_with_metrics(
        weighted_vectors(descriptions, weights), rows=count("*")
    )
    # Blocks are evenly sized, so when there are several, each is more than half full and can supply k matches.
    num_blocks = math.ceil(metrics["rows"] / max(BLOCK_DESCRIPTIONS, 2 * k))
    replicated = vectors.withColumn(
        "pass", explode(sequence(lit(1), lit(passes or get_num_passes(num_blocks))))
    )
    with_sort_key = replicated.withColumn(
        "turns", sort_array(transform("terms", _weighted_sampling_key))["token"]
    )
    block_members = number_rows(with_sort_key, ["turns", "key"], ["pass"]).selectExpr(
        "pass",
        f"position * {num_blocks} DIV total AS block",
        "struct(key, ids, terms) AS member",
    )
    scored = (
        widen(block_members, "pass", "block")
        .groupBy("pass", "block")
        .agg(collect_list("member").alias("members"))
        .mapInArrow(score_blocks, _MATCHES_SCHEMA)
    )
    top_ids_sql = f"slice(array_distinct(found.item_id), 1, {k})"
    return (
        scored.groupBy("key")
        .agg(sort_array(flatten(collect_list("matches"))).alias("found"))
        .selectExpr(
            "key",
            f"transform({top_ids_sql}, id -> found[array_position(found.item_id, id) - 1]) AS matches",
        )
    )
