"""Top-k search with independent random tie-breaking for each request.

A tie can span most of the catalog, so tied items are never enumerated per request. Items with the same description and
category form a *stratum*, and each item belongs to exactly one. The index stores only a stratum's first few members, as
placeholders. For each request, their sampling keys are the smallest order statistics of independent exponential
variables, one per stratum member. Merging by these keys gives a prefix of a uniformly random permutation of all tied
items. Only the selected placeholders are then replaced with members sampled from their strata.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    expr,
    floor,
    struct,
    to_json,
    xxhash64,
)

from vitrine.functions.randomness import random_key, to_uniform
from vitrine.operators.cosine_blocks import SCORE_DECIMALS
from vitrine.operators.cosine_index import CosineIndex, description_key
from vitrine.operators.layout import fingerprint, once
from vitrine.operators.ranking import number_rows
from vitrine.sources.keyed_tables import KeyedTable
from vitrine.workspace import run_concurrently


def _sample_position() -> Column:
    """Return the position selected by draw number ``turn`` when sampling from ``size`` members without replacement.

    Draw ``i`` selects an offset among the ``size - i`` remaining members. Adjusting for the earlier draws in reverse
    order converts that offset to a position in the full stratum.
    """

    def sample_offset(draw_index: Column) -> Column:
        return floor(
            to_uniform(xxhash64("member_seed", draw_index)) * (col("size") - draw_index)
        )

    previous_draws = expr("slice(sequence(turn, 0, -1), 2, turn)")
    return aggregate(
        previous_draws,
        sample_offset(col("turn")),
        lambda acc, i: acc + (acc >= sample_offset(i)).cast("long"),
    )


def _uniform_from_seeds(seeds: np.ndarray) -> np.ndarray:
    """Hash each 64-bit seed to a uniform value in [0, 1)."""
    for _ in range(3):
        seeds = (seeds ^ (seeds >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return (seeds >> np.uint64(11)) / 2**53


def _compute_sampling_keys(
    queries: pa.StructArray, items: pa.StructArray
) -> np.ndarray:
    """Compute the exponential order statistic for each request and placeholder, mapped to [0, 1).

    Each request's key must begin with its seed.
    """
    request_seeds = np.array(
        [int(key.partition(" ")[0]) for key in queries.field("key").to_pylist()]
    ).view(np.uint64)
    draw_indices = items.field("rank").to_numpy() - 1
    strata = items.field("item")
    sizes = strata.field("size").to_numpy()
    stratum_seeds = strata.field("stratum_seed").to_numpy().view(np.uint64)
    order_stats = np.zeros((len(queries), len(items)))
    for draw_index in range(draw_indices.max() + 1):
        active_mask = draw_indices >= draw_index
        draws = _uniform_from_seeds(
            request_seeds[:, None] + stratum_seeds[active_mask] + np.uint64(draw_index)
        )
        order_stats[:, active_mask] -= np.log1p(-draws) / (
            sizes[active_mask] - draw_index
        )
    return order_stats / (1 + order_stats)


@dataclass(frozen=True)
class StrataIndex:
    """A cosine index of placeholders and a member table keyed by stratum and position, reusable across batches."""

    places: CosineIndex
    members: KeyedTable

    @classmethod
    def build(cls, items: DataFrame, weights: DataFrame, k: int) -> StrataIndex:
        """Index items as in :meth:`CosineIndex.build`. Items must have a ``category`` column."""
        stratified = items.withColumn(
            "stratum", fingerprint(description_key(), "category")
        )
        members = number_rows(
            stratified, ["item_id"], by=["stratum"]
        ).withColumnRenamed("total", "size")
        placeholders = members.filter(col("position") < k).withColumn(
            "stratum_seed", xxhash64("stratum")
        )
        tables = run_concurrently(
            items.sparkSession,
            lambda: CosineIndex.build(placeholders, weights, k),
            lambda: KeyedTable.of(
                members.drop("scope", "tokens", "cap", "size"), ["stratum", "position"]
            ),
        )
        return cls(*tables)

    def plus(self, other: StrataIndex) -> StrataIndex:
        """Merge this index with a newly built index that covers different scopes."""
        return StrataIndex(
            self.places.plus(other.places), self.members.plus(other.members)
        )

    def search(
        self,
        queries: DataFrame,
        weights: DataFrame,
        key_columns: Sequence[str],
        seed: int,
    ) -> DataFrame:
        """Search as in :meth:`CosineIndex.search`, with rounded scores and random tie-breaking.

        Ties are broken independently for each distinct value of ``key_columns``.
        """
        request_seed = xxhash64(random_key(seed, "clock", *key_columns))
        requests = queries.withColumn(
            "key", concat_ws(" ", request_seed, to_json(struct(*key_columns)))
        )
        candidates = self.places.candidates(
            requests.select("scope", "tokens", "key"), weights, _compute_sampling_keys
        )
        members = self.members.lookup()
        item_columns = members.drop("stratum", "position").columns
        return (
            self.places.winners(candidates, "tie", "entry.item.item_id")
            .selectExpr(
                "key",
                "rank",
                "level",
                "entry.item.stratum",
                "entry.item.size",
                "entry.rank - 1 AS turn",
            )
            .join(requests.select("key", *key_columns), "key")
            .withColumn(
                "member_seed", random_key(seed, "member", *key_columns, "stratum")
            )
            .withColumn("position", once(_sample_position()))
            .join(members, ["stratum", "position"])
            .selectExpr(
                *key_columns,
                "rank",
                *item_columns,
                f"level / {10**SCORE_DECIMALS} AS score",
            )
        )
