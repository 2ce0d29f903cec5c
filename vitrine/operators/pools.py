"""Candidate pools: the documents used to fit each query's TF-IDF weights.

A pool starts with only the query and is widened one full tier at a time until it reaches its minimum size:

1. the catalog partition (``shelf``): the segment's items in any of the side's categories;
2. the segment's items that share the query's first or second style;
3. tier 2 again, plus the items in the request folder.

Only tier 1 items can be recommended; the other tiers only contribute counts, so pool members are never
materialized. A partition that is large enough serves as a shared pool for all its queries. The counts of a widened
pool are computed from per-style totals using inclusion-exclusion.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    map_from_arrays,
    substring_index,
    when,
)

from vitrine.functions.text import build_tokens, split_list
from vitrine.operators.layout import prepare_lookup
from vitrine.operators.tfidf import idf
from vitrine.sources.keyed_tables import KeyedTable
from vitrine.vocabulary import BOTTOM_CATEGORIES, SEGMENTS, TOP_CATEGORIES
from vitrine.workspace import materialize_with_metrics


@dataclass(frozen=True)
class Side:
    """Configuration for one side: its categories, minimum pool size and maximum results per category."""

    categories: tuple[str, ...]
    min_pool: int
    cap: int


SIDES = {
    "top": Side(TOP_CATEGORIES, min_pool=100, cap=6),
    "bottom": Side(BOTTOM_CATEGORIES, min_pool=60, cap=5),
}
REQUEST_FOLDER = "temp"
STYLE_TOKENS = ("whole", "split")

# The "both" facet has a negative sign to avoid double-counting items that share both styles with a query.
_STYLE_FACETS = """filter(array(
    named_struct('facet', concat('first,', nullif(split_part(style, ',', 1), '')), 'sign', 1),
    named_struct('facet', concat('second,', nullif(split_part(style, ',', 2), '')), 'sign', 1),
    named_struct(
        'facet', concat('both,', nullif(split_part(style, ',', 1), ''), ',', nullif(split_part(style, ',', 2), '')),
        'sign', -1)
), entry -> entry.facet IS NOT NULL)"""
_FACETS = f"array_append({_STYLE_FACETS}, named_struct('facet', 'folder', 'sign', 0))"


def _lookup(mapping: Mapping[str, int], key: Column) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[key]


def description_tokens(style_tokens: str) -> Column:
    """Tokenize an item or query. A style list becomes one token with ``whole``, or one per style with ``split``."""
    if style_tokens not in STYLE_TOKENS:
        raise ValueError(f"style_tokens must be one of {STYLE_TOKENS}")
    styles = (
        split_list(col("style"), strip_spaces=True)
        if style_tokens == "split"
        else build_tokens("style")
    )
    return concat(styles, build_tokens("material"))


def _facet_counts(items: DataFrame) -> DataFrame:
    return (
        items.selectExpr("*", "shelf AS item_shelf", f"inline({_FACETS})")
        .selectExpr(
            "*", "explode(array_append(array_distinct(tokens), string(NULL))) AS token"
        )
        .groupBy("segment", "facet", "token", "item_shelf")
        .agg(
            expr("sum(sign) AS tier2"),
            expr(
                f"sum(if(style_folder = '{REQUEST_FOLDER}', int(facet = 'folder'), sign)) AS tier3"
            ),
        )
    )


def _idf_weights(doc_freqs: DataFrame, pool_size: Column) -> DataFrame:
    """Compute IDF weights. The query is part of its own pool, so ``matched_idf`` adds 1 to the document frequency."""
    unmatched_idf = idf(pool_size, col("df"))
    matched_idf = idf(pool_size, col("df") + 1)
    return doc_freqs.select(
        "scope", "token", unmatched_idf.alias("idf"), matched_idf.alias("matched_idf")
    )


@dataclass(frozen=True)
class PartitionedCatalog:
    """Complete catalog items partitioned by segment and side, with precomputed counts reused across requests."""

    items: DataFrame
    token_counts: KeyedTable
    """Document frequency (``df``) per ``shelf`` and ``token``."""
    facet_counts: KeyedTable | None
    """Tier 2 and 3 document frequencies per facet (item counts for a null ``token``), or None if ``short`` is empty."""
    sizes: dict[str, int]
    short: dict[str, int]
    """Undersized partitions whose pools must be widened, mapped to their minimum pool size."""
    style_tokens: str

    @classmethod
    def stock(
        cls,
        items: DataFrame,
        sides: Mapping[str, Side] = SIDES,
        style_tokens: str = "whole",
    ) -> PartitionedCatalog:
        """Partition ``items`` by segment and side, and precompute their counts."""
        categories = [
            category for config in sides.values() for category in set(config.categories)
        ]
        if len(categories) != len(set(categories)):
            raise ValueError("a category can belong to one side only")
        side = coalesce(
            *(
                when(col("category").isin(*config.categories), name)
                for name, config in sides.items()
            )
        )
        partitioned = items.withColumn("side", side).withColumns(
            {
                "shelf": expr("concat(segment, ',', side)"),
                "cap": _lookup(
                    {name: config.cap for name, config in sides.items()}, col("side")
                ),
                "tokens": description_tokens(style_tokens),
            }
        )
        min_sizes = {
            f"{segment},{name}": config.min_pool
            for segment in SEGMENTS
            for name, config in sides.items()
        }
        items, sizes = materialize_with_metrics(
            partitioned,
            **{shelf: count_if(col("shelf") == shelf) for shelf in min_sizes},
        )
        undersized = {
            shelf: min_size
            for shelf, min_size in min_sizes.items()
            if 1 + sizes[shelf] < min_size
        }
        tokens = items.filter("shelf IS NOT NULL").selectExpr(
            "shelf", "explode(array_distinct(tokens)) AS token"
        )
        token_counts = KeyedTable.of(
            tokens.groupBy("shelf", "token").agg(count("*").alias("df")),
            ["shelf", "token"],
        )
        facet_counts = (
            KeyedTable.of(_facet_counts(items), ["segment", "facet", "token"])
            if undersized
            else None
        )
        return cls(items, token_counts, facet_counts, sizes, undersized, style_tokens)

    def full_items(self) -> DataFrame:
        """Return the items in partitions that meet the minimum pool size, with ``scope`` set to ``shelf``."""
        meets_min_size = col("shelf").isin(
            *(shelf for shelf in self.sizes if shelf not in self.short)
        )
        return self.items.filter(meets_min_size).withColumn("scope", col("shelf"))

    def full_weights(self) -> DataFrame:
        """Return the IDF weights for the tokens of :meth:`full_items`."""
        doc_freqs = self.token_counts.lookup().withColumnRenamed("shelf", "scope")
        return _idf_weights(doc_freqs, 1 + _lookup(self.sizes, col("scope")))


class CandidatePools:
    """Candidate pools for a batch of queries. Queries with the same ``scope`` share the same pool items."""

    def __init__(self, shelves: PartitionedCatalog, queries: DataFrame) -> None:
        self._shelves = shelves
        is_undersized = col("shelf").isin(*shelves.short)
        widened_scope = expr(
            "concat_ws(',', shelf, split_part(style, ',', 1), split_part(style, ',', 2))"
        )
        self.queries = queries.withColumn(
            "shelf", expr("concat(segment, ',', side)")
        ).withColumns(
            {
                "scope": when(is_undersized, widened_scope).otherwise(col("shelf")),
                "tokens": description_tokens(shelves.style_tokens),
            }
        )
        self._widened = (
            self._widen(self.queries.filter(is_undersized)) if shelves.short else None
        )

    def _widen(self, queries: DataFrame) -> DataFrame:
        """Return one row per pool of an undersized partition, with the tiers used and the number of items they add."""
        pools = queries.selectExpr(
            "scope", "segment", "shelf", f"{_FACETS}.facet AS facets"
        ).distinct()
        facets = pools.selectExpr("*", "explode(facets) AS facet")
        facet_counts = self._shelves.facet_counts.lookup(
            facets.selectExpr("*", "string(NULL) AS token")
        )
        tier_counts = (
            facets.join(
                facet_counts.filter("token IS NULL"), ["segment", "facet"], "left"
            )
            .fillna(0, ["tier2", "tier3"])
            .groupBy(*pools.columns)
            .agg(
                expr("sum(tier2) AS tier2"),
                expr("sum(tier3) AS tier3"),
                expr("sum(if(item_shelf <=> shelf, 0, tier2)) AS new2"),
                expr("sum(if(item_shelf <=> shelf, 0, tier3)) AS new3"),
            )
        )
        shortfalls = {
            shelf: min_size - 1 - self._shelves.sizes[shelf]
            for shelf, min_size in self._shelves.short.items()
        }
        with_tier3_flag = tier_counts.withColumn(
            "third", col("tier2") < _lookup(shortfalls, col("shelf"))
        )
        return prepare_lookup(
            with_tier3_flag.selectExpr(
                *pools.columns,
                "third",
                "tier2 + if(third, tier3, 0) AS added",
                "if(third, new3, new2) AS new_items",
            )
        )

    def with_sizes(self, df: DataFrame) -> DataFrame:
        """Add ``tiers_used``, ``pool_size`` and ``distinct_items`` to a DataFrame with a ``scope`` column."""
        if self._widened is None:
            with_tiers = df.selectExpr(
                "*", "boolean(NULL) AS third", "0L AS added", "0L AS new_items"
            )
        else:
            with_tiers = df.join(
                self._widened.select("scope", "third", "added", "new_items"),
                "scope",
                "left",
            )
        partition_size = _lookup(self._shelves.sizes, substring_index("scope", ",", 2))
        return with_tiers.withColumn("on_shelf", partition_size).selectExpr(
            *df.columns,
            "coalesce(2 + int(third), 1) AS tiers_used",
            "1L + on_shelf + coalesce(added, 0) AS pool_size",
            "on_shelf + coalesce(new_items, 0) AS distinct_items",
        )

    def widened_items(self) -> DataFrame | None:
        """Return the tier 1 items of every widened pool, or None if no partition is undersized."""
        if self._widened is None:
            return None
        # Safe to broadcast: each undersized partition is known to have fewer items than its minimum pool size.
        items = broadcast(
            self._shelves.items.filter(col("shelf").isin(*self._shelves.short))
        )
        return self._widened.select("scope", "shelf").join(items, "shelf")

    def token_weights(self, items: DataFrame | None) -> DataFrame:
        """Compute each pool's IDF weights for the tokens in its queries and in ``items``, using precomputed counts."""
        documents = self.queries.select("scope", "shelf", "tokens")
        if items is not None:
            documents = documents.union(items.select(*documents.columns))
        tokens = documents.selectExpr(
            "scope", "shelf", "explode(tokens) AS token"
        ).distinct()
        token_counts = self._shelves.token_counts.lookup(tokens)
        doc_freqs = (
            tokens.join(token_counts, ["shelf", "token"], "left")
            .fillna(0, ["df"])
            .drop("shelf")
        )
        if self._widened is not None:
            facets = doc_freqs.join(self._widened, "scope", "left").selectExpr(
                "*", "explode_outer(facets) AS facet"
            )
            doc_freqs = (
                facets.join(
                    self._shelves.facet_counts.lookup(facets),
                    ["segment", "facet", "token"],
                    "left",
                )
                .groupBy("scope", "token")
                .agg(
                    expr(
                        "max(df) + coalesce(sum(tier2 + if(third, tier3, 0)), 0) AS df"
                    )
                )
            )
        return prepare_lookup(
            _idf_weights(self.with_sizes(doc_freqs), col("pool_size"))
        )
