"""Nearest-neighbour search and near-duplicate detection using catalog-wide TF-IDF weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, desc, expr, lit

from vitrine.operators.cosine_index import CosineIndex, description_key
from vitrine.operators.hashed_blocking import find_approximate_matches
from vitrine.operators.layout import prepare_lookup
from vitrine.operators.ranking import top_per_group
from vitrine.operators.tfidf import (
    count_documents,
    compute_document_frequencies,
    idf,
    compute_scoped_document_frequencies,
)


def find_nearest_items(
    queries: DataFrame, items: DataFrame, k: int = 10, max_per_category: int = 6
) -> DataFrame:
    """Return the top ``k`` items in each query's ``scope``, with at most ``max_per_category`` per ``category``.

    IDF is computed over the items of all scopes. Queries do not count as documents.
    """
    items, num_documents = count_documents(items)
    weights = prepare_lookup(
        compute_scoped_document_frequencies(items, queries)
        .withColumn(
            "idf", idf(num_documents, expr("sum(df) OVER (PARTITION BY token)"))
        )
        .selectExpr("scope", "token", "idf", "idf AS matched_idf")
    )
    return CosineIndex.build(
        items.withColumn("cap", lit(max_per_category)), weights, k
    ).search(queries, weights)


def _build_weighted_catalog(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign all items to a single scope and return them with their tokens' IDF weights."""
    items, num_documents = count_documents(
        items.selectExpr("0 AS scope", "item_id", "sort_array(tokens) AS tokens")
    )
    weights = compute_document_frequencies(items).withColumn(
        "idf", idf(num_documents, col("df"))
    )
    return items, prepare_lookup(
        weights.selectExpr("0 AS scope", "token", "idf", "idf AS matched_idf")
    )


def _expand_matches_excluding_self(
    items: DataFrame, matches: DataFrame, k: int
) -> DataFrame:
    """Explode ``matches`` into up to ``k`` rows per item, excluding self-matches.

    Items with identical tokens share one match list, which has one extra entry to allow for the self-match.
    """
    other_matches_sql = (
        f"slice(filter(matches, match -> match.item_id != item_id), 1, {k})"
    )
    return (
        items.select("item_id", description_key().alias("key"))
        .join(prepare_lookup(matches), "key")
        .selectExpr("item_id", f"posexplode({other_matches_sql}) AS (place, other)")
        .selectExpr(
            "item_id", "place + 1 AS rank", "other.item_id AS other_id", "other.score"
        )
    )


def find_similar_items(items: DataFrame, k: int = 5) -> DataFrame:
    """Return each item's ``k`` nearest other items as ``item_id``, ``rank``, ``other_id`` and ``score``."""
    items, weights = _build_weighted_catalog(items)
    index = CosineIndex.build(
        items.withColumn("description", description_key()), weights, k + 1
    )
    candidates = index.own_candidates("description").select(
        "key", "level", "entry.item.item_id", "score"
    )
    ranked = top_per_group(candidates, ["key"], [desc("level"), "item_id"], k + 1)
    matches = ranked.groupBy("key").agg(
        expr("sort_array(collect_list(struct(rank, item_id, score))) AS matches")
    )
    return _expand_matches_excluding_self(items, matches, k)


def find_similar_items_approx(
    items: DataFrame, k: int = 5, num_passes: int | None = None
) -> DataFrame:
    """Approximate :func:`find_similar_items` with hashed blocking. Scores are exact, but neighbours may be missed."""
    items, weights = _build_weighted_catalog(items)
    return _expand_matches_excluding_self(
        items, find_approximate_matches(items, weights, k + 1, num_passes), k
    )


def find_similar_description_pairs(
    items: DataFrame, min_score: float = 0.8
) -> DataFrame:
    """Return all pairs of distinct descriptions with a rounded cosine similarity of at least ``min_score``.

    The threshold is each description's initial lower bound, so blocks that cannot reach it are pruned.
    """
    if min_score <= 0:
        raise ValueError("min_score must be positive")
    items, weights = _build_weighted_catalog(items)
    groups = items.groupBy("scope", "tokens").agg(
        F.min("item_id").alias("item_id"), count("*").alias("members")
    )
    keyed_groups = groups.withColumn("asker", concat_ws(" ", "item_id", "members"))
    return (
        CosineIndex.build(keyed_groups, weights, k=1, shortlisted=False)
        .own_candidates("asker", min_score)
        .selectExpr(
            "bigint(split_part(key, ' ', 1)) AS left_id",
            "entry.item.item_id AS right_id",
            "score",
            "bigint(split_part(key, ' ', 2)) * entry.item.members AS item_pairs",
        )
        .filter("left_id < right_id")
    )
