"""Recommend at most one item per category by scoring a small candidate pool matched on leading tokens."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    sort_array,
    struct,
    when,
)

from vitrine.operators.catalog import with_description_tokens
from vitrine.operators.cosine_index import quantized_score
from vitrine.operators.layout import prepare_lookup, fingerprint, widen
from vitrine.operators.ranking import diversified_top_k, top_per_group
from vitrine.operators.tfidf import idf, compute_term_frequencies
from vitrine.vocabulary import CATEGORIES_BY_SHELF

_DESCRIPTION = ("style", "category", "material")


def _build_match_keys(first: str, second: str, third: str) -> dict[str, str]:
    """Build SQL for the join keys: one composite key for all three values and one key for each value."""
    return {
        "on_all": f"concat_ws(' ', 'all', {first}, {second}, {third})",
        "on_first": f"concat('first ', {first})",
        "on_second": f"concat('second ', {second})",
        "on_third": f"concat('third ', {third})",
    }


def build_candidate_pools(
    queries: DataFrame, items: DataFrame, min_size: int = 30, limit: int = 25
) -> DataFrame:
    """Add ``pool``, the array of candidate items to score for each query.

    Tier 1 contains items whose first three tokens match the query's style, category and material; tiers 2
    and 3 both contain items where any one matches. Tiers are appended while the pool size is below ``min_size``,
    and the pool is then truncated to ``limit``. Both sizes include the query. Tiers are sorted by id, so only
    the lowest ids for each join key can appear in a pool.
    """
    max_candidates = limit - 1
    item_keys = ", ".join(
        _build_match_keys("tokens[0]", "tokens[1]", "tokens[2]").values()
    )
    payload_columns = [name for name in items.columns if name != "item_id"]
    candidates_by_key = prepare_lookup(
        top_per_group(
            items.selectExpr("*", f"explode(array({item_keys})) AS _key"),
            ["_key"],
            ["item_id"],
            max_candidates,
        )
        .groupBy("_key")
        .agg(
            sort_array(collect_list(struct("item_id", *payload_columns))).alias(
                "_found"
            )
        )
    )
    matched = queries
    for name, join_key in _build_match_keys(*_DESCRIPTION).items():
        joined = matched.selectExpr("*", f"{join_key} AS _key").join(
            candidates_by_key, "_key", "left"
        )
        matched = joined.selectExpr(
            *matched.columns, f"coalesce(_found, array()) AS {name}"
        )
    return (
        matched.selectExpr(
            "*", "sort_array(concat(on_first, on_second, on_third)) AS merged"
        )
        .selectExpr(
            "*",
            "filter(merged, (item, at) -> at = 0 OR item.item_id != merged[at - 1].item_id) AS on_any",
        )
        .selectExpr(
            *queries.columns,
            f"""slice(concat(
                on_all,
                if(1 + size(on_all) < {min_size}, on_any, array()),
                if(1 + size(on_all) + size(on_any) < {min_size}, on_any, array())
            ), 1, {max_candidates}) AS pool""",
        )
    )


def _score_pools(pools: DataFrame) -> DataFrame:
    """Compute the cosine similarity between each query and its candidates, with TF-IDF fitted separately per pool."""
    members = pools.selectExpr(
        "query",
        "tokens",
        "1 + size(pool) AS pool_size",
        "posexplode(concat(array(NULL), pool)) AS (member, item)",
    ).selectExpr(
        "query",
        "pool_size",
        "member",
        "item.item_id",
        "item.category",
        "item.shelf",
        "coalesce(item.tokens, tokens) AS tokens",
    )
    terms = compute_term_frequencies(
        members, ["query", "pool_size", "member", "item_id", "category", "shelf"]
    ).withColumns(
        {
            "idf": idf(
                col("pool_size"), expr("count(*) OVER (PARTITION BY query, token)")
            ),
            "query_tf": expr(
                "max(if(member = 0, tf, 0)) OVER (PARTITION BY query, token)"
            ),
        }
    )
    vectors = terms.groupBy("query", "member", "item_id", "category", "shelf").agg(
        expr("sum(tf * query_tf * idf * idf) AS product"),
        expr("sqrt(sum(pow(tf * idf, 2))) AS length"),
    )
    query_norm_sql = "max(if(member = 0, length, 0)) OVER (PARTITION BY query)"
    return vectors.withColumn(
        "score", expr(f"coalesce(try_divide(product, length * {query_norm_sql}), 0D)")
    )


def recommend_from_token_pools(
    queries: DataFrame,
    items: DataFrame,
    shelves: Mapping[str, Sequence[str]] = CATEGORIES_BY_SHELF,
    k: int = 5,
) -> DataFrame:
    """Return the top ``k`` ``annotated`` candidates for each query and shelf, with at most one per category."""
    shelf = coalesce(
        *(
            when(col("category").isin(*categories), name)
            for name, categories in shelves.items()
        )
    )
    items_with_shelf = with_description_tokens(items).select(
        "item_id", "category", "tokens", when(col("annotated"), shelf).alias("shelf")
    )
    distinct_queries = (
        queries.select(*_DESCRIPTION)
        .distinct()
        .withColumn("query", fingerprint(*_DESCRIPTION))
    )
    scored = (
        _score_pools(
            build_candidate_pools(
                with_description_tokens(widen(distinct_queries, "query")),
                items_with_shelf,
            )
        )
        .filter("shelf IS NOT NULL")
        .withColumn("level", quantized_score())
    )
    top_items = diversified_top_k(
        scored, ["query", "shelf"], [desc("level"), "item_id"], k, cap=1
    )
    recommendations = prepare_lookup(
        top_items.select("query", "shelf", "rank", "item_id", "category", "score")
    )
    return (
        queries.select("post_id", "side", fingerprint(*_DESCRIPTION).alias("query"))
        .join(recommendations, "query")
        .drop("query")
    )
