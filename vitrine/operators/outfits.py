"""Build outfits and responses from recommendations. Each post has at most ten tops and ten bottoms at every stage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from vitrine.functions.text import normalize_styles
from vitrine.operators.annotations import usable_regions
from vitrine.operators.layout import prepare_lookup, widen
from vitrine.operators.ranking import top_per_group
from vitrine.vocabulary import DRESS
from vitrine.workspace import materialize

# Fallback caption, used when neither the catalog nor the request provides one.
DEFAULT_CONTEXT = "모던, 컨템포러리"
DEFAULT_TITLE = "의류"


def ranked_items() -> list[Column]:
    """Return aggregate expressions that collect a post's item ids into ``tops`` and ``bottoms``, ordered by rank."""
    return [
        expr(
            f"sort_array(collect_list(struct(rank, item_id)) FILTER (WHERE side = '{side}')).item_id AS {side}s"
        )
        for side in ("top", "bottom")
    ]


def select_crop_regions(
    recommendations: DataFrame, annotations: DataFrame
) -> DataFrame:
    """Select one crop region per recommended file and side, preferring tops to outerwear and one-pieces to bottoms."""
    regions = usable_regions(annotations, recommendations)
    return materialize(
        top_per_group(
            regions, ["file_id", "side"], [expr("slot IN ('outer', 'bottom')")], 1
        ).drop("rank")
    )


def reconcile_crops(
    recommendations: DataFrame,
    regions: DataFrame,
    post_key: Sequence[str] = ("post_id",),
) -> DataFrame:
    """Return one row per post and crop of a recommended file, with its best-ranked matching ``recommendation``.

    The recommendation is null (an orphan crop) if the file was only recommended for the post's other side.
    """
    crops = prepare_lookup(regions.selectExpr("file_id", "side AS crop_side", "slot"))
    detail_cols = [
        name
        for name in recommendations.columns
        if name not in (*post_key, "side", "rank", "score")
    ]
    best_match = F.min(
        when(col("side") == col("crop_side"), struct("rank", *detail_cols))
    )
    return (
        widen(recommendations.join(crops, "file_id"), *post_key)
        .groupBy(*post_key, "crop_side", "file_id", "slot")
        .agg(best_match.alias("recommendation"))
        .withColumnRenamed("crop_side", "side")
    )


def build_wardrobes(
    crops: DataFrame, post_key: Sequence[str] = ("post_id",)
) -> DataFrame:
    """Collect the recommendations of each post's matched crops into ``tops`` and ``bottoms``, ordered by rank."""
    return crops.groupBy(*post_key).agg(
        expr(
            "sort_array(collect_list(recommendation) FILTER (WHERE side = 'top')) AS tops"
        ),
        expr(
            "sort_array(collect_list(recommendation) FILTER (WHERE side = 'bottom')) AS bottoms"
        ),
    )


def compose_outfits(wardrobes: DataFrame) -> DataFrame:
    """Add ``outfits``: every top-bottom pair followed by each dress, or top-only outfits if there are no bottoms."""

    def build_outfit_sql(
        kind: str, top: str = "bigint(NULL)", bottom: str = "bigint(NULL)"
    ) -> str:
        return f"named_struct('kind', '{kind}', 'top_file_id', {top}, 'bottom_file_id', {bottom})"

    return wardrobes.selectExpr(
        "*",
        f"""CASE
            WHEN size(tops) = 0 OR size(bottoms) = 0 THEN transform(tops, top -> {build_outfit_sql("top_only", "top.file_id")})
            ELSE concat(
                flatten(transform(tops, top -> transform(
                    filter(bottoms, bottom -> bottom.category != '{DRESS}'),
                    bottom -> {build_outfit_sql("pair", "top.file_id", "bottom.file_id")}))),
                transform(
                    filter(bottoms, bottom -> bottom.category = '{DRESS}'),
                    dress -> {build_outfit_sql("dress", bottom="dress.file_id")}))
        END AS outfits""",
    )


def explode_outfits(composed: DataFrame) -> DataFrame:
    """Explode ``outfits`` into one row per outfit, numbered from 1 within each post."""
    exploded = composed.selectExpr(
        "post_id", "posexplode(coalesce(outfits, array())) AS (index, outfit)"
    )
    return exploded.selectExpr("post_id", "index + 1 AS outfit_no", "outfit.*")


def with_captions(recommendations: DataFrame, queries: DataFrame) -> DataFrame:
    """Replace each item's ``style`` with a ``caption``, falling back to the query's values and then to a default."""
    query_attributes = queries.selectExpr(
        "post_id", "side", "style AS asked_style", "category AS asked_category"
    )
    caption_sql = f"""CASE
        WHEN context != '' THEN named_struct('context', context, 'title', category)
        WHEN asked_style != '' AND asked_category != ''
            THEN named_struct('context', asked_style, 'title', asked_category)
        ELSE named_struct('context', '{DEFAULT_CONTEXT}', 'title', '{DEFAULT_TITLE}') END AS caption"""
    passthrough_cols = [name for name in recommendations.columns if name != "style"]
    with_context = recommendations.withColumn("context", normalize_styles(col("style")))
    return with_context.join(query_attributes, ["post_id", "side"], "left").selectExpr(
        *passthrough_cols, caption_sql
    )


def nest_responses(requests: DataFrame, composed: DataFrame) -> DataFrame:
    """Build one JSON ``response`` per request, along with the sizes of its three arrays, even if all are empty."""

    def build_entries_sql(side: str) -> str:
        return f"""coalesce(transform({side}s, item -> named_struct(
            'image', concat('static/{side}/', item.file_id, '.png'),
            'context', item.caption.context,
            'title', item.caption.title)), array()) AS {side}"""

    image_paths_sql = "transform(outfits, (outfit, index) -> concat('static/recommend/', post_id, '_', index + 1, '.png'))"
    return (
        requests.select("post_id")
        .join(composed.hint("merge"), "post_id", "left")
        .selectExpr(
            "post_id",
            build_entries_sql("top"),
            build_entries_sql("bottom"),
            f"coalesce({image_paths_sql}, array()) AS recommend",
        )
        .selectExpr(
            "post_id",
            "size(top) AS tops",
            "size(bottom) AS bottoms",
            "size(recommend) AS outfits",
            "to_json(struct(top, bottom, recommend)) AS response",
        )
    )
