"""Recommend garments and outfits from kiosk photo analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from vitrine.functions.text import normalize_styles
from vitrine.operators import outfits
from vitrine.operators.layout import prepare_lookup, fingerprint
from vitrine.operators.recommender import Recommender
from vitrine.vocabulary import SEGMENTS
from vitrine.workspace import materialize

_SIDES = ["top", "bottom"]
_QUERY_KEY = ["wish"]


def _build_query_key(side: Column, garment: Column) -> Column:
    """Build a join key shared by garments with the same query, or null if any classifier result is missing."""
    is_classified = (
        (garment["style"] != "")
        & (garment["texture"] != "")
        & (garment["detail"] != "")
    )
    return when(
        is_classified,
        fingerprint("segment", side, garment["style"], garment["texture"]),
    )


def _recommend_per_query(
    visits: DataFrame, recommender: Recommender, annotations: DataFrame
) -> DataFrame:
    """Return the ranked item ids (``items``) and those with a crop (``wearable``) per distinct query key (``wish``)."""
    queries = materialize(
        visits.unpivot("segment", _SIDES, "side", "seen")
        .withColumn("wish", _build_query_key(col("side"), col("seen")))
        .filter("wish IS NOT NULL")
        .selectExpr("wish", "segment", "side", "seen.style", "seen.texture AS material")
        .distinct()
        .withColumn("style", normalize_styles(col("style")))
    )
    recommendations = materialize(
        recommender.recommend(queries, key=[*_QUERY_KEY, "side"])
    )
    crops = outfits.reconcile_crops(
        recommendations,
        outfits.select_crop_regions(recommendations, annotations),
        _QUERY_KEY,
    )
    cropped_items = outfits.build_wardrobes(crops, _QUERY_KEY).selectExpr(
        "wish",
        "transform(tops || bottoms, own -> struct(own.file_id, own.category)) AS wearable",
    )
    item_lists = (
        recommendations.groupBy(*_QUERY_KEY)
        .agg(*outfits.ranked_items())
        .selectExpr("wish", "tops || bottoms AS items")
    )
    return prepare_lookup(item_lists.join(cropped_items, _QUERY_KEY, "left"))


def recommend_for_visits(
    analyses: DataFrame, recommender: Recommender, annotations: DataFrame
) -> DataFrame:
    """Recommend ``tops``, ``bottoms`` and ``outfits`` per photo and segment, keeping its ``top`` and ``bottom``.

    Photos carry no gender, so each gets recommendations for both segments. A garment is queried only if all three
    classifiers returned a result, and identical queries are deduplicated. A visit's outfits (up to 100) are built
    after the last join, so no task has to sort or buffer them.
    """
    visits = materialize(analyses).withColumn("segment", explode(lit(list(SEGMENTS))))
    recommendations = _recommend_per_query(visits, recommender, annotations)
    enriched_visits = visits
    for side in _SIDES:
        enriched_visits = (
            enriched_visits.withColumn("wish", _build_query_key(lit(side), col(side)))
            .join(recommendations, _QUERY_KEY, "left")
            .withColumn(f"{side}_items", coalesce("items", array()))
            .withColumn(f"{side}s", coalesce("wearable", array()))
            .drop(*recommendations.columns)
        )
    return outfits.compose_outfits(enriched_visits).select(
        *dict.fromkeys(["post_id", "segment", *analyses.columns]),
        *(col(f"{side}_items").alias(f"{side}s") for side in _SIDES),
        "outfits",
    )
