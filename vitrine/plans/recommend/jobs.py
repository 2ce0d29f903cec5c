"""Jobs that build recommendations, outfits, responses and images from outfit requests."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from vitrine.functions.randomness import DEFAULT_SEED
from vitrine.functions.times import to_local_timestamp
from vitrine.operators import outfits
from vitrine.operators.catalog import filter_complete_items, with_description_tokens
from vitrine.operators.cutouts import cut_out_regions
from vitrine.operators.pictures import render_outfits
from vitrine.operators.pools import STYLE_TOKENS, CandidatePools, PartitionedCatalog
from vitrine.operators.recommender import Recommender, mark_annotated
from vitrine.operators.requests import extract_outfit_requests, parse_fields, to_queries
from vitrine.operators.similarity import find_nearest_items
from vitrine.operators.token_pools import recommend_from_token_pools
from vitrine.plans.inputs import load_recommender
from vitrine.sources.sinks import (
    JSON_LINES,
    PICTURE_PARQUET,
    save_table,
    save_with_quarantine,
    upsert,
)
from vitrine.sources.tables import get_form_posts, read_table
from vitrine.workspace import resolve_job_folder, materialize, run_concurrently


def _fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_fields(
        extract_outfit_requests(read_table(spark, data_dir, "form_posts"))
    )


def _load_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(to_queries(_fields(spark, data_dir)))


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_complete_items(read_table(spark, data_dir, "garment_catalog"))


def _load_recommender_and_queries(
    spark: SparkSession, data_dir: str
) -> tuple[Recommender, DataFrame]:
    return tuple(
        run_concurrently(
            spark,
            lambda: load_recommender(spark, data_dir),
            lambda: _load_queries(spark, data_dir),
        )
    )


def _load_crops(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the regions to crop from the recommended files and the reconciled crops for each post."""
    recommender, queries = _load_recommender_and_queries(spark, data_dir)
    recommendations = recommender.recommend(queries)
    regions = outfits.select_crop_regions(
        recommendations, read_table(spark, data_dir, "garment_annotations")
    )
    return regions, outfits.reconcile_crops(recommendations, regions)


def request_parse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse posted outfit forms into queries in the catalog's format, quarantining malformed fields."""
    folder = resolve_job_folder(spark, "request_parse", out_dir)
    return to_queries(
        save_with_quarantine(
            _fields(spark, data_dir), f"{folder}/requests", col("malformed").isNotNull()
        )
    )


def candidate_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each query's candidate pool has to be expanded."""
    items = _items(spark, data_dir)
    pools = CandidatePools(
        *run_concurrently(
            spark,
            lambda: PartitionedCatalog.stock(items),
            lambda: _load_queries(spark, data_dir),
        )
    )
    return pools.with_sizes(pools.queries.select("post_id", "side", "scope")).drop(
        "scope"
    )


def recommend_garments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recommend up to ten tops and ten bottoms for every outfit request, with a cap per category."""
    folder = resolve_job_folder(spark, "recommend_garments", out_dir)
    recommender, queries = run_concurrently(
        spark,
        lambda: load_recommender(spark, data_dir),
        lambda: request_parse(spark, data_dir, folder),
    )
    return save_table(recommender.recommend(queries), f"{folder}/recommendations")


def saved_index_recommend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save one index per style tokenization mode (whole and per-style), then reload each and run all queries on it."""
    folder = resolve_job_folder(spark, "saved_index_recommend", out_dir)
    queries = _load_queries(spark, data_dir)

    def save_index_and_recommend(style_tokens: str) -> DataFrame:
        load_recommender(spark, data_dir, style_tokens).save(
            f"{folder}/index/{style_tokens}"
        )
        recommendations = Recommender.load(
            spark, f"{folder}/index/{style_tokens}"
        ).recommend(queries)
        return recommendations.select(lit(style_tokens).alias("style_tokens"), "*")

    results = run_concurrently(
        spark,
        *(
            partial(save_index_and_recommend, style_tokens)
            for style_tokens in STYLE_TOKENS
        ),
    )
    return save_table(reduce(DataFrame.union, results), f"{folder}/recommendations")


def recommend_varied_ties(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Recommend garments with seeded random tie-breaking per request."""
    recommender, queries = _load_recommender_and_queries(spark, data_dir)
    return recommender.recommend(queries, tie_seed=seed).drop("file_id")


def recommend_one_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five tops and five bottoms, one per category, from a small token-matched candidate pool."""
    items = mark_annotated(
        _items(spark, data_dir), read_table(spark, data_dir, "garment_annotations")
    )
    return recommend_from_token_pools(_load_queries(spark, data_dir), items)


def request_nearest_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest items for each query in a catalog-wide index, with at most six per category."""
    queries = with_description_tokens(_load_queries(spark, data_dir)).selectExpr(
        "post_id", "side", "segment AS scope", "tokens"
    )
    items = with_description_tokens(_items(spark, data_dir)).selectExpr(
        "segment AS scope", "item_id", "category", "tokens"
    )
    return find_nearest_items(queries, items).select(
        "post_id", "side", "rank", "item_id", "category", "score"
    )


def crop_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the crops of recommended files to their recommendations and flag unmatched crops."""
    _, crops = _load_crops(spark, data_dir)
    return crops.selectExpr(
        "post_id",
        "side",
        "file_id",
        "slot",
        "recommendation IS NOT NULL AS kept",
        "recommendation.item_id",
        "recommendation.rank",
    )


def recommend_outfits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build outfits from each request's recommended garments that have a usable image, and upsert them by post."""
    _, crops = _load_crops(spark, data_dir)
    composed = outfits.compose_outfits(outfits.build_wardrobes(crops))
    posts = get_form_posts(read_table(spark, data_dir, "form_posts"), "outfit", "ts")
    # Keep posts without outfits so the upsert overwrites any outfits stored for them by an earlier run.
    outfits_by_post = materialize(
        posts.join(composed.hint("merge"), "post_id", "left").select(
            "post_id",
            "outfits",
            to_local_timestamp(col("ts"), "UTC").cast("date").alias("day"),
        )
    )
    upsert(
        outfits_by_post,
        f"{resolve_job_folder(spark, 'recommend_outfits', out_dir)}/outfits",
        ["post_id"],
        "day",
    )
    return outfits.explode_outfits(outfits_by_post)


def outfit_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one JSON response per outfit request with its tops, bottoms and outfit images."""
    recommender, queries = _load_recommender_and_queries(spark, data_dir)
    recommendations = recommender.recommend(queries, carry=["style"])
    regions = outfits.select_crop_regions(
        recommendations, read_table(spark, data_dir, "garment_annotations")
    )
    crops = outfits.reconcile_crops(
        outfits.with_captions(recommendations, queries), regions
    )
    requests = get_form_posts(read_table(spark, data_dir, "form_posts"), "outfit")
    responses = materialize(
        outfits.nest_responses(
            requests, outfits.compose_outfits(outfits.build_wardrobes(crops))
        )
    )
    JSON_LINES.write(
        responses, f"{resolve_job_folder(spark, 'outfit_responses', out_dir)}/responses"
    )
    return responses


def outfit_images(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Render each distinct recommended outfit by stacking its top cutout above its bottom cutout."""
    regions, crops = _load_crops(spark, data_dir)
    cutouts = materialize(
        cut_out_regions(regions, read_table(spark, data_dir, "photos"))
    )
    rendered = render_outfits(
        outfits.explode_outfits(
            outfits.compose_outfits(outfits.build_wardrobes(crops))
        ),
        cutouts,
    )
    saved = save_table(
        rendered,
        f"{resolve_job_folder(spark, 'outfit_images', out_dir)}/outfits",
        file_format=PICTURE_PARQUET,
    )
    return saved.select(
        "outfit",
        "posts",
        "stack_width",
        "stack_height",
        "width",
        "height",
        "mean_level",
    )
