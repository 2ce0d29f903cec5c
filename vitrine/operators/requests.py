"""Parse submitted outfit forms into queries with the same attributes as catalog items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, when

from vitrine.functions.text import normalize_styles
from vitrine.sources.tables import get_form_posts, rows_to_dataframe

FEMALE = "{gender=여성}"

# Atomic groups end each value at the first occurrence of the next delimiter, without backtracking.
_GARMENT_PATTERN = (
    r"(?s)\A\{style=(?>(.*?), detail=)(?>(.*?), category=)(?>(.*?), texture=)(.*)\}\z"
)


def extract_outfit_requests(posts: DataFrame) -> DataFrame:
    """Return one row per outfit post, with ``post_id`` and the form's ``gender``, ``top`` and ``bottom``."""
    return get_form_posts(posts, "outfit", "form.gender", "form.top", "form.bottom")


def create_single_request(
    spark: SparkSession,
    gender: str | None,
    top: str | None,
    bottom: str | None,
    post_id: int = 0,
) -> DataFrame:
    """Create a single-row DataFrame with the same schema as :func:`extract_outfit_requests`."""
    return rows_to_dataframe(
        spark,
        [(post_id, gender, top, bottom)],
        "post_id bigint, gender string, top string, bottom string",
    )


def gender_to_segment(gender: Column) -> Column:
    """Map a request's gender to a catalog segment, defaulting to ``male``."""
    return when(gender == FEMALE, "female").otherwise("male")


def parse_fields(requests: DataFrame) -> DataFrame:
    """Parse each request into one row per submitted side. Unparseable fields are preserved in ``malformed``."""
    field = col("field")
    style, detail, category, material = (
        regexp_extract(field, _GARMENT_PATTERN, group) for group in (1, 2, 3, 4)
    )
    unpivoted = requests.selectExpr(
        "post_id", "gender", "stack(2, 'top', top, 'bottom', bottom) AS (side, field)"
    )
    return unpivoted.filter(field.isNotNull()).select(
        "post_id",
        "side",
        gender_to_segment(col("gender")).alias("segment"),
        normalize_styles(style).alias("style"),
        detail.alias("detail"),
        category.alias("category"),
        material.alias("material"),
        when(~field.rlike(_GARMENT_PATTERN), field).alias("malformed"),
    )


def to_queries(parsed_fields: DataFrame) -> DataFrame:
    """Keep parsed fields with a non-empty ``material``. An empty texture means the kiosk detected no such garment."""
    return parsed_fields.filter("material != ''").drop("malformed")
