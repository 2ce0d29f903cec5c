"""Input loaders shared across job modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators.recommender import Recommender
from vitrine.operators.statistics import validate_samples
from vitrine.sources.tables import read_table
from vitrine.vocabulary import WINE_FEATURES, WINE_MEASUREMENTS


def load_recommender(
    spark: SparkSession, data_dir: str, style_tokens: str = "whole"
) -> Recommender:
    """Build a recommender from the existing catalog and annotation tables."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("garment_catalog", "garment_annotations")
    )
    return Recommender.prepare(*tables, style_tokens=style_tokens)


def load_validated_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated wine samples, with ``flaw`` set to any validation error that excludes one from training."""
    samples = read_table(spark, data_dir, "wine_samples")
    return validate_samples(
        samples, "sample_id", "kind", "quality", WINE_MEASUREMENTS, WINE_FEATURES
    )
