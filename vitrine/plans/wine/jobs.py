"""Jobs that load, describe and clean the wine samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from vitrine.functions.paths import folder_at
from vitrine.operators import statistics
from vitrine.operators.layout import ensure_parallelism
from vitrine.plans.inputs import load_validated_samples
from vitrine.sources.files import dataset_files
from vitrine.sources.measurement_files import VALUE_COLUMNS, read_measurement_files
from vitrine.sources.sinks import JSON_LINES, save_table, save_with_quarantine
from vitrine.sources.tables import read_table
from vitrine.vocabulary import WINE_MEASUREMENTS
from vitrine.workspace import resolve_job_folder, run_concurrently


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wine_samples")


def wine_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load measurement files with differing delimiters and column orders into one typed table."""
    records = read_measurement_files(
        dataset_files(spark, data_dir, "wine/*/*.csv")
    ).withColumn("kind", folder_at(col("path"), 1))
    saved = save_with_quarantine(
        records,
        f"{resolve_job_folder(spark, 'wine_csv_ingest', out_dir)}/samples",
        col("error").isNotNull(),
    )
    return saved.select("path", "line_no", "kind", "error", *VALUE_COLUMNS)


def wine_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for every measurement per kind."""
    return statistics.describe(_load_samples(spark, data_dir), "kind", VALUE_COLUMNS)


def wine_median_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's deviation from the median sulphates and pH of its kind."""
    return statistics.compute_median_deviations(
        _load_samples(spark, data_dir), "sample_id", "kind", ["sulphates", "ph"]
    )


def wine_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag measurements more than 1.5 interquartile ranges outside their kind's quartiles."""
    return statistics.find_outliers(
        _load_samples(spark, data_dir), "sample_id", "kind", WINE_MEASUREMENTS
    )


def wine_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles without sorting and use them to count outliers."""
    return statistics.approximate_quartiles(
        ensure_parallelism(_load_samples(spark, data_dir)), "kind", WINE_MEASUREMENTS
    )


def wine_clean_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a training table by deduplicating samples and dropping those with missing values or outliers."""
    validated = load_validated_samples(spark, data_dir)
    report = validated.groupBy("kind").agg(
        expr("sum(copies - 1) AS removed_as_repeats"),
        expr("count_if(flaw = 'gap') AS removed_for_gaps"),
        expr("count_if(flaw = 'outlier') AS removed_as_outliers"),
        expr("count_if(flaw IS NULL) AS kept"),
    )
    folder = resolve_job_folder(spark, "wine_clean_samples", out_dir)
    cleaned, _ = run_concurrently(
        spark,
        lambda: save_table(
            validated.filter("flaw IS NULL").drop("flaw"), f"{folder}/samples"
        ),
        lambda: JSON_LINES.write(report, f"{folder}/report"),
    )
    return cleaned.select("sample_id", "kind", "quality", "copies")


def wine_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between all measurements and quality per kind."""
    return statistics.compute_correlation_matrix(
        ensure_parallelism(_load_samples(spark, data_dir)), "kind", VALUE_COLUMNS
    )


def wine_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the measurements by their Spearman correlation with quality."""
    return statistics.compute_spearman_correlations(
        _load_samples(spark, data_dir), "kind", WINE_MEASUREMENTS, "quality"
    )


def wine_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Gaussian kernel density estimate for every measurement per kind."""
    return statistics.estimate_kernel_densities(
        _load_samples(spark, data_dir), "kind", VALUE_COLUMNS
    )
