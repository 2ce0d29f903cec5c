"""Jobs that process the garment catalog and its source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, expr

from vitrine.functions.paths import folder_at
from vitrine.functions.text import split_list, null_if_placeholder
from vitrine.operators import catalog, embeddings, similarity, tfidf
from vitrine.sources.catalog_files import (
    JSON_COLUMNS,
    read_flat_catalog,
    read_json_catalog,
)
from vitrine.sources.files import dataset_files
from vitrine.sources.sinks import JSON_LINES, PARQUET, save_table, save_with_quarantine
from vitrine.sources.tables import read_table
from vitrine.workspace import resolve_job_folder, materialize, run_concurrently

FLAT_CATALOG_GLOB = "catalog/flat/*.csv"


def _load_tokenized_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete catalog items and tokenize their style, category and material."""
    return catalog.with_description_tokens(
        catalog.filter_complete_items(read_table(spark, data_dir, "garment_catalog"))
    )


def catalog_jsonl_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest both segments' JSON Lines catalogs into a single deduplicated table."""
    files = dataset_files(
        spark, data_dir, "catalog/female/*.jsonl", "catalog/male/*.jsonl"
    )
    # Malformed lines keep their source location in the grouping key, so one aggregation feeds catalog and quarantine.
    origin = expr("if(bad, struct(path, line_no, raw), NULL) AS origin")
    deduplicated = (
        read_json_catalog(files)
        .groupBy(folder_at(col("path"), 1).alias("segment"), *JSON_COLUMNS, origin)
        .agg(count("*").alias("copies"))
    )
    folder = resolve_job_folder(spark, "catalog_jsonl_ingest", out_dir)
    saved = save_with_quarantine(
        deduplicated, f"{folder}/catalog", col("origin").isNotNull(), ["segment"]
    )
    return saved.filter("origin IS NULL").drop("origin")


def flat_catalog_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest space-delimited catalog files into a typed table, parsing each file with its own header."""
    lines = read_flat_catalog(dataset_files(spark, data_dir, FLAT_CATALOG_GLOB))
    folder = resolve_job_folder(spark, "flat_catalog_ingest", out_dir)
    return save_with_quarantine(lines, f"{folder}/lines", col("bad")).drop("raw")


def catalog_token_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the flat catalog files as a deduplicated, tokenized JSON Lines catalog with surrogate ids."""
    lines = read_flat_catalog(dataset_files(spark, data_dir, FLAT_CATALOG_GLOB))
    material = expr(
        "if(size(materials) > 0, array_join(materials, ' '), NULL) AS material"
    )
    # Checkpoint to keep the generated ids stable, so the export and the returned rows match even after retries.
    deduplicated = materialize(
        lines.groupBy("bad", "file_path", "style", "category", material)
        .agg(count("*").alias("copies"))
        .selectExpr(
            "*",
            "monotonically_increasing_id() AS id",
            "concat(file_path, style, category, material) IS NOT NULL AS complete",
        )
    )
    items = catalog.with_description_tokens(
        deduplicated.filter("complete").select(
            "id", "file_path", "style", "category", "material"
        )
    )
    report = deduplicated.selectExpr(
        "sum(copies) AS lines",
        "sum(if(bad, copies, 0)) AS bad",
        "sum(if(bad OR complete, 0, copies)) AS dropped_for_nulls",
        "sum(if(complete, copies - 1, 0)) AS dropped_as_repeats",
        "count_if(complete) AS exported",
    ).fillna(0)
    folder = resolve_job_folder(spark, "catalog_token_export", out_dir)
    run_concurrently(
        spark,
        lambda: JSON_LINES.write(items, f"{folder}/catalog"),
        lambda: JSON_LINES.write(report, f"{folder}/report"),
    )
    return items


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each segment for duplicate rows, nulls, placeholders and cardinality."""
    return catalog.profile_columns(
        read_table(spark, data_dir, "garment_catalog"),
        "segment",
        ["file_id", *catalog.TEXT_COLUMNS],
    )


def catalog_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts per attribute, counting each style in a multi-valued list separately."""
    items = (
        read_table(spark, data_dir, "garment_catalog")
        .select("item_id", "style", "category", "material", "detail")
        .distinct()
    )
    single_valued = {
        name: array(null_if_placeholder(col(name)))
        for name in ("category", "material", "detail")
    }
    return catalog.value_counts(
        items,
        {
            "style": split_list(null_if_placeholder(col("style")), strip_spaces=True),
            **single_valued,
        },
    )


def catalog_one_hot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One-hot encode category, material and style."""
    columns = ["category", "material", "style"]
    items = read_table(spark, data_dir, "garment_catalog").select("item_id", *columns)
    folder = resolve_job_folder(spark, "catalog_one_hot", out_dir)
    vocabulary = save_table(
        catalog.indicator_vocabulary(items, columns), f"{folder}/vocabulary"
    )
    return save_table(
        catalog.one_hot_encode(items.distinct(), "item_id", columns, vocabulary),
        f"{folder}/encoded",
    )


def _save_vectors(spark: SparkSession, model: tfidf.TfIdf, folder: str) -> DataFrame:
    vectors, _ = run_concurrently(
        spark,
        lambda: save_table(model.weights, f"{folder}/vectors"),
        lambda: PARQUET.write(model.frequencies, f"{folder}/frequencies"),
    )
    return vectors


def catalog_tfidf(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save L2-normalized TF-IDF vectors for the whole catalog."""
    model = tfidf.fit_tfidf(_load_tokenized_items(spark, data_dir), "item_id")
    return _save_vectors(
        spark, model, resolve_job_folder(spark, "catalog_tfidf", out_dir)
    )


def catalog_hashed_tfidf(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save fixed-size TF-IDF vectors using feature hashing, and return each token's weight per item."""
    items = _load_tokenized_items(spark, data_dir)
    vectors = _save_vectors(
        spark,
        tfidf.fit_hashed_tfidf(items, "item_id"),
        resolve_job_folder(spark, "catalog_hashed_tfidf", out_dir),
    )
    tokens = items.selectExpr(
        "item_id", "explode(array_distinct(tokens)) AS token"
    ).withColumn("bucket", tfidf.hash_bucket(col("token")))
    return tokens.join(vectors.hint("merge"), ["item_id", "bucket"]).select(
        "item_id", "token", "bucket", "unit_weight"
    )


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar other items for each catalog item."""
    return similarity.find_similar_items(_load_tokenized_items(spark, data_dir))


def similar_items_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per item, using hash blocking to avoid an all-pairs comparison."""
    return similarity.find_similar_items_approx(_load_tokenized_items(spark, data_dir))


def similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of near-duplicate catalog descriptions."""
    return similarity.find_similar_description_pairs(
        _load_tokenized_items(spark, data_dir)
    )


def embedding_mean_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each embedding's mean cosine similarity to the others with the same label, to detect outliers."""
    return embeddings.mean_cosines(read_table(spark, data_dir, "embeddings"))


def embedding_nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Find each embedding's ``k`` nearest neighbours with the same label by cosine similarity."""
    return embeddings.nearest_in_label(read_table(spark, data_dir, "embeddings"), k)
