"""Jobs that process sign-ups, the user table and its text mirrors."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, size

from vitrine.operators import forms, registry
from vitrine.operators.ranking import top_per_group
from vitrine.sources.files import dataset_files
from vitrine.sources.generations import CHANGE_SCHEMA, read_generations
from vitrine.sources.sinks import JSON_LINES, PARQUET, save_table, save_with_quarantine
from vitrine.sources.tables import SCHEMAS, read_table, rows_to_dataframe
from vitrine.sources.user_mirrors import normalize_picture_path, read_user_mirrors
from vitrine.workspace import resolve_job_folder


def _register_signups(
    spark: SparkSession,
    data_dir: str,
    signups: DataFrame,
    folder: str,
    version: registry.RegistryVersion,
) -> DataFrame:
    saved_signups = save_with_quarantine(
        signups, f"{folder}/signups", size("errors") > 0
    )
    existing_users = read_table(spark, data_dir, "registered_users")
    photos = read_table(spark, data_dir, "photos")
    return registry.register_users(
        saved_signups, existing_users, photos, folder, version
    )


def _load_mirror_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_user_mirrors(
        dataset_files(spark, data_dir, "users/*.txt", "users/*.tsv")
    )


def user_registration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate sign-ups, register accepted users with an id and a unique code, and write them to the text mirror."""
    signups = forms.validate_signups(read_table(spark, data_dir, "form_posts"))
    results = _register_signups(
        spark,
        data_dir,
        signups,
        resolve_job_folder(spark, "user_registration", out_dir),
        registry.CURRENT_VERSION,
    )
    return results.selectExpr(
        "post_id",
        "typed_name AS username",
        "errors",
        "id",
        "age",
        "user_code",
        "has_image",
        "image_path",
    )


def legacy_user_registration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register users from the legacy form (first and last names) and write them to a headerless text mirror."""
    signups = forms.validate_legacy_signups(read_table(spark, data_dir, "form_posts"))
    results = _register_signups(
        spark,
        data_dir,
        signups,
        resolve_job_folder(spark, "legacy_user_registration", out_dir),
        registry.LEGACY_VERSION,
    )
    return results.select(
        "post_id", "errors", "id", "username", "age", "has_image", "image_path"
    )


def signup_field_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the form's input rules in bulk: strip punctuation from names and normalise ages."""
    return forms.clean_signups(read_table(spark, data_dir, "form_posts"))


def user_listing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the user list with a flag in place of the image path, marking the latest user for each name."""
    listing = registry.list_users(read_table(spark, data_dir, "registered_users"))
    return save_table(
        listing,
        f"{resolve_job_folder(spark, 'user_listing', out_dir)}/listing",
        file_format=JSON_LINES,
    )


def user_mirror_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the registry's legacy and current text mirrors and conform them to the current schema."""
    folder = resolve_job_folder(spark, "user_mirror_ingest", out_dir)
    return save_with_quarantine(
        _load_mirror_lines(spark, data_dir), f"{folder}/users", col("bad")
    ).drop("raw")


def user_mirror_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discrepancies between the registry's text mirrors and the user table."""
    return registry.reconcile_with_mirrors(
        read_table(spark, data_dir, "registered_users"),
        _load_mirror_lines(spark, data_dir).filter("NOT bad"),
    )


def registry_migration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schema: str = SCHEMAS["registered_users"],
    renames: Mapping[str, str] = registry.LEGACY_COLUMN_RENAMES,
) -> DataFrame:
    """Merge all schema versions in ``user_generations`` into one table, keeping the latest version's row per id."""
    folder = resolve_job_folder(spark, "registry_migration", out_dir)
    merged = read_generations(spark, f"{data_dir}/user_generations", schema, renames)
    JSON_LINES.write(
        rows_to_dataframe(spark, merged.changes, CHANGE_SCHEMA).coalesce(1),
        f"{folder}/changes",
    )
    value_columns = [
        name for name in merged.rows.columns if name not in ("id", "generation")
    ]
    users = top_per_group(
        merged.rows.filter("id IS NOT NULL"),
        ["id"],
        [desc("generation"), *value_columns],
        1,
    )
    if "image_path" in value_columns:
        users = users.withColumn(
            "image_path", normalize_picture_path(col("image_path"))
        )
    PARQUET.write(merged.rows.filter("id IS NULL"), f"{folder}/quarantine")
    return save_table(
        users.select("id", "generation", *value_columns), f"{folder}/users"
    )
