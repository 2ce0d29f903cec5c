"""The user registry: bulk registration, listing, and reconciliation with its text mirrors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from vitrine.functions.paths import asset_path
from vitrine.operators.layout import prepare_lookup
from vitrine.operators.pictures import PICTURE, is_intact, make_thumbnails
from vitrine.operators.ranking import number_rows
from vitrine.sources.sinks import PARQUET, PICTURE_PARQUET
from vitrine.sources.tables import SCHEMAS, conform_schema
from vitrine.sources.user_mirrors import (
    COMMA_MIRROR,
    TAB_MIRROR,
    MirrorFormat,
    normalize_picture_path,
)
from vitrine.workspace import materialize_with_metrics, run_concurrently

# ``post_id`` is the idempotency key: reruns use it to skip sign-ups that were already processed.
USER_SCHEMA = f"{SCHEMAS['registered_users']}, post_id bigint"
USER_CODES = range(100_000, 1_000_000)

# Maps legacy column names of the user table to their current names.
LEGACY_COLUMN_RENAMES = {"idx": "id", "user_id": "user_code", "Image": "image_path"}

# A prime larger than any code range, so using it as a stride yields every code exactly once, in scrambled order.
_CODE_STRIDE = 2_654_435_761


class UserCodesExhaustedError(RuntimeError):
    """Raised when there are more new users than unused codes."""


@dataclass(frozen=True)
class RegistryVersion:
    """User storage settings for one version of the sign-up form."""

    mirror: MirrorFormat
    picture_folder: str
    without_picture: str | None
    codes: range | None


CURRENT_VERSION = RegistryVersion(
    TAB_MIRROR, "/thumbs/", without_picture=None, codes=USER_CODES
)
LEGACY_VERSION = RegistryVersion(
    COMMA_MIRROR, "static/thumbs/", without_picture="static/thumbs/", codes=None
)


def generate_unused_codes(
    users: DataFrame, needed: int, taken: int, codes: range = USER_CODES
) -> DataFrame:
    """Generate at least ``needed`` unused codes, numbered by ``position``. ``taken`` counts ``users`` with a code."""
    candidates = users.sparkSession.range(min(needed + taken, len(codes))).selectExpr(
        "id AS turn",
        f"string({codes.start} + ((id + 1) * {_CODE_STRIDE}) % {len(codes)}) AS user_code",
    )
    unused_codes, metrics = materialize_with_metrics(
        candidates.join(users.select("user_code"), "user_code", "left_anti"),
        codes=count("*"),
    )
    if metrics["codes"] < needed:
        raise UserCodesExhaustedError(
            f"{needed} new users, but only {metrics['codes']} unused codes"
        )
    return number_rows(unused_codes, ["turn"]).select("position", "user_code")


def _assign_ids_and_codes(
    pending: DataFrame, users: DataFrame, codes: range | None
) -> DataFrame:
    """Assign sequential ids after the current maximum in posting order, and user codes if ``codes`` is set."""
    numbered, (max_id, used_code_count) = run_concurrently(
        users.sparkSession,
        lambda: number_rows(pending, ["ts", "post_id"]),
        users.agg(coalesce(F.max("id"), lit(0)), count("user_code")).first,
    )
    new_users = numbered.withColumn("id", col("position") + (max_id + 1))
    if codes is not None:
        new_users = new_users.join(
            generate_unused_codes(users, numbered.count(), used_code_count, codes),
            "position",
        )
    return conform_schema(new_users, USER_SCHEMA)


def _store_thumbnails(
    signups: DataFrame, photos: DataFrame, path: str, picture_folder: str
) -> DataFrame:
    """Write a thumbnail per sign-up with a valid image. Return ``post_id`` and ``image_path`` for all stored rows."""
    uploads = signups.filter("image_id IS NOT NULL").select(
        "post_id",
        "image_id",
        asset_path(picture_folder, col("post_id")).alias("image_path"),
    )
    # Resize each image only once, even if several sign-ups reference it.
    referenced_photos = photos.filter(is_intact()).join(
        uploads.select("image_id").distinct(), "image_id", "left_semi"
    )
    thumbnails = prepare_lookup(
        make_thumbnails(referenced_photos.select("image_id", *PICTURE)).select(
            "image_id", *PICTURE
        )
    )
    signup_thumbnails = uploads.join(thumbnails, "image_id")
    PICTURE_PARQUET.append_new(signup_thumbnails, path, ["post_id"])
    return PICTURE_PARQUET.read(
        signups.sparkSession, path, signup_thumbnails.schema
    ).select("post_id", "image_path")


def register_users(
    signups: DataFrame,
    existing_users: DataFrame,
    photos: DataFrame,
    folder: str,
    version: RegistryVersion,
) -> DataFrame:
    """Append sign-ups without ``errors`` to the working copy of ``existing_users`` in ``folder`` and to its mirror.

    Each step is idempotent and the mirror is populated from the table, so a rerun creates no duplicate users and
    completes an interrupted run. Returns every sign-up joined to its user record, if any.
    """
    spark = signups.sparkSession
    table_path = f"{folder}/users"
    valid_signups = signups.filter("size(errors) = 0")
    thumbnail_paths, _ = run_concurrently(
        spark,
        lambda: _store_thumbnails(
            valid_signups, photos, f"{folder}/thumbnails", version.picture_folder
        ),
        lambda: PARQUET.write_if_absent(
            conform_schema(existing_users, USER_SCHEMA), table_path
        ),
    )
    users = PARQUET.read(spark, table_path, USER_SCHEMA)
    pending = (
        valid_signups.join(users.select("post_id"), "post_id", "left_anti")
        .join(thumbnail_paths, "post_id", "left")
        .withColumn("image_path", coalesce("image_path", lit(version.without_picture)))
    )
    PARQUET.write(
        _assign_ids_and_codes(pending, users, version.codes), table_path, mode="append"
    )

    signup_users = PARQUET.read(spark, table_path, USER_SCHEMA).filter(
        "post_id IS NOT NULL"
    )
    version.mirror.append_missing(
        signup_users.join(valid_signups, "post_id", "left_semi"),
        f"{folder}/mirror{version.mirror.extension}",
    )
    has_image = normalize_picture_path(col("image_path")).isNotNull()
    return signups.select(
        "post_id", col("username").alias("typed_name"), "errors"
    ).join(signup_users.withColumn("has_image", has_image), "post_id", "left")


def list_users(users: DataFrame) -> DataFrame:
    """Replace ``image_path`` with ``image_flag``, and flag the highest id for each username as ``latest``."""
    latest_ids = (
        users.groupBy("username")
        .agg(F.max("id").alias("id"))
        .selectExpr("id", "true AS latest")
    )
    flagged = users.withColumn(
        "image_flag", normalize_picture_path(col("image_path")).isNotNull().cast("int")
    ).drop("image_path")
    return flagged.join(latest_ids, "id", "left").fillna(False, ["latest"])


def reconcile_with_mirrors(users: DataFrame, mirror_lines: DataFrame) -> DataFrame:
    """Return the ``mirror_lines`` count and reconciliation ``status`` for each id in the user table or its mirrors."""
    record = struct("user_code", "username", "age", "image_path")
    # All mirror lines for an id match the table record if and only if their min and max both do.
    mirror_summary = mirror_lines.groupBy("id").agg(
        count("*").alias("lines"),
        F.min(record).alias("least"),
        F.max(record).alias("greatest"),
    )
    table_records = users.withColumn(
        "image_path", normalize_picture_path(col("image_path"))
    ).select("id", record.alias("record"))
    return table_records.join(mirror_summary, "id", "full").selectExpr(
        "id",
        "coalesce(lines, 0) AS mirror_lines",
        """CASE
            WHEN lines IS NULL THEN 'table_only'
            WHEN record IS NULL THEN 'mirror_only'
            WHEN record != least OR record != greatest THEN 'differs'
            WHEN lines > 1 THEN 'repeated'
            ELSE 'same' END AS status""",
    )
