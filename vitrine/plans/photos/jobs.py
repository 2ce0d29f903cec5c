"""Jobs that process the decoded photos table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, md5

from vitrine.functions.paths import asset_path
from vitrine.models import scoring, stand_ins
from vitrine.operators import edits, pictures
from vitrine.operators.annotations import usable_regions
from vitrine.operators.cutouts import cut_out_detections, cut_out_regions
from vitrine.operators.layout import ensure_parallelism
from vitrine.sources.sinks import PICTURE_PARQUET, save_table, save_with_quarantine
from vitrine.sources.tables import read_table
from vitrine.workspace import resolve_job_folder, run_concurrently

DEFAULT_EDITS = (
    edits.crop(40, 4, -32, 40),
    edits.grey(),
    edits.rotate(90),
    edits.scale(0.5, 0.5),
)


def _load_pictures(
    spark: SparkSession, data_dir: str, collection: str | None = None
) -> DataFrame:
    photos = read_table(spark, data_dir, "photos")
    if collection is not None:
        photos = photos.filter(col("collection") == collection)
    return ensure_parallelism(photos.select("image_id", *pictures.PICTURE))


def _with_digest(df: DataFrame) -> DataFrame:
    return df.withColumn("digest", md5("pixels"))


def photo_edit_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    steps: Sequence[edits.Edit] = DEFAULT_EDITS,
) -> DataFrame:
    """Apply a sequence of edits to every photo and quarantine the photos that fail."""
    edited = _with_digest(
        pictures.edit_pictures(_load_pictures(spark, data_dir), steps)
    )
    folder = resolve_job_folder(spark, "photo_edit_batch", out_dir)
    saved = save_with_quarantine(
        edited,
        f"{folder}/photos",
        col("error").isNotNull(),
        file_format=PICTURE_PARQUET,
    )
    return saved.select("image_id", "error", "width", "height", "digest")


def avatar_thumbnails(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Downscale every avatar to fit within 128x128, preserving its aspect ratio."""
    thumbnails = pictures.make_thumbnails(
        _load_pictures(spark, data_dir, "avatar")
    ).withColumn("name", asset_path("thumbs/", col("image_id")))
    folder = resolve_job_folder(spark, "avatar_thumbnails", out_dir)
    saved = save_with_quarantine(
        thumbnails,
        f"{folder}/thumbnails",
        col("resized").isNull(),
        file_format=PICTURE_PARQUET,
    )
    return saved.select("image_id", "resized", "width", "height", "mean_level")


def photo_pair_combine(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    weights: tuple[float, float] = (0.7, 0.3),
) -> DataFrame:
    """Blend consecutive photos in each collection, and stack them horizontally and vertically."""
    combined = pictures.combine_pairs(
        pictures.pair_consecutive(read_table(spark, data_dir, "photos")),
        weights=weights,
    )
    saved = save_table(
        combined,
        f"{resolve_job_folder(spark, 'photo_pair_combine', out_dir)}/pictures",
        file_format=PICTURE_PARQUET,
    )
    return saved.select(
        "first_id", "mode", "second_id", "width", "height", "mean_level"
    )


def garment_cutouts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract every garment with a usable annotation from its photo onto a white background."""
    photos = read_table(spark, data_dir, "photos")
    regions = usable_regions(
        read_table(spark, data_dir, "garment_annotations"),
        photos.selectExpr("image_id AS file_id"),
    )
    folder = resolve_job_folder(spark, "garment_cutouts", out_dir)
    crops, _ = run_concurrently(
        spark,
        lambda: save_table(
            _with_digest(cut_out_regions(regions, photos)),
            f"{folder}/crops",
            ["side"],
            PICTURE_PARQUET,
        ),
        lambda: PICTURE_PARQUET.write(
            photos.filter(~pictures.is_intact()), f"{folder}/damaged_photos"
        ),
    )
    return crops.select(
        "file_id", "slot", "side", "width", "height", "garment_pixels", "digest"
    )


def detection_cutouts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract every high-confidence detection from its photo onto a transparent background, using its mask."""
    cutouts = cut_out_detections(
        read_table(spark, data_dir, "detections"), read_table(spark, data_dir, "photos")
    )
    saved = save_table(
        _with_digest(cutouts),
        f"{resolve_job_folder(spark, 'detection_cutouts', out_dir)}/cutouts",
        file_format=PICTURE_PARQUET,
    )
    return saved.select(
        "image_id", "det_idx", "width", "height", "transparent", "digest"
    )


def photo_attribute_score(
    spark: SparkSession,
    data_dir: str,
    classifiers: Mapping[str, scoring.PictureClassifier] | None = None,
) -> DataFrame:
    """Run the attribute classifiers on every garment photo and return one row of predictions per photo."""
    return scoring.score_attributes(
        _load_pictures(spark, data_dir, "garment"),
        classifiers or stand_ins.attribute_classifiers(),
    )


def detector_batch_inference(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    detector: scoring.Detector | None = None,
) -> DataFrame:
    """Run a detector over all photos and write one row per detection with its bounding box, score and mask."""
    folder = resolve_job_folder(spark, "detector_batch_inference", out_dir)
    photos = _load_pictures(spark, data_dir)
    PICTURE_PARQUET.write(scoring.damaged_photos(photos), f"{folder}/quarantine")
    detections = scoring.detect_objects(
        photos, detector or stand_ins.backdrop_detector()
    )
    return save_table(detections, f"{folder}/detections", file_format=PICTURE_PARQUET)
