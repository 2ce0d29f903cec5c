"""Jobs that process garment annotation documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from vitrine.models import scoring, stand_ins
from vitrine.operators.annotations import (
    GARMENT_COLUMNS,
    audit_polygons,
    first_files_per_folder,
    extract_labelled_garments,
    measure_regions,
    merge_detections,
    extract_merged_slots,
)
from vitrine.operators.layout import ensure_parallelism
from vitrine.operators.pictures import PICTURE, is_intact
from vitrine.sources.annotations import explode_garment_slots, parse_documents
from vitrine.sources.catalog_files import append_flat_catalog
from vitrine.sources.sinks import JSON_LINES, PICTURE_PARQUET, save_with_quarantine
from vitrine.sources.tables import read_table
from vitrine.workspace import resolve_job_folder, materialize, run_concurrently


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_documents(read_table(spark, data_dir, "garment_annotations"))


def annotation_catalog_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the annotation files into a catalog with one row per labelled garment."""
    folder = resolve_job_folder(spark, "annotation_catalog_build", out_dir)
    saved = save_with_quarantine(
        extract_labelled_garments(_load_documents(spark, data_dir)),
        f"{folder}/garments",
        ~col("readable"),
    )
    garments = saved.filter("readable").select(*GARMENT_COLUMNS)
    append_flat_catalog(garments, f"{folder}/catalog")
    return garments


def annotation_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and measure each garment's bounding box and polygon, and flag whether it qualifies for cropping."""
    return measure_regions(_load_documents(spark, data_dir))


def annotation_detection_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge high-confidence detections into the annotation documents, write them, and return all their slots."""
    merged = merge_detections(
        _load_documents(spark, data_dir), read_table(spark, data_dir, "detections")
    )
    folder = resolve_job_folder(spark, "annotation_detection_merge", out_dir)
    saved = save_with_quarantine(
        merged, f"{folder}/documents", ~col("readable"), file_format=JSON_LINES
    )
    return extract_merged_slots(saved).drop("verdict")


def photo_reannotation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    detector: scoring.Detector | None = None,
) -> DataFrame:
    """Run detection on garment photos, convert the masks to polygons, and write updated annotation files."""
    folder = resolve_job_folder(spark, "photo_reannotation", out_dir)
    photos = (
        read_table(spark, data_dir, "photos")
        .filter("collection = 'garment'")
        .select("image_id", *PICTURE)
    )
    valid_photo_ids = photos.filter(is_intact()).selectExpr("image_id AS file_id")
    annotations = read_table(spark, data_dir, "garment_annotations")
    documents = parse_documents(
        annotations.join(valid_photo_ids, "file_id", "left_semi")
    )
    detections = scoring.detect_objects(
        ensure_parallelism(photos), detector or stand_ins.backdrop_detector()
    )
    merged = merge_detections(documents, detections, all_seen=True)
    saved, _ = run_concurrently(
        spark,
        lambda: save_with_quarantine(
            merged, f"{folder}/documents", ~col("readable"), file_format=JSON_LINES
        ),
        lambda: PICTURE_PARQUET.write(
            scoring.damaged_photos(photos), f"{folder}/damaged_photos"
        ),
    )
    return extract_merged_slots(saved)


def polygon_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalog items whose annotation file has no garment with both a label and a polygon."""
    return audit_polygons(
        read_table(spark, data_dir, "garment_catalog"), _load_documents(spark, data_dir)
    )


def style_folder_sample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Seed a balanced flat catalog from the first 100 annotation files in each style folder."""
    sample = parse_documents(
        first_files_per_folder(read_table(spark, data_dir, "garment_annotations"))
    )
    slots = materialize(
        explode_garment_slots(sample).select(
            *GARMENT_COLUMNS, "labelled", "position", "folder_files"
        )
    )
    append_flat_catalog(
        slots.filter("labelled"),
        f"{resolve_job_folder(spark, 'style_folder_sample', out_dir)}/catalog",
    )
    return slots.groupBy("file_id", "style_folder", "position", "folder_files").agg(
        expr("int(count_if(labelled)) AS garments")
    )
