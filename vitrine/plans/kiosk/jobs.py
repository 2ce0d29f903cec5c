"""Jobs that process kiosk posts and garment detector output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, md5, octet_length, size

from vitrine.functions.binary import encode_base64
from vitrine.operators import detections, kiosk
from vitrine.operators.detector_metrics import evaluate_detector
from vitrine.operators.forms import share_log_entries
from vitrine.operators.layout import prepare_lookup
from vitrine.operators.visits import recommend_for_visits
from vitrine.plans.inputs import load_recommender
from vitrine.sources.messages import extract_classifier_replies
from vitrine.sources.sinks import (
    JSON_LINES,
    append_daily_log,
    save_table,
    save_with_quarantine,
)
from vitrine.sources.tables import get_form_posts, read_table
from vitrine.workspace import resolve_job_folder


def _load_photo_posts(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return get_form_posts(read_table(spark, data_dir, "form_posts"), "photo", column)


def _load_aggregated_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return kiosk.gather_replies(
        extract_classifier_replies(read_table(spark, data_dir, "broker_messages"))
    )


def _load_photo_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    central_detections = detections.pick_centred(
        read_table(spark, data_dir, "detections")
    )
    return kiosk.analyse_photos(
        _load_photo_posts(spark, data_dir, "image_id"),
        central_detections,
        _load_aggregated_replies(spark, data_dir),
    )


def upload_decode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode the kiosk's base64 uploads, validate that they are images, and re-encode them for downstream use."""
    uploads = kiosk.decode_uploads(_load_photo_posts(spark, data_dir, "form.image"))
    folder = resolve_job_folder(spark, "upload_decode", out_dir)
    return save_with_quarantine(
        uploads, f"{folder}/uploads", ~col("status").isin("png", "jpeg")
    ).select(
        "post_id",
        "status",
        octet_length("content").cast("long").alias("size"),
        md5("content").alias("digest"),
        encode_base64(col("content")).alias("encoded"),
    )


def kiosk_photo_analysis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select the most central top and bottom in each kiosk photo and join their classifier results."""
    analyses = _load_photo_analyses(spark, data_dir)
    saved = save_table(
        analyses,
        f"{resolve_job_folder(spark, 'kiosk_photo_analysis', out_dir)}/analyses",
        file_format=JSON_LINES,
    )
    return saved.unpivot("post_id", ["top", "bottom"], "slot", "garment").select(
        "post_id", "slot", "garment.*"
    )


def kiosk_visit_outfits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recommend garments and outfits for each kiosk photo from its detections and classifier results."""
    recommender = load_recommender(spark, data_dir)
    annotations = read_table(spark, data_dir, "garment_annotations")
    recommendations = recommend_for_visits(
        _load_photo_analyses(spark, data_dir), recommender, annotations
    )
    saved = save_table(
        recommendations,
        f"{resolve_job_folder(spark, 'kiosk_visit_outfits', out_dir)}/answers",
        file_format=JSON_LINES,
    )
    return saved.select(
        "post_id", "segment", "tops", "bottoms", size("outfits").alias("outfits")
    )


def detector_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate predicted bounding boxes against ground-truth annotations, per slot and confidence threshold."""
    return evaluate_detector(
        *(
            read_table(spark, data_dir, name)
            for name in ("detections", "garment_annotations")
        )
    )


def attribute_gather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the three classifiers' results and their latency for each garment from the message log."""
    return kiosk.complete_answers(_load_aggregated_replies(spark, data_dir))


def first_detection_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each uploaded photo with the class of its first detection."""
    first_detections = prepare_lookup(
        detections.first_detections(read_table(spark, data_dir, "detections"))
    )
    labelled = _load_photo_posts(spark, data_dir, "image_id").join(
        first_detections, "image_id", "left"
    )
    return labelled.selectExpr(
        "post_id", "det_idx", "class_name", "score", "coalesce(found, 0) AS found"
    )


def detection_overlap_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove low-confidence and overlapping boxes per image and class using greedy non-maximum suppression."""
    return detections.suppress_overlaps(read_table(spark, data_dir, "detections"))


def share_log_write(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the timestamp and recipient of each shared recommendation to a daily text log."""
    entries = share_log_entries(read_table(spark, data_dir, "form_posts"))
    return append_daily_log(
        entries, f"{resolve_job_folder(spark, 'share_log_write', out_dir)}/log"
    ).select("post_id", "day", "line")
