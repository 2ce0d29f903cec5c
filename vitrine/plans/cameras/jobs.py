"""Jobs that process recorded camera frames and track lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_zip, col

from vitrine.functions import faces, logits
from vitrine.operators import tracking
from vitrine.operators.layout import ensure_parallelism
from vitrine.operators.throttle import throttle
from vitrine.operators.votes import (
    format_estimates,
    matches_to_votes,
    estimate_in_cycles,
    compute_majority_vote,
)
from vitrine.sources.messages import decode_track_lists, filter_track_messages
from vitrine.sources.sinks import save_table, save_with_quarantine
from vitrine.sources.tables import read_table
from vitrine.workspace import resolve_job_folder, materialize


def _load_track_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_track_lists(
        ensure_parallelism(
            filter_track_messages(read_table(spark, data_dir, "broker_messages"))
        )
    )


def _load_faces(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Load one row per ``face`` in the deduplicated frames, reading and shuffling only the given fields."""
    pruned_faces = arrays_zip(*(col("faces")[field].alias(field) for field in fields))
    frames = read_table(spark, data_dir, "camera_frames").select(
        "frame_id", pruned_faces.alias("faces")
    )
    return tracking.deduplicate_frames(frames).selectExpr(
        "frame_id", "posexplode(faces) AS (face_pos, face)"
    )


def _load_face_matches(
    spark: SparkSession, data_dir: str, track_lists: DataFrame
) -> DataFrame:
    frames = tracking.extract_face_features(
        read_table(spark, data_dir, "camera_frames")
    )
    return tracking.match_faces(tracking.join_track_lists_asof(frames, track_lists))


def face_class_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each face's logits into an age decade, a gender and a probability."""
    face_logits = col("face.logits")
    return _load_faces(spark, data_dir, "logits").select(
        "frame_id",
        "face_pos",
        faces.class_age(logits.best_class(face_logits)).alias("age"),
        faces.class_gender(logits.best_class(face_logits)).alias("gender"),
        logits.best_probability(face_logits).alias("probability"),
        logits.ranked_classes(face_logits).alias("ranking"),
    )


def face_body_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the padded face crop and the body bounding box below each face, and flag employees."""
    face = col("face")
    return _load_faces(spark, data_dir, "x1", "y1", "x2", "y2", "staff_logits").select(
        "frame_id",
        "face_pos",
        array(*faces.face_box(face)).alias("face_box"),
        array(*faces.body_box(face)).alias("body_box"),
        faces.is_body_visible(face).alias("scored"),
        faces.is_employee(face).alias("emp"),
    )


def frame_track_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each recorded frame to the latest track list at its capture time."""
    frames = read_table(spark, data_dir, "camera_frames").select(
        "frame_id", "camera_id", "ts"
    )
    joined = tracking.join_track_lists_asof(
        frames, materialize(_load_track_lists(spark, data_dir))
    )
    return joined.selectExpr(
        "frame_id", "camera_id", "msg_id", "size(tracks) AS tracks", "lag_us"
    )


def face_track_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the faces in each frame to tracks by position and size."""
    matches = _load_face_matches(
        spark, data_dir, materialize(_load_track_lists(spark, data_dir))
    )
    return matches.select("frame_id", "track_pos", "camera_id", "track_id", "face_pos")


def track_estimates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match faces to tracks and smooth each person's age and gender over cycles of five votes."""
    folder = resolve_job_folder(spark, "track_estimates", out_dir)
    track_lists = save_with_quarantine(
        _load_track_lists(spark, data_dir),
        f"{folder}/track_lists",
        col("tracks").isNull(),
    )
    votes = materialize(
        matches_to_votes(_load_face_matches(spark, data_dir, track_lists))
    )
    return save_table(
        format_estimates(estimate_in_cycles(votes)), f"{folder}/estimates"
    )


def track_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tracked person's overall gender and age by majority vote."""
    return compute_majority_vote(
        matches_to_votes(
            _load_face_matches(
                spark, data_dir, materialize(_load_track_lists(spark, data_dir))
            )
        )
    )


def frame_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded frames that would pass a rate limit of 90 frames per second."""
    return throttle(read_table(spark, data_dir, "camera_frames"))
