"""Jobs that replay recorded data through a streaming job and return its full output.

Rerun a stopped job with the same ``out_dir`` to resume it. Resuming fails if the recorded data has changed.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from vitrine.operators import edits
from vitrine.operators.detections import pick_centred
from vitrine.operators.pictures import PICTURE, is_intact
from vitrine.operators.recommender import Recommender
from vitrine.operators.votes import ESTIMATE_COLUMNS
from vitrine.plans.inputs import load_recommender
from vitrine.sources.messages import REPLY_TOPICS, TRACK_TOPIC
from vitrine.sources.tables import read_table
from vitrine.streaming import deadlines, kiosk, tracks, video
from vitrine.streaming.replay import replay, with_end_marker
from vitrine.workspace import resolve_job_folder


def _load_messages(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    return read_table(spark, data_dir, "broker_messages").filter(
        col("topic").isin(*topics)
    )


def _load_frames(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "camera_frames").select(
        "frame_id", "camera_id", "ts", "received", *columns
    )


def track_list_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode incoming messages from the track topic into one row per tracked person."""
    folder = resolve_job_folder(spark, "track_list_stream", out_dir)
    track_messages = _load_messages(spark, data_dir, TRACK_TOPIC)
    replay(
        {"messages": track_messages},
        "received",
        folder,
        partial(tracks.track_list_writer, folder=folder),
    )
    return tracks.TRACKS.read(spark, folder)


def frame_tracks_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep each camera's latest track list in state and attach it to every incoming frame."""
    folder = resolve_job_folder(spark, "frame_tracks_stream", out_dir)
    sources = {
        "frames": _load_frames(spark, data_dir),
        "messages": _load_messages(spark, data_dir, TRACK_TOPIC),
    }
    replay(
        sources,
        "received",
        folder,
        partial(tracks.frame_tracks_writer, folder=folder, in_step=True),
    )
    return tracks.TRACKED_FRAMES.read(spark, folder)


def _replay_estimates(
    spark: SparkSession, data_dir: str, folder: str, pause: timedelta | None = None
) -> DataFrame:
    sources = {
        "frames": _load_frames(spark, data_dir, "faces"),
        "messages": _load_messages(spark, data_dir, TRACK_TOPIC),
    }
    job = partial(
        tracks.track_estimates_writers, folder=folder, in_step=True, pause=pause
    )
    replay(sources, "received", folder, job)
    return (
        tracks.ESTIMATES.read(spark, folder)
        .withColumnRenamed("id", "track_id")
        .select(*ESTIMATE_COLUMNS)
    )


def track_estimates_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Consume the frame and track list streams and emit an age and gender estimate after every vote."""
    return _replay_estimates(
        spark, data_dir, resolve_job_folder(spark, "track_estimates_stream", out_dir)
    )


def stay_estimates_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pause: timedelta = timedelta(seconds=2),
) -> DataFrame:
    """Emit age and gender estimates with bounded state: a track's state expires after ``pause`` of inactivity."""
    return _replay_estimates(
        spark,
        data_dir,
        resolve_job_folder(spark, "stay_estimates_stream", out_dir),
        pause,
    )


def frame_resize_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Downscale every streamed frame and convert it to RGB for display."""
    folder = resolve_job_folder(spark, "frame_resize_stream", out_dir)
    job = partial(
        video.frame_edit_writer,
        folder=folder,
        steps=[edits.scale(0.6, 0.4), edits.swap_channels()],
    )
    replay(
        {"frames": _load_frames(spark, data_dir, *PICTURE).filter(is_intact())},
        "received",
        folder,
        job,
    )
    return video.EDITED_FRAMES.read(spark, folder).selectExpr(
        "frame_id",
        "camera_id",
        "width",
        "height",
        "channel_means[0] AS mean_first",
        "channel_means[2] AS mean_last",
    )


def video_relay_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Relay each camera's frames, rate-limited to 90 fps and resized for display."""
    folder = resolve_job_folder(spark, "video_relay_stream", out_dir)
    replay(
        {"frames": _load_frames(spark, data_dir, *PICTURE)},
        "received",
        folder,
        partial(video.relay_writer, folder=folder),
    )
    return video.RELAYED_FRAMES.read(spark, folder).drop("pixels")


def attribute_gather_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit a garment's combined predictions once all three classifiers have replied."""
    folder = resolve_job_folder(spark, "attribute_gather_stream", out_dir)
    replies = _load_messages(spark, data_dir, *REPLY_TOPICS)
    replay(
        {"messages": replies},
        "received",
        folder,
        partial(kiosk.attribute_writer, folder=folder),
    )
    return kiosk.ATTRIBUTES.read(spark, folder)


def attribute_deadline_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    wait: timedelta = timedelta(seconds=2),
) -> DataFrame:
    """Report which classifiers replied by each selected garment's deadline, and count the late replies."""
    folder = resolve_job_folder(spark, "attribute_deadline_stream", out_dir)
    posts = (
        read_table(spark, data_dir, "form_posts").filter("route = 'photo'").drop("form")
    )
    replies = _load_messages(spark, data_dir, *REPLY_TOPICS).drop("camera_id", "ts")
    selected_detections = pick_centred(read_table(spark, data_dir, "detections"))
    replay(
        {
            "posts": with_end_marker(posts, "ts"),
            "messages": with_end_marker(replies, "received"),
        },
        {"posts": "ts", "messages": "received"},
        folder,
        partial(
            deadlines.deadline_writer,
            picks=selected_detections,
            folder=folder,
            wait=wait,
        ),
    )
    outputs = (
        sink.read(spark, folder)
        for sink in (deadlines.STATUSES, deadlines.LATE_REPLIES)
    )
    return deadlines.count_late_replies(*outputs).drop("image_id")


def recommend_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Serve incoming outfit requests from the static catalog or from the index saved in ``index_dir``."""
    folder = resolve_job_folder(spark, "recommend_stream", out_dir)
    recommender = (
        load_recommender(spark, data_dir)
        if index_dir is None
        else Recommender.load(spark, index_dir)
    )
    job = partial(kiosk.recommendation_writer, recommender=recommender, folder=folder)
    posts = read_table(spark, data_dir, "form_posts").filter("route = 'outfit'")
    requests = posts.select(
        "post_id",
        "ts",
        "route",
        struct("form.gender", "form.top", "form.bottom").alias("form"),
    )
    replay({"posts": requests}, "ts", folder, job)
    return kiosk.ANSWERS.read(spark, folder)
