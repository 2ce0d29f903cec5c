"""Camera streaming jobs.

These jobs apply the batch operators to each micro-batch plus the track lists saved by the previous batch. Unlike
state keyed by camera, this avoids skew by distributing the busiest camera across all tasks. Per-track state is kept
in Spark's state store; see ``vote_cycles``.

When a job reads both frames and messages, rows from the leading stream are buffered until the other advances past
them. Buffering is skipped if the streams are ``in_step``, meaning they share batch boundaries, as in a replay.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, rank
from pyspark.sql.streaming import DataStreamWriter

from vitrine.operators import tracking
from vitrine.operators.votes import matches_to_votes
from vitrine.sources.messages import (
    TRACK_LIST_SCHEMA,
    decode_track_lists,
    filter_track_messages,
)
from vitrine.sources.sinks import JSON_LINES
from vitrine.streaming.arrivals import align_stream_batch, deduplicate_stream
from vitrine.streaming.sinks import BatchState, BatchSink, for_each_batch
from vitrine.streaming.vote_cycles import build_cycle_writer, stage_votes
from vitrine.workspace import materialize, run_concurrently

UNREADABLE_LISTS = BatchSink(
    "quarantine",
    "msg_id bigint, camera_id bigint, ts timestamp, received timestamp, raw string",
)
TRACKS = BatchSink(
    "tracks",
    "msg_id bigint, track_pos int, camera_id bigint, ts timestamp, track_id bigint, x1 int, y1 int, x2 int, y2 int",
)
TRACKED_FRAMES = BatchSink(
    "frames",
    "frame_id bigint, camera_id bigint, msg_id bigint, track_ids array<bigint>, lag_us bigint",
)
ESTIMATES = BatchSink(
    "estimates",
    "id bigint, gender string, age double, emp int, camera_id bigint, frame_id bigint, track_pos int, vote_no int",
    JSON_LINES,
)

_LATEST_STATE = BatchState(
    "latest",
    f"camera_id bigint, received timestamp, frame_id bigint, msg_id bigint, ts timestamp, tracks {TRACK_LIST_SCHEMA}",
)


def track_list_writer(messages: DataFrame, folder: str) -> DataStreamWriter:
    """Publish one row per tracked person in each valid track list to :data:`TRACKS`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        track_lists = materialize(batch_df)
        tracks = track_lists.selectExpr(
            "*", "posexplode(tracks) AS (track_pos, track)"
        ).selectExpr(
            "*",
            "track.id AS track_id",
            *(
                f"track.bndbox[{i}] AS {name}"
                for i, name in enumerate(("x1", "y1", "x2", "y2"))
            ),
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: TRACKS.publish(tracks, folder, batch_id),
            lambda: UNREADABLE_LISTS.publish(
                track_lists.filter("tracks IS NULL"), folder, batch_id
            ),
        )

    return for_each_batch(
        decode_track_lists(
            deduplicate_stream(filter_track_messages(messages), "msg_id")
        ),
        folder,
        process_batch,
    )


def _build_tracked_frames_writer(
    frames: DataFrame,
    messages: DataFrame,
    folder: str,
    in_step: bool,
    process_frames: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Join deduplicated frames to their camera's track list as of arrival, and pass each batch to ``process_frames``.

    The state holds each camera's latest track list and the frames with its latest arrival time. Duplicates share an
    arrival time, so only those frames can reappear in a later batch.
    """
    is_frame = col("frame_id").isNotNull()
    recency_rank = rank().over(
        Window.partitionBy("camera_id", is_frame).orderBy(
            desc("received"), desc("msg_id")
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        aligned_df = (
            materialize(batch_df)
            if in_step
            else align_stream_batch(batch_df, is_frame, folder, batch_id)
        )
        state_df = _LATEST_STATE.take_over(spark, folder, batch_id)
        is_malformed = ~is_frame & col("tracks").isNull()
        combined_df = (
            aligned_df.filter(~is_malformed).select(*state_df.columns).union(state_df)
        )
        new_frames = (
            aligned_df.filter(is_frame)
            .select(*frames.columns)
            .join(state_df, "frame_id", "left_anti")
        )
        run_concurrently(
            spark,
            lambda: process_frames(
                tracking.join_track_lists_asof(
                    new_frames, combined_df, clock="received"
                ),
                batch_id,
            ),
            lambda: _LATEST_STATE.hand_over(
                combined_df.withColumn("recency", recency_rank).filter("recency = 1"),
                folder,
                batch_id,
            ),
            lambda: UNREADABLE_LISTS.publish(
                aligned_df.filter(is_malformed), folder, batch_id
            ),
        )

    events = frames.unionByName(
        decode_track_lists(filter_track_messages(messages)), allowMissingColumns=True
    )
    return for_each_batch(events, folder, process_batch)


def frame_tracks_writer(
    frames: DataFrame, messages: DataFrame, folder: str, in_step: bool = False
) -> DataStreamWriter:
    """Publish each frame with the ids from its camera's latest track list to :data:`TRACKED_FRAMES`."""

    def publish_frames(tracked_frames: DataFrame, batch_id: int) -> None:
        TRACKED_FRAMES.publish(
            tracked_frames.withColumn("track_ids", col("tracks.id")), folder, batch_id
        )

    frame_metadata = frames.select("frame_id", "camera_id", "ts", "received")
    return _build_tracked_frames_writer(
        frame_metadata, messages, folder, in_step, publish_frames
    )


def track_estimates_writers(
    frames: DataFrame,
    messages: DataFrame,
    folder: str,
    in_step: bool = False,
    pause: timedelta | None = None,
) -> tuple[DataStreamWriter, DataStreamWriter]:
    """Publish an age and gender estimate to :data:`ESTIMATES` after each vote. Late frames are counted on arrival.

    The first writer stages the votes and the second consumes them. Both must be started, in any order. A track that is
    inactive for longer than ``pause`` expires and starts a new cycle. Do not change ``pause`` between restarts.
    """

    def stage_frame_votes(tracked_frames: DataFrame, batch_id: int) -> None:
        stage_votes(
            matches_to_votes(tracking.match_faces(tracked_frames)),
            folder,
            batch_id,
            pause,
        )

    def publish_estimates(estimates: DataFrame, batch_id: int) -> None:
        ESTIMATES.publish(
            estimates.withColumnRenamed("track_id", "id"), folder, batch_id
        )

    vote_writer = _build_tracked_frames_writer(
        tracking.extract_face_features(frames),
        messages,
        folder,
        in_step,
        stage_frame_votes,
    )
    return vote_writer, build_cycle_writer(
        frames.sparkSession, folder, publish_estimates, pause
    )
