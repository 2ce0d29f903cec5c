"""Streaming jobs that resize and relay video frames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from vitrine.operators import edits
from vitrine.operators.layout import widen
from vitrine.operators.pictures import PICTURE, edit_pictures, is_intact
from vitrine.operators.throttle import throttle
from vitrine.operators.tracking import deduplicate_frames
from vitrine.sources.sinks import PICTURE_PARQUET
from vitrine.streaming.arrivals import deduplicate_stream
from vitrine.streaming.sinks import BatchState, BatchSink, for_each_batch
from vitrine.workspace import materialize, run_concurrently

EDITED_FRAMES = BatchSink(
    "frames",
    "frame_id bigint, camera_id bigint, height int, width int, pixels binary, "
    "channel_means array<double>, error string",
    PICTURE_PARQUET,
)
RELAYED_FRAMES = BatchSink(
    "frames",
    "frame_id bigint, camera_id bigint, gap_us bigint, width int, height int, pixels binary",
    PICTURE_PARQUET,
)

_LAST_PASSED_STATE = BatchState("last_passed", "camera_id bigint, ts timestamp")
_MIN_TIMESTAMP = "TIMESTAMP '0001-01-01 00:00:00Z'"


def frame_edit_writer(
    frames: DataFrame, folder: str, steps: Sequence[edits.Edit]
) -> DataStreamWriter:
    """Apply ``steps`` to each frame with valid pixel data and publish the result to :data:`EDITED_FRAMES`."""
    valid_frames = frames.filter(is_intact()).select("frame_id", "camera_id", *PICTURE)
    edited_frames = edit_pictures(deduplicate_stream(valid_frames, "frame_id"), steps)
    return for_each_batch(
        edited_frames,
        folder,
        lambda batch_df, batch_id: EDITED_FRAMES.publish(batch_df, folder, batch_id),
    )


def relay_writer(
    frames: DataFrame,
    folder: str,
    per_second: int = 90,
    width: int = 700,
    height: int = 500,
) -> DataStreamWriter:
    """Rate-limit frames and publish them to :data:`RELAYED_FRAMES`, resizing those with valid pixel data."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # Seed the throttle with each camera's last accepted timestamp, as a frame with a null id that sorts first
        # and is therefore accepted again.
        state_df = _LAST_PASSED_STATE.take_over(spark, folder, batch_id).withColumn(
            "received", expr(_MIN_TIMESTAMP)
        )
        accepted_df = materialize(
            throttle(
                batch_df.unionByName(state_df, allowMissingColumns=True), per_second
            )
        )
        pictures = deduplicate_frames(
            batch_df.filter(is_intact()).select("frame_id", *PICTURE)
        ).hint("merge")
        relayed_df = widen(
            accepted_df.filter("frame_id IS NOT NULL").drop("ts"), "frame_id"
        ).join(pictures, "frame_id", "left")
        next_state_df = accepted_df.groupBy("camera_id").agg(F.max("ts").alias("ts"))
        run_concurrently(
            spark,
            lambda: RELAYED_FRAMES.publish(
                edit_pictures(relayed_df, [edits.resize(width, height)]),
                folder,
                batch_id,
            ),
            lambda: _LAST_PASSED_STATE.hand_over(next_state_df, folder, batch_id),
        )

    return for_each_batch(
        frames.select("frame_id", "camera_id", "ts", "received", *PICTURE),
        folder,
        process_batch,
    )
