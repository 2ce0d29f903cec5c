"""Per-camera frame rate limiting.

Whether a frame passes depends on the last frame that passed, so the rule is sequential, but it can be parallelised
over chunks. The last passed timestamp is always less than one minimum gap behind the latest timestamp seen, so only
a few leading frames can be the first to pass in a chunk. Each chunk precomputes a transition from each candidate
entry (first passed timestamp) to its exit (last passed timestamp). A sequential scan over one small row per chunk
then determines each chunk's actual entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vitrine.operators.layout import once
from vitrine.operators.ranking import number_rows
from vitrine.workspace import materialize

_CHUNK_KEY = ["camera_id", "chunk"]
_PRECEDING_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _chunk_candidate_frames(frames: DataFrame, chunk_rows: int) -> DataFrame:
    """Group each camera's frames into chunks of ``chunk_rows`` in arrival order.

    Only frames newer than all earlier arrivals in their chunk are kept, since no others can pass.
    """
    previous_max_sql = f"max(time) OVER (PARTITION BY camera_id, chunk ORDER BY received, frame_id {_PRECEDING_ROWS})"
    arrivals = frames.selectExpr(
        "camera_id", "frame_id", "received", "unix_micros(ts) AS time"
    )
    return (
        number_rows(arrivals, ["received", "frame_id"], by=["camera_id"])
        .withColumn("chunk", expr(f"position DIV {chunk_rows}"))
        .selectExpr("*", f"coalesce(time > {previous_max_sql}, true) AS newer")
        .filter("newer")
        .groupBy(*_CHUNK_KEY)
        .agg(expr("sort_array(collect_list(struct(time, frame_id))) AS frames"))
        .selectExpr(*_CHUNK_KEY, "frames.time AS times", "frames.frame_id AS ids")
    )


def _build_chunk_transitions(chunks: DataFrame, min_gap_us: int) -> DataFrame:
    """Compute each chunk's candidate entry timestamps and the exit timestamp that results from each."""
    previous_max_sql = f"max(array_max(times)) OVER (PARTITION BY camera_id ORDER BY chunk {_PRECEDING_ROWS})"
    entries_sql = f"""filter(times, (time, at) ->
        coalesce(time > seen, true) AND (at = 0 OR times[at - 1] - seen < {min_gap_us}))"""
    exits_sql = f"""transform(entries, entry ->
        aggregate(times, entry, (last, time) -> if(time - last >= {min_gap_us}, time, last)))"""
    return (
        chunks.join(
            chunks.selectExpr(*_CHUNK_KEY, f"{previous_max_sql} AS seen").hint("merge"),
            _CHUNK_KEY,
        )
        .selectExpr("*", f"{entries_sql} AS entries")
        .selectExpr(*_CHUNK_KEY, "entries", f"{exits_sql} AS exits")
    )


def _propagate_last_passed(transitions: DataFrame, min_gap_us: int) -> DataFrame:
    """Compute ``last_passed``, the timestamp of the camera's last passed frame before each chunk."""

    def scan_transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        camera_id = last_ts = None
        for batch in batches:
            last_passed_times = []
            for row in batch.to_pylist():
                if row["camera_id"] != camera_id:
                    camera_id, last_ts = row["camera_id"], None
                last_passed_times.append(last_ts)
                candidates = zip(row["entries"], row["exits"], strict=True)
                last_ts = next(
                    (
                        exit_ts
                        for entry_ts, exit_ts in candidates
                        if last_ts is None or entry_ts - last_ts >= min_gap_us
                    ),
                    last_ts,
                )
            yield batch.select(_CHUNK_KEY).append_column(
                "last_passed", pa.array(last_passed_times, pa.int64())
            )

    ordered = transitions.repartition("camera_id").sortWithinPartitions(*_CHUNK_KEY)
    return ordered.mapInArrow(
        scan_transitions, "camera_id bigint, chunk bigint, last_passed bigint"
    )


def throttle(frames: DataFrame, max_fps: int = 90, chunk_rows: int = 256) -> DataFrame:
    """Keep frames more than ``1 / max_fps`` seconds after their camera's last passed frame, evaluated in arrival order.

    Returns ``frame_id``, ``camera_id``, ``ts`` and ``gap_us``, which is null for a camera's first frame.
    """
    min_gap_us = 1_000_000 // max_fps + 1
    passed_indices_sql = f"""aggregate(
        sequence(0, size(times) - 1),
        struct(last_passed AS time, CAST(array() AS array<int>) AS places),
        (last, at) -> if(
            times[at] - last.time < {min_gap_us}, last, struct(times[at] AS time, array_append(last.places, at) AS places))
    ).places"""
    chunks = materialize(_chunk_candidate_frames(frames, chunk_rows))
    with_last_passed = chunks.join(
        _propagate_last_passed(
            _build_chunk_transitions(chunks, min_gap_us), min_gap_us
        ).hint("merge"),
        _CHUNK_KEY,
    )
    with_passed_indices = with_last_passed.withColumn(
        "passed", once(expr(passed_indices_sql))
    )
    return with_passed_indices.selectExpr(
        "camera_id",
        """inline(transform(passed, (at, turn) -> named_struct(
            'frame_id', ids[at],
            'ts', timestamp_micros(times[at]),
            'gap_us', times[at] - if(turn = 0, last_passed, times[passed[turn - 1]]))))""",
    ).select("frame_id", "camera_id", "ts", "gap_us")
