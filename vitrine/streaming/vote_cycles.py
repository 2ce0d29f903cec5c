"""Track incomplete vote cycles in Spark's state store.

One query generates the votes and stages each micro-batch with a summary per track: its vote count and most recent
votes. The next cycle depends only on this summary. A second query streams the summaries, keeping state per camera and
track, to determine which votes were pending before the new ones. The state function receives one row per track and
batch regardless of the vote count, and the estimates are computed in parallel across all tasks. Processed summary files
are archived so that file listing costs do not grow over the lifetime of the stream.

Invoking the state function costs far more than updating one track, so each camera's tracks are grouped into buckets of
consecutive ids that share a call and a state entry. An entry holds at most ``TRACKS_PER_BUCKET`` tracks under any load.

If ``pause`` (the session gap) is set, a track that is inactive for longer starts a new cycle, as if its id had been
reassigned. Its state can then be evicted without affecting results, so the store holds only recently active tracks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from datetime import timedelta
from itertools import accumulate, pairwise
from typing import Any, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, timestamp_micros
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vitrine.operators.layout import prepare_lookup
from vitrine.operators.ranking import top_per_group
from vitrine.operators.votes import (
    VOTES_PER_CYCLE,
    TRACK_KEY,
    format_estimates,
    estimate_in_cycles,
    sessionize_votes,
)
from vitrine.sources.sinks import PARQUET
from vitrine.sources.tables import conform_schema
from vitrine.streaming.sinks import BatchState, for_each_batch
from vitrine.workspace import make_folder, materialize, materialize_with_metrics

TRACKS_PER_BUCKET = 256

_TRACK_BATCH_SCHEMA = "camera_id bigint, track_id bigint, batch bigint"
_RECENT_VOTES_SCHEMA = "ages array<int>, genders array<string>"
_VOTE_SCHEMA = f"{_TRACK_BATCH_SCHEMA}, stay bigint, frame_id bigint, track_pos int, received timestamp, emp int, age int, gender string"
_VOTE_SUMMARY_SCHEMA = f"{_TRACK_BATCH_SCHEMA}, paused boolean, votes bigint, first_us bigint, last_us bigint, passed_us bigint, {_RECENT_VOTES_SCHEMA}"
# Use flat arrays to avoid building a Row per track when the state is passed to Python.
_TRACK_STATE_FIELDS = ("track_id", "batch", "last_us", "expiry_ms", "open")
_STATE_SCHEMA = ", ".join(
    [*(f"{name} array<bigint>" for name in _TRACK_STATE_FIELDS), _RECENT_VOTES_SCHEMA]
)
_RESUMED_SCHEMA = f"{_TRACK_BATCH_SCHEMA}, {_RECENT_VOTES_SCHEMA}"
_RESUMED_COLUMNS = [field.split()[0] for field in _RESUMED_SCHEMA.split(",")]
_NO_BATCH = -1

_EVENT_TIME_STATE = BatchState("clock", "passed_us bigint")
# Spark's watermark starts at the epoch, so a summary at or before the epoch would be dropped as late.
_INITIAL_EVENT_TIME_US = 1_000_000


def _summarize_votes(votes: DataFrame) -> DataFrame:
    """Return one row per track: a session gap flag (``paused``), the last session's vote count and the latest votes."""
    latest_first = [desc(name) for name in ("received", "frame_id", "track_pos")]
    recent_votes = (
        top_per_group(votes, TRACK_KEY, latest_first, VOTES_PER_CYCLE - 1)
        .groupBy(*TRACK_KEY)
        .agg(
            expr("sort_array(collect_list(struct(rank, age, gender)), false) AS recent")
        )
        .selectExpr(*TRACK_KEY, "recent.age AS ages", "recent.gender AS genders")
    )
    return (
        votes.groupBy(*TRACK_KEY, "batch", "stay")
        .agg(
            count("*").alias("votes"),
            F.min("received").alias("came"),
            F.max("received").alias("went"),
        )
        .groupBy(*TRACK_KEY, "batch")
        .agg(
            expr("max(stay) > 0 AS paused"),
            expr("max_by(votes, stay) AS votes"),
            expr("unix_micros(min(came)) AS first_us"),
            expr("unix_micros(max(went)) AS last_us"),
        )
        .join(recent_votes, list(TRACK_KEY))
    )


def _advance_event_time(votes: DataFrame, folder: str, batch_id: int) -> int:
    """Update the maximum event time and return its value before this batch, in microseconds.

    The value never decreases, so a watermark based on it never drops a summary as late.
    """
    previous_state = _EVENT_TIME_STATE.take_over(
        votes.sparkSession, folder, batch_id
    ).first()
    event_time_us = (
        previous_state.passed_us if previous_state else _INITIAL_EVENT_TIME_US
    )
    updated_state = votes.selectExpr(
        f"greatest(unix_micros(max(received)), {event_time_us}) AS passed_us"
    )
    _EVENT_TIME_STATE.hand_over(updated_state, folder, batch_id)
    return event_time_us


def stage_votes(
    votes: DataFrame, folder: str, batch_id: int, pause: timedelta | None = None
) -> None:
    """Write a batch's votes, then their summaries. A replayed batch never overwrites files that may be in use."""
    path = f"{folder}/votes/{batch_id}"
    votes = (
        sessionize_votes(materialize(votes), pause, "received")
        if pause
        else votes.withColumn("stay", lit(0))
    )
    PARQUET.write_if_absent(
        conform_schema(votes.withColumn("batch", lit(batch_id)), _VOTE_SCHEMA), path
    )
    staged_votes = PARQUET.read(votes.sparkSession, path, _VOTE_SCHEMA)
    event_time_us = (
        _advance_event_time(staged_votes, folder, batch_id)
        if pause
        else _INITIAL_EVENT_TIME_US
    )
    summaries = conform_schema(
        _summarize_votes(staged_votes).withColumn("passed_us", lit(event_time_us)),
        _VOTE_SUMMARY_SCHEMA,
    )
    PARQUET.write(summaries, f"{folder}/turnouts/new", mode="append")


class _CycleState(NamedTuple):
    """A track's pending votes after its latest ``batch``, and the watermark after which its state can be evicted."""

    batch: int
    last_us: int
    expiry_ms: int
    ages: list[int]
    genders: list[str]


def _deserialize_cycles(serialized: tuple[list[Any], ...]) -> dict[int, _CycleState]:
    """Return a bucket's cycles keyed by track id. Pending votes are stored concatenated in track order."""
    *track_arrays, pending_counts, ages, genders = serialized
    offset_ranges = pairwise(accumulate(pending_counts, initial=0))
    return {
        track_id: _CycleState(*metadata, ages[start:end], genders[start:end])
        for track_id, *metadata, (start, end) in zip(
            *track_arrays, offset_ranges, strict=True
        )
    }


def _serialize_cycles(cycles: dict[int, _CycleState]) -> tuple[list[Any], ...]:
    track_rows = (
        (track_id, cycle.batch, cycle.last_us, cycle.expiry_ms, len(cycle.ages))
        for track_id, cycle in cycles.items()
    )
    return (
        *map(list, zip(*track_rows, strict=True)),
        [age for cycle in cycles.values() for age in cycle.ages],
        [gender for cycle in cycles.values() for gender in cycle.genders],
    )


def _update_cycle(
    cycle: _CycleState, summary: dict[str, Any], session_gap_us: int | None
) -> _CycleState:
    """Apply a vote summary to ``cycle`` and return the new state, keeping only the votes that are still pending."""
    ages = [*cycle.ages, *map(int, summary["ages"])]
    genders = [*cycle.genders, *summary["genders"]]
    pending_start = (
        len(ages)
        - (summary["votes"] + (0 if summary["paused"] else len(cycle.ages)))
        % VOTES_PER_CYCLE
    )
    expiry_ms = (
        max(summary["last_us"] + session_gap_us, summary["passed_us"]) // 1000 + 1
        if session_gap_us
        else 0
    )
    return _CycleState(
        summary["batch"],
        summary["last_us"],
        expiry_ms,
        ages[pending_start:],
        genders[pending_start:],
    )


def resume_cycles(
    bucket_key: tuple[int, int],
    summary_pdfs: Iterable[pd.DataFrame],
    state: GroupState,
    session_gap_us: int | None = None,
) -> Iterator[pd.DataFrame]:
    """Emit the votes pending before each new summary of a track, and store those still pending after the last one."""
    cycles, resumed_rows = _deserialize_cycles(state.get) if state.exists else {}, []
    summaries = (
        []
        if state.hasTimedOut
        else [summary for pdf in summary_pdfs for summary in pdf.to_dict("records")]
    )
    for summary in sorted(summaries, key=lambda summary: summary["batch"]):
        track_id, batch_id = summary["track_id"], summary["batch"]
        cycle = cycles.get(track_id, _CycleState(_NO_BATCH, 0, 0, [], []))
        if batch_id < cycle.batch:
            raise ValueError(
                f"the votes of batch {batch_id} came after those of batch {cycle.batch}"
            )
        # Skip duplicate summaries. Only the latest batch can be replayed.
        if batch_id == cycle.batch:
            continue
        if session_gap_us and summary["first_us"] - cycle.last_us > session_gap_us:
            cycle = cycle._replace(ages=[], genders=[])
        resumed_rows.append(
            (bucket_key[0], track_id, batch_id, cycle.ages, cycle.genders)
        )
        cycles[track_id] = _update_cycle(cycle, summary, session_gap_us)
    if session_gap_us:
        cycles = {
            track_id: entry
            for track_id, entry in cycles.items()
            if entry.expiry_ms >= state.getCurrentWatermarkMs()
        }
    if cycles:
        state.update(_serialize_cycles(cycles))
        if session_gap_us:
            state.setTimeoutTimestamp(min(entry.expiry_ms for entry in cycles.values()))
    else:
        state.remove()
    # Spark flushes state updates only with output rows. Emit a placeholder so they don't accumulate in the worker.
    yield pd.DataFrame(
        resumed_rows or [(bucket_key[0], 0, _NO_BATCH, [], [])],
        columns=_RESUMED_COLUMNS,
    )


def _compute_estimates(resumed_cycles: DataFrame, votes: DataFrame) -> DataFrame:
    """Compute an estimate for each new vote.

    Pending votes are prepended with a null ``frame_id`` so that row numbering continues the incomplete cycle.
    """
    join_keys = [*TRACK_KEY, "batch"]
    new_votes = votes.join(prepare_lookup(resumed_cycles.select(*join_keys)), join_keys)
    pending_votes = resumed_cycles.selectExpr(
        *join_keys, "genders", "posexplode(ages) AS (track_pos, age)"
    ).selectExpr(
        *join_keys, "0L AS stay", "track_pos", "age", "genders[track_pos] AS gender"
    )
    estimates = estimate_in_cycles(
        new_votes.unionByName(pending_votes, allowMissingColumns=True),
        "received",
        [*join_keys, "stay"],
    )
    return format_estimates(estimates.where("frame_id IS NOT NULL"))


def build_cycle_writer(
    spark: SparkSession,
    folder: str,
    publish: Callable[[DataFrame, int], None],
    pause: timedelta | None = None,
) -> DataStreamWriter:
    """Build a stream writer that passes an estimate for each vote staged in ``folder`` to ``publish``."""
    if pause is not None and pause <= timedelta(0):
        raise ValueError("the pause must be positive")
    session_gap_us = pause // timedelta(microseconds=1) if pause else None

    def update_state(
        bucket_key: tuple[int, int],
        summary_pdfs: Iterable[pd.DataFrame],
        state: GroupState,
    ) -> Iterator[pd.DataFrame]:
        return resume_cycles(bucket_key, summary_pdfs, state, session_gap_us)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        resumed_cycles, batch_range = materialize_with_metrics(
            batch_df, first=F.min("batch"), last=F.max("batch")
        )
        if batch_range["first"] is not None:
            paths = [
                f"{folder}/votes/{vote_batch_id}"
                for vote_batch_id in range(
                    batch_range["first"], batch_range["last"] + 1
                )
            ]
            publish(
                _compute_estimates(
                    resumed_cycles,
                    PARQUET.read(batch_df.sparkSession, paths, _VOTE_SCHEMA),
                ),
                batch_id,
            )

    make_folder(spark, f"{folder}/turnouts/new")
    reader = spark.readStream.options(
        cleanSource="archive", sourceArchiveDir=f"{folder}/turnouts/read"
    )
    summaries = reader.schema(_VOTE_SUMMARY_SCHEMA).parquet(f"{folder}/turnouts/new")
    timeout = GroupStateTimeout.NoTimeout
    if pause:
        summaries = summaries.withColumn(
            "passed", timestamp_micros("passed_us")
        ).withWatermark("passed", "1 second")
        timeout = GroupStateTimeout.EventTimeTimeout
    buckets = summaries.withColumn(
        "band", expr(f"track_id DIV {TRACKS_PER_BUCKET}")
    ).groupBy("camera_id", "band")
    cycles = buckets.applyInPandasWithState(
        update_state, _RESUMED_SCHEMA, _STATE_SCHEMA, "append", timeout
    )
    return for_each_batch(
        cycles.where(col("batch") != _NO_BATCH), f"{folder}/cycles", process_batch
    )


def read_track_state(spark: SparkSession, folder: str) -> DataFrame:
    """Read each track's ``last_vote`` and pending ``ages`` and ``genders`` from the state store under ``folder``."""
    state_df = (
        spark.read.format("statestore")
        .load(f"{folder}/cycles/checkpoint")
        .select("key.*", "value.groupState.*")
    )
    start_expr = (
        "aggregate(slice(open, 1, place), 1, (at, earlier) -> at + int(earlier))"
    )
    return state_df.selectExpr(
        "*",
        f"posexplode(arrays_zip({', '.join(_TRACK_STATE_FIELDS)})) AS (place, track)",
    ).selectExpr(
        "camera_id",
        "track.track_id",
        "timestamp_micros(track.last_us) AS last_vote",
        *(
            f"slice({name}, {start_expr}, int(track.open)) AS {name}"
            for name in ("ages", "genders")
        ),
    )
