"""Test that inactive tracks restart their vote cycle and are evicted from the state store. All frames are synthetic."""

from datetime import timedelta
from functools import partial

import pytest

from tests.brute_force import cameras
from tests.odd_tables import timestamp_at
from tests.support import assert_rows, run_in_batches
from vitrine.plans.streams.jobs import stay_estimates_stream
from vitrine.streaming import tracks
from vitrine.streaming.vote_cycles import build_cycle_writer, read_track_state

FACE = {
    "x1": 0,
    "y1": 0,
    "x2": 9,
    "y2": 9,
    "logits": [0.0] * 14,
    "staff_logits": [0.0, 0.0],
}
ONE_TRACK = {"topic": "face_inquiry", "payload": '[{"id": 7, "bndbox": [0, 0, 9, 9]}]'}


def make_sightings_batch(*sightings):
    """Build a batch with a frame and a single-track message per (camera_id, second), using the second as their ID."""
    events = [
        (
            {
                "camera_id": camera_id,
                "ts": timestamp_at(second),
                "received": timestamp_at(second),
            },
            second,
        )
        for camera_id, second in sightings
    ]
    return {
        "camera_frames": [
            {"frame_id": second, "faces": [FACE], **row} for row, second in events
        ],
        "broker_messages": [
            {"msg_id": second, **ONE_TRACK, **row} for row, second in events
        ],
    }


def test_stay_estimates_match_reference(spark, data):
    session_gap = timedelta(milliseconds=45)
    assert_rows(
        stay_estimates_stream(spark, data.dir, pause=session_gap),
        cameras.estimates(data, "received", session_gap),
    )


def test_session_gap_applies_within_and_across_batches_and_evicts_state(
    spark, handmade, tmp_path
):
    batches = [
        make_sightings_batch((2, 1), (3, 2), (1, 3), (1, 13), (1, 24), (1, 25)),
        make_sightings_batch((1, 35), (1, 36)),
        make_sightings_batch((1, 47), (3, 48), (1, 49)),
    ]
    build_writers = partial(
        tracks.track_estimates_writers, in_step=True, pause=timedelta(seconds=10)
    )
    run_in_batches(spark, handmade, tmp_path, build_writers, batches)
    vote_numbers = sorted(
        tracks.ESTIMATES.read(spark, f"{tmp_path}/out")
        .select("frame_id", "vote_no")
        .collect()
    )
    assert vote_numbers == [
        (1, 1),
        (2, 1),
        (3, 1),
        (13, 2),
        (24, 1),
        (25, 2),
        (35, 3),
        (36, 4),
        (47, 1),
        (48, 1),
        (49, 2),
    ]
    state_df = read_track_state(spark, f"{tmp_path}/out").selectExpr(
        "camera_id", "size(ages)"
    )
    assert dict(state_df.collect()) == {1: 2, 3: 1}


def test_tracks_sharing_state_entries_resume_and_expire_independently(
    spark, handmade, tmp_path
):
    def make_batch(second, track_ids):
        """Build a batch with ``track_id % 4 + 1`` votes per track, all within the given second."""
        frames, messages = [], []
        for offset_ms, track_id in enumerate(track_ids, 1000 * second):
            row = {
                "camera_id": 1,
                "ts": timestamp_at(offset_ms / 1000),
                "received": timestamp_at(offset_ms / 1000),
            }
            payload = f'[{{"id": {track_id}, "bndbox": [0, 0, 9, 9]}}]'
            messages.append(
                {"msg_id": offset_ms, **ONE_TRACK, "payload": payload, **row}
            )
            frames += [
                {"frame_id": 4 * offset_ms + vote, "faces": [FACE], **row}
                for vote in range(track_id % 4 + 1)
            ]
        return {"camera_frames": frames, "broker_messages": messages}

    active_ids = [*range(0, 300, 3), 2**62 + 1]
    batches = [
        make_batch(1, [*range(300), 2**62 + 1]),
        make_batch(9, active_ids),
        make_batch(17, active_ids),
    ]
    build_writers = partial(
        tracks.track_estimates_writers, in_step=True, pause=timedelta(seconds=10)
    )
    run_in_batches(
        spark, handmade, tmp_path, build_writers, [*batches, make_batch(18, [0])]
    )
    estimates = (
        tracks.ESTIMATES.read(spark, f"{tmp_path}/out")
        .filter("id = 6")
        .orderBy("frame_id")
        .collect()
    )
    assert [row.vote_no for row in estimates] == [1, 2, 3, 4, 5, 1, 2, 3, 4]
    state_df = read_track_state(spark, f"{tmp_path}/out").selectExpr(
        "track_id", "size(ages)"
    )
    assert dict(state_df.collect()) == {
        track_id: 3 * (track_id % 4 + 1) % 5 for track_id in active_ids
    } | {0: 4}
    assert (
        spark.read.format("statestore")
        .load(f"{tmp_path}/out/cycles/checkpoint")
        .count()
        == 3
    )


def test_tracks_share_one_state_entry_of_flat_arrays_without_session_gap(
    spark, handmade, tmp_path
):
    batch = make_sightings_batch(*((1, second) for second in range(40)))
    for message in batch["broker_messages"]:
        message["payload"] = (
            f'[{{"id": {message["msg_id"] % 30}, "bndbox": [0, 0, 9, 9]}}]'
        )
    run_in_batches(
        spark,
        handmade,
        tmp_path,
        partial(tracks.track_estimates_writers, in_step=True),
        [batch],
    )
    state_df = read_track_state(spark, f"{tmp_path}/out").selectExpr(
        "track_id", "size(ages)"
    )
    assert dict(state_df.collect()) == {
        track_id: 1 + (track_id < 10) for track_id in range(30)
    }
    entries_df = (
        spark.read.format("statestore")
        .load(f"{tmp_path}/out/cycles/checkpoint")
        .select("value.groupState.*")
    )
    assert entries_df.count() == 1 and not any(
        "struct" in dtype for _, dtype in entries_df.dtypes
    )


def test_session_gap_must_be_positive(spark, out):
    with pytest.raises(ValueError, match="must be positive"):
        build_cycle_writer(spark, out, print, timedelta(0))
