"""Test that streaming results are unaffected by micro-batch boundaries, restarts and batch retries."""

from functools import partial
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force import cameras, recommender
from tests.odd_tables import timestamp_at
from tests.support import DataSet, assert_rows, run_in_batches, written_rows
from vitrine.plans.inputs import load_recommender
from vitrine.plans.streams import jobs
from vitrine.streaming import kiosk, replay, tracks, video
from vitrine.streaming.sinks import BatchSink
from vitrine.workspace import date_in_order


def arrival_order(row):
    return row.get("received") or row["ts"], "frame_id" in row, next(iter(row.values()))


def run_with_cross_batch_duplicates(
    spark, data, folder, tables, build_writer, predicate=lambda row: True
):
    """Replay the tables in arrival order as three batches, split between duplicate rows that match ``predicate``."""
    events = [(name, row) for name in tables for row in data.stored(name)]
    events.sort(key=lambda event: arrival_order(event[1]))
    duplicate_indices = [
        index
        for index in range(1, len(events))
        if events[index] == events[index - 1] and predicate(events[index][1])
    ]
    boundaries = [
        0,
        duplicate_indices[len(duplicate_indices) // 3],
        duplicate_indices[2 * len(duplicate_indices) // 3],
        len(events),
    ]
    batches = [
        {
            name: [row for source, row in events[start:end] if source == name]
            for name in tables
        }
        for start, end in pairwise(boundaries)
    ]
    run_in_batches(spark, data, folder, build_writer, batches)


def read_published_estimates(spark, folder):
    return tracks.ESTIMATES.read(spark, f"{folder}/out").withColumnRenamed(
        "id", "track_id"
    )


def test_estimates_deduplicate_across_batches(spark, handmade, tmp_path):
    def has_votes(row):
        return row.get("faces") and row["camera_id"] == 1

    build_writers = partial(tracks.track_estimates_writers, in_step=True)
    run_with_cross_batch_duplicates(
        spark,
        handmade,
        tmp_path,
        ["camera_frames", "broker_messages"],
        build_writers,
        has_votes,
    )
    assert_rows(
        read_published_estimates(spark, tmp_path),
        cameras.estimates(handmade, "received"),
    )


def test_estimates_are_unaffected_by_lag_in_either_stream(spark, handmade, tmp_path):
    frames, messages = (
        sorted(handmade.stored(name), key=arrival_order)
        for name in ("camera_frames", "broker_messages")
    )
    sentinel = {
        "frame_id": -1,
        "msg_id": -1,
        "camera_id": 9,
        "topic": "face_inquiry",
        "ts": timestamp_at(10**6),
        "received": timestamp_at(10**6),
    }
    chunks = [
        (frames[:150], []),
        ([], messages[:60]),
        ([], [*messages[60:], sentinel]),
        ([*frames[150:], sentinel], []),
    ]
    batches = [
        {"camera_frames": new_frames, "broker_messages": new_messages}
        for new_frames, new_messages in chunks
    ]
    run_in_batches(spark, handmade, tmp_path, tracks.track_estimates_writers, batches)
    assert_rows(
        read_published_estimates(spark, tmp_path),
        cameras.estimates(handmade, "received"),
    )


def test_track_lists_deduplicate_across_batches(spark, handmade, tmp_path):
    track_lists = {
        message["msg_id"]: message["tracks"]
        for message in cameras.track_lists(handmade)
    }
    run_with_cross_batch_duplicates(
        spark,
        handmade,
        tmp_path,
        ["broker_messages"],
        tracks.track_list_writer,
        lambda row: track_lists.get(row["msg_id"]),
    )
    assert tracks.TRACKS.read(spark, f"{tmp_path}/out").count() == sum(
        map(len, track_lists.values())
    )


def test_relay_deduplicates_across_batches(spark, handmade, tmp_path):
    run_with_cross_batch_duplicates(
        spark, handmade, tmp_path, ["camera_frames"], video.relay_writer
    )
    expected = [
        {"frame_id": frame["frame_id"], "gap_us": frame["gap_us"]}
        for frame in cameras.throttled_frames(handmade)
    ]
    assert_rows(
        video.RELAYED_FRAMES.read(spark, f"{tmp_path}/out").select(
            "frame_id", "gap_us"
        ),
        expected,
    )


def test_request_duplicated_across_batches_is_answered_once(spark, handmade, tmp_path):
    def build_writer(posts_df, folder):
        return kiosk.recommendation_writer(
            posts_df, load_recommender(spark, handmade.dir), folder
        )

    run_with_cross_batch_duplicates(
        spark,
        handmade,
        tmp_path,
        ["form_posts"],
        build_writer,
        lambda row: row["route"] == "outfit",
    )
    answered_ids = sorted(
        row.post_id for row in kiosk.ANSWERS.read(spark, f"{tmp_path}/out").collect()
    )
    assert answered_ids == [
        post_id for post_id, _ in recommender.outfit_posts(handmade)
    ]


@pytest.mark.parametrize(
    "failing", [tracks.ESTIMATES, tracks.UNREADABLE_LISTS], ids=["estimating", "voting"]
)
def test_batch_retry_after_publish_is_idempotent(
    spark, handmade, out, monkeypatch, failing
):
    original_publish = BatchSink.publish

    def publish_and_fail(sink, df, folder, batch_id):
        original_publish(sink, df, folder, batch_id)
        if sink is failing and batch_id == 1:
            raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(BatchSink, "publish", publish_and_fail)
        jobs.track_estimates_stream(spark, handmade.dir, out)
    assert_rows(
        jobs.track_estimates_stream(spark, handmade.dir, out),
        cameras.estimates(handmade, "received"),
    )
    assert_rows(
        jobs.track_estimates_stream(spark, handmade.dir, out),
        cameras.estimates(handmade, "received"),
    )


def assert_tracked_frames(spark, data, out, batches):
    expected = [
        {"frame_id": frame["frame_id"], "msg_id": frame["msg_id"]}
        for frame in cameras.tracked_frames(data, "received")
    ]
    assert_rows(
        jobs.frame_tracks_stream(spark, data.dir, out).select("frame_id", "msg_id"),
        expected,
    )
    assert len(list(Path(out).glob("frames/batch=*"))) == batches


def test_replay_completes_interrupted_file_ordering_on_restart(
    spark, handmade, out, monkeypatch
):
    def reverse_some_mtimes_and_interrupt(session, files):
        date_in_order(session, files[:3:-1])
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(replay, "date_in_order", reverse_some_mtimes_and_interrupt)
        jobs.frame_tracks_stream(spark, handmade.dir, out)
    assert_tracked_frames(spark, handmade, out, batches=replay.MIN_BATCHES)


def test_replay_falls_back_to_single_batch_when_mtimes_cannot_be_set(
    spark, handmade, out, monkeypatch
):
    monkeypatch.setattr(replay, "date_in_order", lambda session, files: False)
    assert_tracked_frames(spark, handmade, out, batches=1)


def make_stream_row(row_id, hour, **values):
    """Build a synthetic row usable as either a broker message or a camera frame."""
    timestamp = timestamp_at(3600 * hour)
    return {
        "msg_id": row_id,
        "frame_id": row_id,
        "camera_id": 1,
        "ts": timestamp,
        "received": timestamp,
        **values,
    }


ONE_TRACK = {"topic": "face_inquiry", "payload": '[{"id": 7, "bndbox": [0, 0, 9, 9]}]'}


@pytest.mark.parametrize(
    ("table", "writer_for", "feed"),
    [
        ("broker_messages", tracks.track_list_writer, tracks.TRACKS),
        (
            "camera_frames",
            partial(video.frame_edit_writer, steps=[]),
            video.EDITED_FRAMES,
        ),
    ],
)
def test_late_arriving_row_is_published_once(
    spark, handmade, tmp_path, table, writer_for, feed
):
    rows = [
        make_stream_row(n, hour, **ONE_TRACK, height=1, width=1, pixels=b"abc")
        for n, hour in enumerate([10, 14, 8])
    ]
    run_in_batches(
        spark,
        handmade,
        tmp_path,
        writer_for,
        [{table: rows[:1]}, {table: rows[1:2]}, {table: rows}],
    )
    assert sorted(row[0] for row in feed.read(spark, f"{tmp_path}/out").collect()) == [
        0,
        1,
        2,
    ]


def test_out_of_order_reply_does_not_republish_attributes(spark, handmade, tmp_path):
    def make_reply_batch(*replies):
        garment = {"image_id": 1, "slot": "top", "payload": "x"}
        return {
            "broker_messages": [
                make_stream_row(msg_id, hour, topic=topic, **garment)
                for msg_id, hour, topic in replies
            ]
        }

    batches = [
        make_reply_batch((1, 10, "style"), (2, 11, "texture")),
        make_reply_batch((3, 9, "detail")),
        make_reply_batch((4, 8, "style")),
    ]
    run_in_batches(spark, handmade, tmp_path, kiosk.attribute_writer, batches)
    assert [
        row.batch
        for row in kiosk.ATTRIBUTES.before(spark, f"{tmp_path}/out", 3).collect()
    ] == [1]
    assert list((tmp_path / "out/checkpoint/state").rglob("*.changelog"))


def test_replay_rejects_changed_source_table(spark, tmp_path, out):
    def run_replay(row_count, **overrides):
        rows = [
            make_stream_row(i, i, **ONE_TRACK) | overrides for i in range(row_count)
        ]
        return jobs.track_list_stream(
            spark, DataSet.create(tmp_path / "data", {"broker_messages": rows}).dir, out
        )

    assert run_replay(1).count() == run_replay(1).count() == 1
    for row_count, overrides in [
        (3, {}),
        (1, {"payload": None}),
        (1, {"payload": None, "slot": ONE_TRACK["payload"]}),
    ]:
        with pytest.raises(ValueError, match="the tables have changed"):
            run_replay(row_count, **overrides)


def test_open_cycles_resume_from_state_store_without_rereading_votes(
    spark, handmade, tmp_path, monkeypatch
):
    face = {
        "x1": 0,
        "y1": 0,
        "x2": 9,
        "y2": 9,
        "logits": [0.0] * 14,
        "staff_logits": [0.0, 0.0],
    }
    batches = [
        {
            "camera_frames": [
                make_stream_row(100 * hour + n, hour, camera_id=camera_id, faces=[face])
                for n in range(vote_count)
            ],
            "broker_messages": [
                make_stream_row(hour, hour, camera_id=camera_id, **ONE_TRACK)
            ],
        }
        for hour, (camera_id, vote_count) in enumerate([(1, 48), (2, 5), (1, 3)])
    ]
    original_drain = replay.drain

    def drain_and_corrupt_vote_files(session, writers):
        original_drain(session, writers)
        for file in (tmp_path / "out/votes").rglob("part-*"):
            file.write_bytes(b"spoilt")

    monkeypatch.setattr(replay, "drain", drain_and_corrupt_vote_files)
    run_in_batches(
        spark,
        handmade,
        tmp_path,
        partial(tracks.track_estimates_writers, in_step=True),
        batches,
    )
    estimates = (
        read_published_estimates(spark, tmp_path)
        .filter("camera_id = 1")
        .orderBy("frame_id")
        .collect()
    )
    assert [row.vote_no for row in estimates] == [vote % 5 + 1 for vote in range(51)]
    assert sorted(row["batch"] for row in written_rows(tmp_path / "out/turnouts")) == [
        0,
        1,
        2,
    ]
    assert [row["batch"] for row in written_rows(tmp_path / "out/turnouts/new")] == [2]
    state_df = spark.read.format("statestore").load(f"{tmp_path}/out/cycles/checkpoint")
    assert dict(
        state_df.selectExpr("key.camera_id", "size(value.groupState.ages)").collect()
    ) == {1: 1, 2: 0}
