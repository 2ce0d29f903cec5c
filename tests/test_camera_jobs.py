"""Test face-to-track matching and voting against a sequential replay of the events."""

import random
import statistics
from collections import defaultdict

import pytest

from tests.brute_force import cameras as slow
from tests.odd_tables import timestamp_at
from tests.support import DataSet, assert_rows
from vitrine.operators.throttle import throttle
from vitrine.operators.votes import estimate_in_cycles
from vitrine.plans.cameras import jobs
from vitrine.sources.tables import read_table, rows_to_dataframe


def test_frame_track_asof(spark, data):
    expected = [
        {
            **{
                name: frame[name]
                for name in ("frame_id", "camera_id", "msg_id", "lag_us")
            },
            "tracks": len(frame["tracks"]),
        }
        for frame in slow.tracked_frames(data, "ts")
    ]
    assert_rows(jobs.frame_track_asof(spark, data.dir), expected)


def test_face_track_match(spark, data):
    assert_rows(
        jobs.face_track_match(spark, data.dir),
        [{**key, "face_pos": vote["face_pos"]} for key, vote in slow.votes(data, "ts")],
    )


def test_track_estimates(spark, data):
    assert_rows(jobs.track_estimates(spark, data.dir), slow.estimates(data, "ts"))


def test_track_majority(spark, data):
    votes_by_track, expected = defaultdict(list), []
    for key, vote in slow.votes(data, "ts"):
        votes_by_track[key["camera_id"], key["track_id"]].append(vote)
    for (camera_id, track_id), votes in votes_by_track.items():
        majority = {
            name: slow.most_common(vote[name] for vote in votes)
            for name in ("gender", "age")
        }
        weighted_age = statistics.fmean(
            slow.damped_age(vote["age"], majority["age"]) for vote in votes
        )
        time_range = {"first_ts": votes[0]["ts"], "last_ts": votes[-1]["ts"]}
        expected.append(
            {
                "camera_id": camera_id,
                "track_id": track_id,
                "votes": len(votes),
                **majority,
                "weighted_age": weighted_age,
                **time_range,
            }
        )
    assert_rows(jobs.track_majority(spark, data.dir), expected)


def expected_throttled_frames(data):
    return [
        {name: frame[name] for name in ("frame_id", "camera_id", "ts", "gap_us")}
        for frame in slow.throttled_frames(data)
    ]


def test_frame_throttle(spark, data):
    assert_rows(jobs.frame_throttle(spark, data.dir), expected_throttled_frames(data))


def test_throttle_handles_burst_spanning_multiple_chunks(spark, tmp_path):
    rng, frames = random.Random(2), []
    for camera_id, fps in enumerate([91, 144, 700]):
        for index in range(6 * fps):
            delay = rng.choice([0] * 50 + [0.004, 1.5])
            frames.append(
                {
                    "frame_id": len(frames),
                    "camera_id": camera_id,
                    "ts": timestamp_at(index / fps),
                    "received": timestamp_at(index / fps + delay),
                }
            )
    data = DataSet.create(tmp_path, {"camera_frames": frames})
    assert_rows(
        throttle(read_table(spark, data.dir, "camera_frames"), chunk_rows=37),
        expected_throttled_frames(data),
    )


def test_throttle_handles_backlog_received_within_one_minute(spark):
    backlog_df = spark.range(500_000).selectExpr(
        "id AS frame_id",
        "1L AS camera_id",
        "timestamp_millis(5 * id) AS ts",
        "timestamp_micros(100 * id) AS received",
    )
    summary_df = throttle(backlog_df).selectExpr(
        "count(*)", "max(frame_id % 3)", "min(gap_us)", "max(gap_us)"
    )
    assert summary_df.first() == (166_667, 0, 15_000, 15_000)


@pytest.mark.parametrize(
    ("ages", "estimates"),
    [
        ([20, 30, 20, 30, 50, 60], [20, 20, 22.3333, 20, 29.1667, 60]),
        ([10, 30, 50, 20, 40], [10, 10, 26, 10, 26.4]),
    ],
)
def test_ages_are_smoothed_per_cycle_regardless_of_time_gaps(spark, ages, estimates):
    rows = [
        (1, 1, index, 0, timestamp_at(index**5), age, "F")
        for index, age in enumerate(ages)
    ]
    votes_df = rows_to_dataframe(
        spark,
        rows,
        "camera_id long, track_id long, frame_id long, track_pos int, ts timestamp, age int, gender string",
    )
    actual = [
        row.estimated_age
        for row in estimate_in_cycles(votes_df).orderBy("frame_id").collect()
    ]
    assert actual == pytest.approx(estimates, abs=1e-4)
