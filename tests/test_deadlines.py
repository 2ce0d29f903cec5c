"""Test request deadlines and late replies with hand-computed cases. All rows are synthetic."""

from datetime import timedelta

import pytest

from tests.odd_tables import timestamp_at
from tests.support import DataSet, assert_rows, run_in_batches
from vitrine.plans import get_check_queries
from vitrine.plans.streams.jobs import attribute_deadline_stream
from vitrine.session import temporary_settings
from vitrine.sources.tables import rows_to_dataframe
from vitrine.streaming import replay
from vitrine.streaming.deadlines import (
    LATE_REPLIES,
    STATUSES,
    count_late_replies,
    deadline_writer,
)

TOPICS = ("style", "texture", "detail")
YEAR = 365 * 86_400


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def make_post(post_id, seconds, image_id, route="photo"):
    return {
        "post_id": post_id,
        "ts": timestamp_at(seconds),
        "route": route,
        "image_id": image_id,
    }


def reply(msg_id, seconds, image_id, topic):
    metadata = {
        "msg_id": msg_id,
        "camera_id": 1,
        "ts": timestamp_at(seconds),
        "received": timestamp_at(seconds),
        "topic": topic,
    }
    return metadata | {
        "image_id": image_id,
        "slot": image_id and "top",
        "payload": f"answer {msg_id}",
    }


def test_emits_requests_and_evicts_state_after_both_watermarks_pass(
    spark, tmp_path, monkeypatch
):
    first_post = make_post(1, 0, 7)
    style_reply = reply(1, 0, 7, "style")
    late_reply = reply(4, 2.000001, 7, "detail")
    batches = [
        ([first_post], [reply(0, -1, 7, "detail"), style_reply]),
        (
            [first_post],
            [
                style_reply,
                reply(2, 1, 7, "style"),
                reply(3, 2, 7, "texture"),
                late_reply,
            ],
        ),
        (
            [make_post(2, 1, 7), make_post(3, 1, 8)],
            [late_reply, reply(5, 60, None, "heartbeat")],
        ),
        ([make_post(4, 60, None, "share")], [reply(6, YEAR, 7, "style")]),
        (
            [make_post(5, 2 * YEAR, None, "share")],
            [reply(7, 2 * YEAR, None, "heartbeat")],
        ),
    ]
    selected_garments_df = rows_to_dataframe(
        spark, [(7, "top"), (8, "top")], "image_id bigint, slot string"
    )
    out = f"{tmp_path}/out"
    original_drain = replay.drain
    output_counts = []

    def drain_and_count(session, writer):
        original_drain(session, writer)
        output_counts.append(
            (STATUSES.read(spark, out).count(), LATE_REPLIES.read(spark, out).count())
        )

    monkeypatch.setattr(replay, "drain", drain_and_count)
    run_in_batches(
        spark,
        DataSet.create(tmp_path / "schemas", {}),
        tmp_path,
        lambda posts_df, messages_df, output_dir: deadline_writer(
            posts_df, messages_df, selected_garments_df, output_dir
        ),
        [
            {"form_posts": posts, "broker_messages": messages}
            for posts, messages in batches
        ],
    )
    assert output_counts == [(0, 0), (0, 0), (0, 0), (3, 1), (3, 2)]
    result_df = count_late_replies(
        STATUSES.read(spark, out), LATE_REPLIES.read(spark, out)
    )
    assert sorted(
        result_df.select(
            "post_id", "status", *TOPICS, "wait_us", "late_replies"
        ).collect()
    ) == [
        (1, "partial", "answer 1", "answer 3", None, None, 2),
        (2, "complete", "answer 2", "answer 3", "answer 4", 1_000_001, 1),
        (3, "unanswered", None, None, None, None, 0),
    ]
    operators_df = (
        spark.read.format("state-metadata")
        .load(f"{out}/checkpoint")
        .select("operatorId", "operatorName")
    )
    for operator_id, operator_name in operators_df.distinct().collect():
        for side in (
            ("left", "right") if operator_name == "symmetricHashJoin" else ("none",)
        ):
            assert (
                spark.read.format("statestore")
                .load(f"{out}/checkpoint", operatorId=operator_id, joinSide=side)
                .isEmpty()
            )


def test_custom_wait_with_hot_image_key_and_pre_epoch_timestamps(spark, tmp_path, out):
    time_offsets = [-60 * YEAR, *(index / 7 for index in range(200))]
    box = {
        "det_idx": 0,
        "class_id": 0,
        "score": 1.0,
        "x1": 0.0,
        "y1": 0.0,
        "x2": 9.0,
        "y2": 9.0,
    }
    tables = {
        "form_posts": [
            make_post(post_id, seconds, -70_000)
            for post_id, seconds in enumerate(time_offsets)
        ],
        "broker_messages": [
            reply(n, seconds + n % 4 / 9, -70_000, TOPICS[n % 3])
            for n, seconds in enumerate(time_offsets)
        ],
        "detections": [{"image_id": -70_000, **box}],
    }
    data = DataSet.create(tmp_path / "data", tables)
    expected = data.sql(
        get_check_queries()["attribute_deadline_stream"].replace(
            "2 SECOND", "500500 MICROSECOND"
        )
    )
    for _ in range(2):
        assert_rows(
            attribute_deadline_stream(
                spark, data.dir, out, timedelta(microseconds=500_500)
            ),
            expected,
        )
    assert {row["status"] for row in expected} >= {"complete", "partial"}


def test_rejects_negative_wait():
    with pytest.raises(ValueError, match="negative"):
        deadline_writer(None, None, None, "", wait=timedelta(seconds=-1))
