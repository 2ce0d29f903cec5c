"""Compare the streaming jobs with a reference implementation that replays events sequentially."""

import pytest

from tests.brute_force import cameras, pictures, recommender
from tests.support import assert_rows, collect_rows, written_json, written_rows
from vitrine.plans.inputs import load_recommender
from vitrine.plans.streams import jobs


def test_track_list_stream(spark, data, out):
    expected = [
        {
            **{name: message[name] for name in ("msg_id", "camera_id", "ts")},
            **dict(track_pos=position, track_id=track["id"]),
            **dict(zip(("x1", "y1", "x2", "y2"), track["bndbox"])),
        }
        for message in data.once(cameras.track_lists)
        for position, track in enumerate(message["tracks"])
    ]
    assert_rows(jobs.track_list_stream(spark, data.dir, out), expected)
    topic_msg_ids = {
        row["msg_id"]
        for row in data.rows("broker_messages")
        if row["topic"] == "face_inquiry"
    }
    malformed_msg_ids = topic_msg_ids - {
        message["msg_id"] for message in data.once(cameras.track_lists)
    }
    assert sorted(row["msg_id"] for row in written_rows(f"{out}/quarantine")) == sorted(
        malformed_msg_ids
    )


def test_frame_tracks_stream(spark, data):
    expected = [
        {
            **{
                name: frame[name]
                for name in ("frame_id", "camera_id", "msg_id", "lag_us")
            },
            "track_ids": [track["id"] for track in frame["tracks"]],
        }
        for frame in cameras.tracked_frames(data, "received")
    ]
    assert_rows(jobs.frame_tracks_stream(spark, data.dir), expected)


def test_track_estimates_stream(spark, data, out):
    assert_rows(
        jobs.track_estimates_stream(spark, data.dir, out),
        cameras.estimates(data, "received"),
    )
    assert all(
        {"id", "gender", "age", "emp"} <= message.keys()
        for message in written_json(f"{out}/estimates")
    )


def test_frame_resize_stream(spark, data):
    expected, expected_means = [], {}
    for frame in data.rows("camera_frames"):
        if (image := pictures.decode_image(frame)) is not None:
            size = {
                "width": max(1, round(0.6 * frame["width"])),
                "height": max(1, round(0.4 * frame["height"])),
            }
            expected.append(
                {"frame_id": frame["frame_id"], "camera_id": frame["camera_id"], **size}
            )
            expected_means[frame["frame_id"]] = pytest.approx(
                (image[:, :, 2].mean(), image[:, :, 0].mean()), abs=1
            )
    result = collect_rows(jobs.frame_resize_stream(spark, data.dir))
    assert_rows(result, expected, ignore=("mean_first", "mean_last"))
    assert {
        row["frame_id"]: (row["mean_first"], row["mean_last"]) for row in result
    } == expected_means


def test_video_relay_stream(spark, data):
    expected = [
        {
            **{name: frame[name] for name in ("frame_id", "camera_id", "gap_us")},
            **dict(
                zip(
                    ("width", "height"),
                    (
                        (None, None)
                        if pictures.decode_image(frame) is None
                        else (700, 500)
                    ),
                )
            ),
        }
        for frame in cameras.throttled_frames(data)
    ]
    assert_rows(jobs.video_relay_stream(spark, data.dir), expected)


@pytest.mark.parametrize("saved", [False, True])
def test_recommend_stream(spark, data, tmp_path, out, saved):
    index_dir = str(tmp_path / "index") if saved else None
    if saved:
        load_recommender(spark, data.dir).save(index_dir)
    expected_by_post = {
        post_id: {
            "post_id": post_id,
            "segment": recommender.segment(form),
            "tops": [],
            "bottoms": [],
        }
        for post_id, form in recommender.outfit_posts(data)
    }
    for row in data.once(recommender.recommendations):
        expected_by_post[row["post_id"]][f"{row['side']}s"].append(row["item_id"])
    assert_rows(
        jobs.recommend_stream(spark, data.dir, out, index_dir),
        expected_by_post.values(),
    )
    assert_rows(written_json(f"{out}/answers"), expected_by_post.values())
