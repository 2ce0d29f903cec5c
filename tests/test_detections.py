"""Test non-maximum suppression against a greedy reference implementation."""

import random
from collections import defaultdict

import pytest

from tests.support import DataSet, assert_rows
from vitrine.operators import detections
from vitrine.operators.detections import suppress_overlaps
from vitrine.plans.kiosk import jobs
from vitrine.sources.tables import read_table


def overlap(box_a, box_b):
    def intersection_area(*boxes):
        width = min(box["x2"] for box in boxes) - max(box["x1"] for box in boxes)
        return max(width, 0) * max(
            min(box["y2"] for box in boxes) - max(box["y1"] for box in boxes), 0
        )

    union_area = (
        intersection_area(box_a)
        + intersection_area(box_b)
        - intersection_area(box_a, box_b)
    )
    return round(intersection_area(box_a, box_b) / union_area, 9) if union_area else 0


def greedy_nms(data):
    selected_by_group = defaultdict(list)
    for box in sorted(
        (row for row in data.rows("detections") if row["score"] > 0.7),
        key=lambda row: -row["score"],
    ):
        selected_boxes = selected_by_group[box["image_id"], box["class_id"]]
        if suppressor := next(
            (selected for selected in selected_boxes if overlap(selected, box) > 0.3),
            None,
        ):
            suppressor["suppressed"] += 1
        else:
            selected_boxes.append({**box, "suppressed": 0})
    return [
        {
            name: box[name]
            for name in ("image_id", "det_idx", "class_id", "score", "suppressed")
        }
        for boxes in selected_by_group.values()
        for box in boxes
    ]


def test_detection_overlap_suppression(spark, data):
    assert_rows(jobs.detection_overlap_suppression(spark, data.dir), greedy_nms(data))


@pytest.mark.parametrize("block", [20, 1000])
def test_multi_pass_nms_matches_reference_on_dense_image(spark, tmp_path, block):
    rng, rows = random.Random(5), []
    for det_idx in range(400):
        x, y = rng.uniform(0, 100), rng.uniform(0, 100)
        corners = {"x1": x, "y1": y, "x2": x + rng.uniform(30, 50), "y2": y + 40}
        rows.append(
            {
                "image_id": rng.choice([1] * 30 + [2, 3]),
                "det_idx": det_idx,
                "class_id": 0,
                "score": rng.choice([0.8, 0.9, 1.0]),
                **corners,
            }
        )
    data = DataSet.create(tmp_path, {"detections": rows})
    assert_rows(
        suppress_overlaps(read_table(spark, data.dir, "detections"), block=block),
        greedy_nms(data),
    )


def test_non_overlapping_boxes_require_one_pass(spark, monkeypatch):
    passes = []
    original_check_tails = detections._check_tails
    monkeypatch.setattr(
        detections,
        "_check_tails",
        lambda *args: passes.append(1) or original_check_tails(*args),
    )
    boxes_df = spark.range(20_000).selectExpr(
        "int(id) AS det_idx", "id % 200 * 10D AS x1", "id DIV 200 * 10D AS y1"
    )
    detections_df = boxes_df.selectExpr(
        "*",
        "x1 + 9 AS x2",
        "y1 + 9 AS y2",
        "1L AS image_id",
        "0 AS class_id",
        "0.9D AS score",
    )
    assert (
        suppress_overlaps(detections_df, block=100).filter("suppressed = 0").count()
        == 20_000
    )
    assert len(passes) == 1
