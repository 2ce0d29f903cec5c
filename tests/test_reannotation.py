"""Tests for mask contour tracing and for regenerating annotation files from photos."""

import json

import numpy as np
import pytest
from hypothesis import given
from hypothesis.extra.numpy import array_shapes, arrays

from tests.brute_force import annotations, pictures
from tests.support import DataSet, assert_rows, collect_rows, written_json, written_rows
from vitrine.models.scoring import Detection, as_batch_model
from vitrine.operators.outlines import trace_outline
from vitrine.plans.annotations.jobs import photo_reannotation
from vitrine.plans.photos.jobs import detector_batch_inference

EDGES = [(1, 0), (-1, 0), (0, 1), (0, -1)]
CORNERS = [(1, 1), (1, -1), (-1, 1), (-1, -1)]


@pytest.mark.parametrize(
    ("drawing", "outline"),
    [
        ("...... ..#### ..#..# ..####", [(2, 1), (2, 3), (5, 3), (5, 1)]),
        (".. .#", [(1, 1)]),
        ("###", [(0, 0), (2, 0)]),
        (".#. #.#", [(1, 0), (0, 1), (1, 0), (2, 1)]),
        ("#.. #.. ###", [(0, 0), (0, 2), (2, 2), (1, 2), (0, 1)]),
        ("##.# ##.#", [(0, 0), (0, 1), (1, 1), (1, 0)]),
        ("..", []),
    ],
)
def test_trace_outline_matches_known_outlines(drawing, outline):
    assert (
        trace_outline(np.array([list(row) for row in drawing.split()]) == "#")
        == outline
    )


def flood_fill(start, allowed, steps):
    visited, stack = set(), [start]
    while stack:
        if (pixel := stack.pop()) in allowed and pixel not in visited:
            visited.add(pixel)
            stack += [(pixel[0] + dx, pixel[1] + dy) for dx, dy in steps]
    return visited


@given(arrays(bool, array_shapes(min_dims=2, max_dims=2, max_side=7)).filter(np.any))
def test_outline_matches_outer_boundary_of_first_connected_component(mask):
    foreground = [(x, y) for y, x in np.argwhere(mask).tolist()]
    canvas = {
        (x, y)
        for x in range(-1, mask.shape[1] + 1)
        for y in range(-1, mask.shape[0] + 1)
    }
    exterior = flood_fill((-1, -1), canvas - set(foreground), EDGES)
    component = flood_fill(foreground[0], set(foreground), EDGES + CORNERS)
    vertices = np.array(trace_outline(mask))
    segments = zip(vertices, np.roll(vertices, -1, axis=0) - vertices)
    traced = {
        tuple(vertex + step * np.sign(delta))
        for vertex, delta in segments
        for step in range(abs(delta).max() + 1)
    }
    assert traced == {
        (x, y)
        for x, y in component
        if any((x + dx, y + dy) in exterior for dx, dy in EDGES)
    }


def test_reannotation_matches_merged_detections_and_is_idempotent(
    spark, data, tmp_path, out
):
    def fake_detector(image):
        box = (1.5, 0, image.shape[1], image.shape[0])
        levels = image[0, 0, : image.size % 7].tolist()
        return [
            Detection(level % 14, 0.99 - 0.05 * n, box, image[:, :, n] > 60)
            for n, level in enumerate(levels)
        ]

    detector = as_batch_model(fake_detector)
    garment_ids = {
        row["image_id"] for row in data.rows("photos") if row["collection"] == "garment"
    }
    valid_ids = garment_ids & set(pictures.valid_photos(data))
    files = [
        row for row in data.rows("garment_annotations") if row["file_id"] in valid_ids
    ]
    # A zero-score placeholder detection marks a file as processed so that its old polygons are removed.
    placeholders = [
        {"image_id": row["file_id"], "det_idx": -1, "score": 0.0} for row in files
    ]
    detections = collect_rows(
        detector_batch_inference(spark, data.dir, detector=detector)
    )
    merged = DataSet.create(
        tmp_path / "merged",
        {"garment_annotations": files, "detections": detections + placeholders},
    )
    result = collect_rows(photo_reannotation(spark, data.dir, out, detector))
    assert_rows(result, annotations.merged_slots(merged), ignore=["verdict"])
    assert {
        row["image_id"] for row in written_rows(f"{out}/damaged_photos")
    } == garment_ids - valid_ids

    accepted = written_json(f"{out}/documents/outcome=accepted")
    rewritten = [dict(row, doc=json.dumps(row["document"])) for row in accepted]
    assert len(rewritten) + len(
        written_json(f"{out}/documents/outcome=quarantined")
    ) == len(files)
    rerun_data = DataSet.create(
        tmp_path / "again",
        {"garment_annotations": rewritten, "photos": data.stored("photos")},
    )
    verdicts = {
        (row["file_id"], row["slot"]): row["verdict"]
        for row in result
        if row["verdict"]
    }
    assert verdicts == {
        (row["file_id"], row["slot"]): row["verdict"]
        for row in annotations.regions(rerun_data)
    }
    assert_rows(photo_reannotation(spark, rerun_data.dir, detector=detector), result)


def test_removes_old_polygons_even_without_detections(spark, handmade):
    result = collect_rows(
        photo_reannotation(
            spark, handmade.dir, detector=as_batch_model(lambda image: [])
        )
    )
    assert result and {
        (row["points"], row["applied"], row["verdict"]) for row in result
    } == {(None, 0, None)}
