"""Tests for the jobs that edit, combine, crop and score photos."""

from collections import defaultdict

import numpy as np
import pytest

from tests.brute_force import pictures as slow
from tests.support import DataSet, assert_rows, collect_rows, written_rows
from vitrine.models.scoring import Detection, as_batch_model
from vitrine.operators import edits
from vitrine.plans.photos import jobs


def expected_edit_result(image):
    if image is None or image.shape[0] < 44 or image.shape[1] < 40:
        return {
            "error": "damaged" if image is None else "crop",
            "width": None,
            "height": None,
            "digest": None,
        }
    blue, green, red = image[4:44, 8:40].transpose(2, 0, 1)
    grey = (299 * red + 587 * green + 114 * blue + 500) // 1000
    rotated = np.array(
        [
            [grey[35 - x, y - 4] if 4 <= y < 36 else 0 for x in range(32)]
            for y in range(40)
        ]
    )
    downscaled = (rotated.reshape(20, 2, 16, 2).sum(axis=(1, 3)) + 2) // 4
    return {
        "error": None,
        "width": 16,
        "height": 20,
        "digest": slow.digest(np.dstack([downscaled] * 3)),
    }


def test_photo_edit_batch(spark, data, out):
    expected = [
        {"image_id": row["image_id"], **expected_edit_result(slow.decode_image(row))}
        for row in data.rows("photos")
    ]
    assert_rows(jobs.photo_edit_batch(spark, data.dir, out), expected)
    assert len(written_rows(f"{out}/photos/outcome=quarantined")) == sum(
        row["error"] is not None for row in expected
    )


def test_photo_edit_batch_applies_custom_steps(spark, handmade):
    result = collect_rows(
        jobs.photo_edit_batch(
            spark, handmade.dir, steps=[edits.swap_channels(), np.flipud]
        )
    )
    expected = {
        image_id: slow.digest(image[::-1, :, ::-1])
        for image_id, image in slow.valid_photos(handmade).items()
    }
    assert {
        row["image_id"]: row["digest"] for row in result if row["error"] is None
    } == expected


def test_avatar_thumbnails(spark, data, out):
    expected, mean_levels = [], {}
    for row in (row for row in data.rows("photos") if row["collection"] == "avatar"):
        image, values = slow.decode_image(row), [None] * 3
        if image is not None:
            max_side = max(128, row["width"], row["height"])
            values = [
                max_side > 128,
                *(
                    max(1, int(row[side] * 128 / max_side + 0.5))
                    for side in ("width", "height")
                ),
            ]
            mean_levels[row["image_id"]] = pytest.approx(
                image.mean(), abs=1 if max_side > 128 else 1e-9
            )
        expected.append(
            {
                "image_id": row["image_id"],
                **dict(zip(("resized", "width", "height"), values)),
            }
        )

    result = collect_rows(jobs.avatar_thumbnails(spark, data.dir, out))
    assert_rows(result, expected, ignore=["mean_level"])
    assert all(row["mean_level"] == mean_levels.get(row["image_id"]) for row in result)
    thumbnails = written_rows(f"{out}/thumbnails/outcome=accepted")
    assert len(
        {row["name"] for row in thumbnails if slow.decode_image(row) is not None}
    ) == len(mean_levels)


def test_photo_pair_combine(spark, data):
    photos = slow.valid_photos(data)
    ids_by_collection = defaultdict(list)
    for row in data.rows("photos"):
        ids_by_collection[row["collection"]] += [row["image_id"]] * (
            row["image_id"] in photos
        )
    expected, mean_levels = [], {}
    for first_id, second_id in (
        pair for ids in ids_by_collection.values() for pair in zip(ids[::2], ids[1::2])
    ):
        (h1, w1, _), (h2, w2, _) = photos[first_id].shape, photos[second_id].shape
        modes = {
            "blend": (w1, h1, (0.7, 0.3)),
            "vertical": (w1, h1 + h2, (h1, h2)),
            "horizontal": (w1 + w2, h1, (w1, w2)),
        }
        for mode, (width, height, weights) in modes.items():
            expected.append(
                {
                    "first_id": first_id,
                    "mode": mode,
                    "second_id": second_id,
                    "width": width,
                    "height": height,
                }
            )
            mean_levels[first_id, mode] = np.average(
                [photos[first_id].mean(), photos[second_id].mean()], weights=weights
            )

    result = collect_rows(jobs.photo_pair_combine(spark, data.dir))
    assert_rows(result, expected, ignore=["mean_level"])
    assert {
        (row["first_id"], row["mode"]): row["mean_level"] for row in result
    } == pytest.approx(mean_levels, abs=1)


def test_blend_weights_must_sum_to_one(spark, handmade):
    with pytest.raises(ValueError, match="sum to 1"):
        jobs.photo_pair_combine(spark, handmade.dir, weights=(0.7, 0.4))


def test_garment_cutouts(spark, data, out):
    expected = [
        {
            "file_id": region["file_id"],
            "slot": region["slot"],
            "side": "top" if region["slot"] in ("outer", "top") else "bottom",
            "width": crop.shape[1],
            "height": crop.shape[0],
            "garment_pixels": garment_pixels,
            "digest": slow.digest(crop),
        }
        for region, crop, garment_pixels in data.once(slow.garment_crops)
    ]
    assert_rows(jobs.garment_cutouts(spark, data.dir, out), expected)
    assert len(written_rows(f"{out}/crops/side=top")) == sum(
        row["side"] == "top" for row in expected
    )
    assert len(written_rows(f"{out}/damaged_photos")) == len(data.rows("photos")) - len(
        slow.valid_photos(data)
    )


def test_detection_cutouts(spark, data):
    assert_rows(jobs.detection_cutouts(spark, data.dir), slow.detection_cutouts(data))


def best_class(image, pattern, num_classes):
    y, x = np.indices(image.shape[:2])
    quadrant = (2 * x >= image.shape[1]) + 2 * (2 * y >= image.shape[0])
    sums = [
        int(image[quadrant == feature_idx // 3, feature_idx % 3].sum())
        for feature_idx in range(12)
    ]
    scores = [
        sum(
            (12 * sums[i] - sum(sums)) * ((k + pattern) * (i + pattern + 4) % 43 - 21)
            for i in range(12)
        )
        for k in range(num_classes)
    ]
    return scores.index(max(scores))


def test_photo_attribute_score(spark, data):
    expected = []
    for row in (row for row in data.rows("photos") if row["collection"] == "garment"):
        image, heads = slow.decode_image(row), {
            "category": (1, 21),
            "detail": (2, 40),
            "style": (3, 10),
        }
        expected.append(
            {
                "image_id": row["image_id"],
                **{
                    name: None if image is None else best_class(image, *head)
                    for name, head in heads.items()
                },
            }
        )
    assert_rows(jobs.photo_attribute_score(spark, data.dir), expected)


def test_custom_detector_runs_on_every_valid_photo(spark, data, out):
    def detect_full_image(image):
        return [
            Detection(
                3,
                image.max() / 255,
                (0, 0, image.shape[1], image.shape[0]),
                image[:, :, 0] > 99,
            )
        ]

    expected = [
        {
            **dict(image_id=image_id, det_idx=0, class_id=3, score=image.max() / 255),
            **dict(
                x1=0,
                y1=0,
                x2=image.shape[1],
                y2=image.shape[0],
                mask=(image[:, :, 0] > 99).tobytes(),
            ),
        }
        for image_id, image in slow.valid_photos(data).items()
    ]
    detections_df = jobs.detector_batch_inference(
        spark, data.dir, out, as_batch_model(detect_full_image)
    )
    assert_rows(detections_df, expected, ignore=["outline"])
    corrupt_ids = {row["image_id"] for row in data.rows("photos")} - set(
        slow.valid_photos(data)
    )
    assert {row["image_id"] for row in written_rows(f"{out}/quarantine")} == corrupt_ids


def test_default_detector_finds_objects_on_uniform_background(spark, tmp_path):
    image = np.full((20, 30, 3), 240, np.uint8)
    image[2:6, 4:9] = image[10:18, 12:25] = (200, 30, 30)
    photo = {
        "image_id": 1,
        "collection": "garment",
        "stem": "1",
        "height": 20,
        "width": 30,
        "pixels": image.tobytes(),
    }
    detections = collect_rows(
        jobs.detector_batch_inference(
            spark, DataSet.create(tmp_path, {"photos": [photo]}).dir
        ).orderBy("det_idx")
    )
    assert [
        (row["x1"], row["y1"], row["x2"], row["y2"], sum(row["mask"]))
        for row in detections
    ] == [
        (4, 2, 9, 6, 20),
        (12, 10, 25, 18, 104),
    ]
    assert [(point["x"], point["y"]) for point in detections[0]["outline"]] == [
        (4, 2),
        (4, 5),
        (8, 5),
        (8, 2),
    ]
