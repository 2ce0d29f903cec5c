"""Tests for splitting, preprocessing, training and inference on the small labelled images."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tests.brute_force.pictures import digest
from tests.support import DataSet, assert_rows, collect_rows, written_json, written_rows
from vitrine.plans.pictures import jobs
from vitrine.vocabulary import PICTURE_CLASSES


def split_pictures(data):
    usable_rows = [
        row
        for row in data.rows("image_batches")
        if row["label"] in range(10) and len(row["data"] or b"") == 3072
    ]
    test_end = round(Fraction(3 * len(usable_rows), 10))
    valid_end = test_end + round(Fraction(len(usable_rows) - test_end, 5))
    for split, rows in {
        "test": usable_rows[:test_end],
        "valid": usable_rows[test_end:valid_end],
        "train": usable_rows[valid_end:],
    }.items():
        for index, row in enumerate(rows):
            yield {
                **row,
                "split": split,
                "split_index": index,
                "planes": np.frombuffer(row["data"], np.uint8).reshape(3, 32, 32),
            }


def test_image_split_export(spark, data, out):
    expected = [
        {
            **{name: row[name] for name in ("picture_id", "split", "split_index")},
            "class_name": PICTURE_CLASSES[row["label"]],
            "digest": digest(np.dstack(row["planes"])),
        }
        for row in split_pictures(data)
    ]
    assert_rows(jobs.image_split_export(spark, data.dir, out), expected)
    counts = Counter((row["split"], row["class_name"]) for row in expected)
    assert {
        (row["split"], row["class_name"]): row["pictures"]
        for row in written_json(f"{out}/report")
    } == counts
    assert (
        len(written_rows(f"{out}/dataset/split=train/class_name=cat"))
        == counts["train", "cat"]
    )
    assert len(written_rows(f"{out}/quarantine")) == len(
        data.rows("image_batches")
    ) - len(expected)


def test_image_tensors(spark, data):
    result = {
        row["picture_id"]: row
        for row in collect_rows(jobs.image_tensors(spark, data.dir))
    }
    for row in split_pictures(data):
        actual = result.pop(row["picture_id"])
        tensor = (
            np.dstack(row["planes"]) / 255 - [0.49139968, 0.48215827, 0.44653124]
        ) / [
            0.24703233,
            0.24348505,
            0.26158768,
        ]
        np.testing.assert_allclose(actual["tensor"], tensor.ravel(), rtol=1e-6)
        assert actual["one_hot"] == [int(index == row["label"]) for index in range(10)]
    assert not result


def test_image_epoch_batches(spark, data):
    train = {
        row["picture_id"]: row
        for row in split_pictures(data)
        if row["split"] == "train"
    }
    epoch = collect_rows(jobs.image_epoch_batches(spark, data.dir))
    assert sorted(row["picture_id"] for row in epoch) == sorted(train)
    assert sorted(row["position"] for row in epoch) == list(range(len(train)))
    for row in epoch:
        sample = train[row["picture_id"]]
        flipped = np.flip(sample["planes"], [1] * row["flip_v"] + [2] * row["flip_h"])
        assert (row["label"], row["batch"], row["digest"]) == (
            sample["label"],
            row["position"] // 16,
            digest(flipped),
        )


def test_epoch_depends_on_seed_not_input_order(spark, handmade, tmp_path):
    reversed_data = DataSet.create(
        tmp_path, {"image_batches": handmade.stored("image_batches")[::-1]}
    )
    baseline, same_seed, other_seed = (
        collect_rows(
            jobs.image_epoch_batches(spark, data.dir, seed=seed).orderBy("position")
        )
        for data, seed in [(handmade, 1), (reversed_data, 1), (handmade, 2)]
    )
    assert baseline == same_seed
    assert [row["picture_id"] for row in baseline] != [
        row["picture_id"] for row in other_seed
    ]
    assert len({(row["flip_h"], row["flip_v"]) for row in baseline}) == 4


def test_image_classifier_train(spark, data):
    result = collect_rows(jobs.image_classifier_train(spark, data.dir))
    held_out = [
        {name: row[name] for name in ("picture_id", "split", "label")}
        for row in split_pictures(data)
        if row["split"] != "train"
    ]
    assert_rows(result, held_out, ignore=("predicted", "confidence"))
    assert all(
        row["predicted"] in range(10) and 0.1 <= row["confidence"] <= 1
        for row in result
    )


def test_classifier_accuracy_is_comparable_to_nearest_centroid_baseline(
    spark, data_sets, out
):
    data = data_sets("sf0.1")
    train, test = (
        [row for row in split_pictures(data) if row["split"] == split]
        for split in ("train", "test")
    )
    centroids = np.array(
        [
            np.mean([row["planes"] for row in train if row["label"] == label], axis=0)
            for label in range(10)
        ]
    )
    baseline = np.mean(
        [
            ((centroids - row["planes"]) ** 2).sum(axis=(1, 2, 3)).argmin()
            == row["label"]
            for row in test
        ]
    )
    is_correct = [
        row["predicted"] == row["label"]
        for row in collect_rows(jobs.image_classifier_train(spark, data.dir, out))
        if row["split"] == "test"
    ]
    assert np.mean(is_correct) >= baseline - 0.03
    assert [
        row["correct"]
        for row in written_json(f"{out}/report")
        if (row["split"], row["class_name"]) == ("test", "all")
    ] == [sum(is_correct)]


@pytest.mark.parametrize("label", [0, 7])
def test_classifier_handles_single_class(spark, handmade, tmp_path, label):
    data = DataSet.create(
        tmp_path,
        {
            "image_batches": [
                row for row in handmade.stored("image_batches") if row["label"] == label
            ]
        },
    )
    assert {
        row["predicted"]
        for row in collect_rows(jobs.image_classifier_train(spark, data.dir))
    } == {label}


def test_image_batch_score(spark, data):
    weights = np.array(
        [[(k + 1) * (i + 1) % 23 - 11 for i in range(3072)] for k in range(10)]
    )
    expected = []
    for row in data.rows("image_batches"):
        prediction = dict.fromkeys(("predicted", "class_name", "probability"))
        if len(row["data"] or b"") == 3072:
            scores = weights @ (2 * np.array(list(row["data"])) - 255)
            class_id = int(scores.argmax())
            prediction = {
                "predicted": class_id,
                "class_name": PICTURE_CLASSES[class_id],
                "probability": 1 / np.exp((scores - scores[class_id]) / 25_500).sum(),
            }
        expected.append({"picture_id": row["picture_id"], **prediction})
    assert_rows(jobs.image_batch_score(spark, data.dir), expected)


def test_photo_classification_with_exported_weights_matches_trained_model(
    spark, handmade, tmp_path, out
):
    batches = handmade.rows("image_batches")
    planes = {
        row["picture_id"]: row["data"]
        for row in batches
        if len(row["data"] or b"") == 3072
    }
    photos = [
        {"image_id": -1, "collection": "car", "height": 2, "width": 2, "pixels": b"cut"}
    ]
    for image_id, pixel_bytes in planes.items():
        stretched = (
            np.frombuffer(pixel_bytes, np.uint8)
            .reshape(3, 32, 32)[::-1]
            .transpose(1, 2, 0)
            .repeat(2, axis=1)
        )
        photos.append(
            dict(
                image_id=image_id,
                collection="car",
                height=32,
                width=64,
                pixels=stretched.tobytes(),
            )
        )
    data = DataSet.create(
        tmp_path / "data", {"image_batches": batches, "photos": photos}
    )
    result = {
        row["image_id"]: row
        for row in collect_rows(jobs.photo_classification(spark, data.dir, out))
    }
    assert result.keys() == {-1, *planes} and result[-1]["predicted"] is None
    model_predictions = written_rows(f"{out}/predictions")
    assert model_predictions
    for row in model_predictions:
        actual = result[row["picture_id"]]
        assert (actual["predicted"], actual["probability"]) == (
            row["predicted"],
            pytest.approx(row["confidence"]),
        )

    only_photos = DataSet.create(tmp_path / "photos", {"photos": photos})
    assert_rows(
        jobs.photo_classification(
            spark, only_photos.dir, weights_file=f"{out}/weights.npz"
        ),
        result.values(),
    )
    assert not jobs.photo_classification(spark, only_photos.dir).collect()
