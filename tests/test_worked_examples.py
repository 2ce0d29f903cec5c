"""Tests that run jobs on small synthetic inputs and compare against hand-computed results."""

import math
from datetime import UTC, datetime, timedelta

import pytest

from tests.support import DataSet, assert_rows
from vitrine.plans.cameras.jobs import face_class_decode
from vitrine.plans.catalog.jobs import catalog_profile, catalog_value_counts
from vitrine.plans.kiosk.jobs import attribute_gather, first_detection_class
from vitrine.plans.training.jobs import (
    block_loss,
    class_accuracy,
    confusion_matrix,
    epoch_metrics,
    step_durations,
)
from vitrine.plans.wine.jobs import (
    wine_correlation_matrix,
    wine_density_curves,
    wine_describe,
    wine_median_deviation,
)


def timestamp_at(seconds):
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def assert_table(result_df, columns, *rows):
    assert_rows(result_df.select(*columns.split()), table(columns, *rows))


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, DataSet.create(tmp_path, tables).dir)


def logits_for(*classes):
    return [[float(index == predicted) for index in range(10)] for predicted in classes]


VALIDATION = table(
    "run_id epoch phase step labels logits",
    (1, 0, "valid", 0, [0], logits_for(3)),
    (1, 1, "valid", 0, [0, 0, 0, 10], logits_for(0, 0, 1, 0)),
    (1, 1, "valid", 1, [1, 1, 1], logits_for(1, 1, 2)),
    (1, 1, "valid", 1, [1, 1, 1], logits_for(1, 1, 2)),
)


def test_epoch_metrics_weight_scored_samples_equally(run):
    misclassified_loss = math.log(math.e + 9)
    assert_table(
        run(epoch_metrics, training_steps=VALIDATION),
        "epoch samples correct loss accuracy",
        (0, 1, 0, misclassified_loss, 0),
        (1, 6, 4, misclassified_loss - 4 / 6, 4 / 6),
    )


def test_only_overall_accuracy_is_rounded_down(run):
    assert_table(
        run(class_accuracy, training_steps=VALIDATION),
        "class_name epoch samples correct percent",
        ("plane", 1, 3, 2, 200 / 3),
        ("car", 1, 3, 2, 200 / 3),
        ("all", 1, 6, 4, 66),
    )


def test_confusion_matrix_share_is_null_for_class_without_true_samples(run):
    assert_table(
        run(confusion_matrix, training_steps=VALIDATION),
        "true_class predicted_class samples share",
        *[(0, 0, 2, 2 / 3), (0, 1, 1, 1 / 3), (0, 2, 0, 0)],
        *[(1, 0, 0, 0), (1, 1, 2, 2 / 3), (1, 2, 1, 1 / 3)],
        *[(2, 0, 0, None), (2, 1, 0, None), (2, 2, 0, None)],
    )


def test_best_loss_ignores_partial_blocks(run):
    epochs = [
        (2000, 2.0),
        (2000, 3.0),
        (1999, 0.5),
        (2000, 1.0),
        (2000, 1.0),
        (2000, math.nan),
    ]
    steps = [
        (1, epoch, "train", step, loss)
        for epoch, (count, loss) in enumerate(epochs)
        for step in range(count)
    ]
    assert_table(
        run(block_loss, training_steps=table("run_id epoch phase step loss", *steps)),
        "epoch steps mean_loss new_best",
        (0, 2000, 2, True),
        (1, 2000, 3, False),
        (2, 1999, 0.5, False),
        (3, 2000, 1, True),
        (4, 2000, 1, False),
        (5, 2000, None, False),
    )


def test_step_durations_handle_gaps_phase_changes_and_clock_jumps(run):
    steps = table(
        "run_id epoch phase step ts",
        (1, 0, "train", 0, timestamp_at(0)),
        (1, 0, "train", 5000, timestamp_at(59.5)),
        (1, 0, "valid", 0, timestamp_at(4503)),
        (1, 1, "train", 0, timestamp_at(-1)),
    )
    assert_table(
        run(step_durations, training_steps=steps),
        "epoch phase step duration_us elapsed",
        (0, "train", 0, None, "0m 0s"),
        (0, "train", 5000, 59_500_000, "0m 59s"),
        (0, "valid", 0, 4_443_500_000, "75m 3s"),
        (1, "train", 0, -4_504_000_000, "0m 0s"),
    )


SAMPLES = table(
    "sample_id kind alcohol sulphates ph",
    (1, "red", 1.0, 1.0, 3.0),
    (2, "red", 2.0, 3.0, 3.0),
    (3, "red", 3.0, 2.0, 3.0),
    (4, "red", 4.0, 4.0, None),
    (5, "red", math.inf, 10.0, 3.0),
)


def test_quartiles_interpolate_between_finite_values(run):
    assert_table(
        run(wine_describe, wine_samples=SAMPLES).filter(
            "column_name IN ('alcohol', 'density')"
        ),
        "column_name n missing mean std min q1 median q3 max",
        ("alcohol", 4, 1, 2.5, math.sqrt(5 / 3), 1, 1.75, 2.5, 3.25, 4),
        ("density", 0, 5, *[None] * 7),
    )


def test_absolute_deviation_from_median(run):
    assert_table(
        run(wine_median_deviation, wine_samples=SAMPLES),
        "sample_id sulphates_dev ph_dev",
        *[(1, 2, 0), (2, 0, 0), (3, 1, 0), (4, 1, None), (5, 7, 0)],
    )


def test_correlations_use_pairwise_complete_rows(run):
    assert_table(
        run(wine_correlation_matrix, wine_samples=SAMPLES).filter(
            "column_a = 'sulphates' AND n > 0"
        ),
        "column_b n correlation",
        *[("alcohol", 4, 0.8), ("sulphates", 5, 1), ("ph", 4, None)],
    )


def test_kernel_density_at_grid_endpoints(run):
    samples = table(
        "sample_id kind alcohol ph", (1, "red", 10.0, 3.0), (2, "red", 12.0, 3.0)
    )
    bandwidth = math.sqrt(2) * 2**-0.2
    kernels = (math.exp(-0.5 * (distance / bandwidth) ** 2) for distance in (1, 3))
    density = sum(kernels) / (2 * bandwidth * math.sqrt(2 * math.pi))
    assert_table(
        run(wine_density_curves, wine_samples=samples).filter("point IN (0, 999)"),
        "column_name point x density",
        ("alcohol", 0, 9, density),
        ("alcohol", 999, 13, density),
    )


CATALOG = table(
    "item_id segment style category",
    (1, "male", "modern, street,modern", "shirt"),
    (1, "male", "modern, street,modern", "shirt"),
    (2, "male", "street,", "shirt "),
    (3, "male", "-1", None),
    (4, "male", "", "shirt"),
)


def test_profile_counts_nulls_and_placeholders_separately(run):
    assert_table(
        run(catalog_profile, garment_catalog=CATALOG).filter("distinct_values > 0"),
        "column_name stored_rows items null_values placeholders distinct_values",
        ("style", 5, 4, 0, 2, 2),
        ("category", 5, 4, 1, 0, 2),
    )


def test_item_is_counted_once_per_distinct_style(run):
    assert_table(
        run(catalog_value_counts, garment_catalog=CATALOG),
        "column_name value items rank",
        ("style", "street", 2, 1),
        ("style", "modern", 1, 2),
        ("category", "shirt", 2, 1),
        ("category", "shirt ", 1, 2),
    )


def test_face_class_decode_handles_tied_and_large_logits(run):
    logits = [900.0 + (index in (5, 8)) for index in range(14)]
    frames = table("frame_id faces", (1, [{"logits": logits}]), (2, []), (3, None))
    assert_table(
        run(face_class_decode, camera_frames=frames),
        "frame_id face_pos age gender probability ranking",
        (
            1,
            0,
            20,
            "M",
            math.e / (2 * math.e + 12),
            [5, 8, 0, 1, 2, 3, 4, 6, 7, 9, 10, 11, 12, 13],
        ),
    )


def test_selects_first_detection_regardless_of_score(run):
    posts = table(
        "post_id route image_id",
        (1, "photo", 7),
        (2, "photo", 8),
        (3, "photo", None),
        (4, "signup", 7),
    )
    detections = table(
        "image_id det_idx class_id score",
        (7, 2, 0, 0.9),
        *[(7, 1, 8, 0.1)] * 2,
        (8, 0, 13, 0.5),
    )
    assert_table(
        run(first_detection_class, form_posts=posts, detections=detections),
        "post_id det_idx class_name score found",
        *[(1, 1, "skirt", 0.1, 2), (2, 0, None, 0.5, 1), (3, None, None, None, 0)],
    )


def test_attribute_gather_waits_for_first_non_empty_response_per_classifier(run):
    messages = table(
        "msg_id received image_id slot topic payload",
        (1, timestamp_at(0), 7, "top", "detail", ""),
        (2, timestamp_at(1), 7, "top", "style", "modern"),
        (3, timestamp_at(2), 7, "top", "texture", "knit"),
        (4, timestamp_at(4), 7, "top", "detail", "pocket"),
        (5, timestamp_at(9), 7, "top", "style", "street"),
        (6, timestamp_at(1), 7, "bottom", "style", "modern"),
    )
    assert_table(
        run(attribute_gather, broker_messages=messages),
        "slot style texture detail wait_us",
        ("top", "modern", "knit", "pocket", 3_000_000),
    )
