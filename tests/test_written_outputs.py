"""Tests for the side outputs that jobs write, plus checks against hand-computed values."""

import math
from collections import Counter

import pytest

from tests.brute_force import recommender
from tests.support import (
    DataSet,
    assert_rows,
    collect_rows,
    written_json,
    read_output_lines,
    written_rows,
)
from vitrine.models.classifier import fit_classifier
from vitrine.models.robust import fit_least_absolute
from vitrine.plans.catalog.jobs import catalog_one_hot, catalog_tfidf
from vitrine.plans.kiosk.jobs import (
    kiosk_photo_analysis,
    share_log_write,
    upload_decode,
)
from vitrine.plans.users.jobs import user_listing
from vitrine.plans.wine.jobs import wine_clean_samples, wine_outliers


def test_cleaning_report_accounts_for_all_samples(spark, handmade, out):
    clean_count = wine_clean_samples(spark, handmade.dir, out).count()
    report = {row.pop("kind"): row for row in written_json(f"{out}/report")}
    input_counts = Counter(row["kind"] for row in handmade.rows("wine_samples"))
    assert {
        kind: sum(counts.values()) for kind, counts in report.items()
    } == input_counts
    assert (
        sum(counts["kept"] for counts in report.values())
        == len(written_rows(f"{out}/samples"))
        == clean_count
    )


def test_tfidf_saves_unit_vectors_and_frequencies(spark, handmade, out):
    catalog_tfidf(spark, handmade.dir, out)
    items = recommender.items(handmade)
    doc_frequencies = Counter(
        token for item in items for token in set(recommender.full_tokens(item))
    )
    assert {
        row["token"]: row["df"] for row in written_rows(f"{out}/frequencies")
    } == doc_frequencies
    assert math.isclose(
        sum(row["unit_weight"] ** 2 for row in written_rows(f"{out}/vectors")),
        len(items),
    )


def test_non_image_uploads_are_quarantined(spark, handmade, out):
    uploads = collect_rows(upload_decode(spark, handmade.dir, out))
    invalid_ids = {
        row["post_id"] for row in uploads if row["status"] not in ("png", "jpeg")
    }
    assert (
        invalid_ids
        and {
            row["post_id"] for row in written_rows(f"{out}/uploads/outcome=quarantined")
        }
        == invalid_ids
    )


def test_analyses_and_shares_are_written(spark, handmade, tmp_path):
    slot_count = kiosk_photo_analysis(spark, handmade.dir, f"{tmp_path}/photos").count()
    assert 2 * len(written_json(tmp_path / "photos/analyses")) == slot_count > 0
    share_count = share_log_write(spark, handmade.dir, f"{tmp_path}/shares").count()
    assert (
        sum(" : " in line for line in read_output_lines(tmp_path / "shares"))
        == share_count
        > 0
    )


@pytest.mark.parametrize(
    ("job", "table", "read"),
    [
        (catalog_one_hot, "encoded", written_rows),
        (user_listing, "listing", written_json),
    ],
)
def test_written_rows_match_returned_rows(spark, handmade, out, job, table, read):
    returned_rows = collect_rows(job(spark, handmade.dir, out))
    assert returned_rows
    assert_rows(read(f"{out}/{table}"), returned_rows)


def test_outlier_bounds_match_hand_computed_values(spark, tmp_path):
    samples = [
        {"sample_id": n, "kind": "red", "alcohol": value}
        for n, value in enumerate([1, 2, 3, 4, 100])
    ]
    outliers_df = wine_outliers(
        spark, DataSet.create(tmp_path, {"wine_samples": samples}).dir
    )
    assert outliers_df.select("value", "low", "high").collect() == [(100, -1, 7)]


def test_fit_warns_when_iteration_limit_is_reached(spark, out):
    samples_df = spark.range(50).selectExpr(
        "'red' AS kind", "double(id) AS x", "id % 7 % 2 AS label"
    )
    with pytest.warns(RuntimeWarning, match="after 1 passes"):
        fit_least_absolute(samples_df, {"red": ["x"]}, "label", max_passes=1)
    features_df = samples_df.selectExpr("array(x) AS features", "label")
    with pytest.warns(RuntimeWarning, match="after 1 iterations"):
        fit_classifier(features_df, features_df, 2, out, [1.0], max_iterations=1)
