"""Tests for the wine ingestion, approximate quantile and model jobs against NumPy reference results."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.brute_force import files
from tests.brute_force import wine as slow
from tests.brute_force.text import number
from tests.support import (
    DataSet,
    assert_rows,
    collect_rows,
    written_json,
    read_output_lines,
    written_rows,
)
from vitrine.plans import get_check_queries
from vitrine.plans.wine import jobs, model_jobs
from vitrine.vocabulary import WINE_FEATURES, WINE_MEASUREMENTS


def fit_models_by_kind(data):
    """Yield ``(kind, model, train, test)`` for each wine kind that has training samples."""
    for kind, features in WINE_FEATURES.items():
        train, test = slow.train_test_split(data, kind, features)
        if train:
            yield kind, slow.LeastSquaresModel(train, features), train, test


def test_wine_csv_ingest(spark, data):
    assert_rows(jobs.wine_csv_ingest(spark, data.dir), files.measurements(data))


def test_wine_quartiles_approx(spark, data):
    result = collect_rows(jobs.wine_quartiles_approx(spark, data.dir))
    samples = data.rows("wine_samples")
    assert len(result) == len({sample["kind"] for sample in samples}) * len(
        WINE_MEASUREMENTS
    )
    for row in result:
        values = np.array(
            [
                sample[row["column_name"]]
                for sample in samples
                if sample["kind"] == row["kind"]
            ],
            float,
        )
        values = values[np.isfinite(values)]
        assert row["n"] == len(values)
        if not len(values):
            assert (row["q1"], row["median"], row["q3"], row["outliers"]) == (
                None,
                None,
                None,
                0,
            )
            continue
        for name, quantile in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            assert row[name] in values
            assert (values < row[name]).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= row[name]).sum() >= (quantile - 0.001) * len(values) - 1
        margin = 1.5 * (row["q3"] - row["q1"])
        assert (
            row["outliers"]
            == (
                (values < round(row["q1"] - margin, 9))
                | (values > round(row["q3"] + margin, 9))
            ).sum()
        )


def test_wine_model_train(spark, data):
    expected = [
        {
            "kind": kind,
            "term": term,
            "mean": mean,
            "deviation": deviation,
            "weight": weight,
            "train_rows": len(train),
        }
        for kind, model, train, _ in fit_models_by_kind(data)
        for term, mean, deviation, weight in [
            *zip(model.features, model.mean, model.deviation, model.weights),
            ("intercept", None, None, model.intercept),
        ]
    ]
    assert_rows(model_jobs.wine_model_train(spark, data.dir), expected)


def test_retraining_does_not_overwrite_holdout_file(spark, data_sets, handmade, out):
    model_jobs.wine_model_train(spark, handmade.dir, out)
    original_lines = read_output_lines(f"{out}/holdout")
    model_jobs.wine_model_train(spark, data_sets("sf0.001").dir, out)
    assert (
        original_lines[0].startswith("sample_id,kind,")
        and read_output_lines(f"{out}/holdout") == original_lines
    )


def test_wine_holdout_evaluation(spark, data):
    expected = []
    for kind, model, _, test in fit_models_by_kind(data):
        for grade in {grade for row in test for grade in (row["quality"], "all")}:
            rows = [row for row in test if grade in ("all", row["quality"])]
            predictions = model.predict(rows)
            labels = slow.labels(rows)
            hits = int((predictions.round() == labels).sum())
            metrics = {
                "mse": np.mean((predictions - labels) ** 2),
                "r2": slow.r_squared(rows, predictions),
            }
            expected.append(
                {
                    "kind": kind,
                    "grade": str(grade),
                    "samples": len(rows),
                    "hits": hits,
                    "accuracy": hits / len(rows),
                    **metrics,
                }
            )
    assert_rows(model_jobs.wine_holdout_evaluation(spark, data.dir), expected)


def graded_forms(data, models):
    for post in (post for post in data.rows("form_posts") if post["route"] == "wine"):
        form = post["form"] or {}
        kind = form.get("wine")
        raw_values = {name: form[name] or "" for name in WINE_FEATURES.get(kind, ())}
        values = {name: number(text.strip(" ")) for name, text in raw_values.items()}
        violations = {
            "kind": not raw_values,
            "missing": "" in raw_values.values(),
            "leading_dot": any(text.startswith(".") for text in raw_values.values()),
            "not_number": None in values.values(),
            "range": any(
                value is not None and (value < 0 or (value == 0 and kind == "white"))
                for value in values.values()
            ),
            "no_model": kind not in models,
        }
        error = next((rule for rule, violated in violations.items() if violated), None)
        prediction = None if error else models[kind].predict([values])[0]
        yield {
            "post_id": post["post_id"],
            "kind": kind,
            "error": error,
            "prediction": prediction,
            "grade": None if error else round(prediction),
        }


def test_wine_form_scoring(spark, data):
    assert_rows(
        model_jobs.wine_form_scoring(spark, data.dir),
        graded_forms(
            data, {kind: model for kind, model, _, _ in fit_models_by_kind(data)}
        ),
    )


def test_form_scoring_uses_saved_model(spark, handmade, tmp_path, out):
    red_dataset = DataSet.create(
        tmp_path / "in", {"wine_samples": slow.samples(handmade, "red")[:30]}
    )
    model_jobs.wine_model_train(spark, red_dataset.dir, out)
    assert_rows(
        model_jobs.wine_form_scoring(spark, handmade.dir, out),
        graded_forms(
            handmade,
            {kind: model for kind, model, _, _ in fit_models_by_kind(red_dataset)},
        ),
    )


def test_wine_clean_model_train(spark, data, out):
    result = collect_rows(model_jobs.wine_clean_model_train(spark, data.dir, out))
    cleaned = [
        {name: row[name] for name in ("sample_id", "kind", "quality")}
        for row in data.sql(get_check_queries()["wine_clean_samples"])
    ]
    assert_rows(result, cleaned, ignore=("split", "prediction", "grade"))
    samples = {row["sample_id"]: row for row in data.rows("wine_samples")}
    for kind in {row["kind"] for row in result}:
        rows = [row for row in result if row["kind"] == kind]
        sizes = Counter(row["split"] for row in rows)
        test_size = 3 * len(rows) // 10
        assert (sizes["test"], sizes["valid"]) == (
            test_size,
            (len(rows) - test_size) // 10,
        )
        model = slow.LeastSquaresModel(
            [samples[row["sample_id"]] for row in rows if row["split"] == "train"],
            WINE_FEATURES[kind],
        )
        np.testing.assert_allclose(
            [row["prediction"] for row in rows],
            model.predict([samples[row["sample_id"]] for row in rows]),
        )
        assert all(row["grade"] == round(row["prediction"]) for row in rows)
        assert {
            row["split"] for row in written_json(f"{out}/report") if row["kind"] == kind
        } == set(sizes) - {"train"}


def test_wine_gradient_descent(spark, data):
    expected = []
    for kind, model, train, _ in fit_models_by_kind(data):
        design_matrix = np.column_stack([np.ones(len(train)), model.scaled(train)])
        labels = slow.labels(train)
        weights = np.zeros(design_matrix.shape[1])
        for step in range(10_001):
            errors = design_matrix @ weights - labels
            if step % 1000 == 0:
                expected.append(
                    dict(
                        kind=kind,
                        step=step,
                        mse=np.mean(errors**2),
                        intercept=weights[0],
                        weight_norm=math.hypot(*weights[1:]),
                    )
                )
            weights = weights - 0.0001 * 2 * (errors @ design_matrix) / len(train)
    assert_rows(model_jobs.wine_gradient_descent(spark, data.dir), expected)


def test_wine_cross_validation(spark, data):
    expected = []
    for kind in WINE_FEATURES:
        folds, mean_r2 = slow.fold_scores(data, kind, 3)
        expected += [
            dict(kind=kind, fold=fold, test_rows=size, r2=score, mean_r2=mean_r2)
            for fold, (size, score) in enumerate(folds, 1)
        ]
    assert_rows(model_jobs.wine_cross_validation(spark, data.dir), expected)


def test_wine_grid_search(spark, data, out):
    result = model_jobs.wine_grid_search(spark, data.dir, out)
    expected = []
    for kind in (kind for kind in WINE_FEATURES if slow.fold_scores(data, kind, 5)[0]):
        scores = {
            c: slow.fold_scores(data, kind, 5, penalty=0.5 / c)[1]
            for c in (0.01, 0.1, 1, 10, 100, 1000)
        }
        best_c = max(scores, key=lambda c, scores=scores: round(scores[c], 6))
        expected += [
            dict(kind=kind, candidate=index, c=c, mean_r2=scores[c], best=c == best_c)
            for index, c in enumerate(scores, 1)
        ]
        refit = slow.LeastSquaresModel(
            slow.complete(slow.samples(data, kind), slow.COMPARISON_FEATURES),
            slow.COMPARISON_FEATURES,
            penalty=0.5 / best_c,
        )
        saved_weights = {
            row["term"]: row["weight"]
            for row in written_rows(f"{out}/model")
            if row["kind"] == kind
        }
        assert saved_weights == pytest.approx(
            {
                **dict(zip(slow.COMPARISON_FEATURES, refit.weights)),
                "intercept": refit.intercept,
            }
        )
    assert_rows(result, expected)


def test_wine_forest(spark, data):
    result = collect_rows(model_jobs.wine_forest(spark, data.dir))
    expected = []
    for kind in WINE_FEATURES:
        train, test = slow.train_test_split(data, kind, slow.COMPARISON_FEATURES)
        expected += [
            {name: row[name] for name in ("sample_id", "kind", "quality")}
            for row in test
            if train
        ]
        qualities = {row["quality"] for row in train}
        assert all(
            min(qualities) <= row["prediction"] <= max(qualities)
            for row in result
            if row["kind"] == kind
        )
    assert_rows(result, expected, ignore=("prediction", "grade"))
    assert all(row["grade"] == round(row["prediction"]) for row in result)


def test_forest_mse_is_comparable_to_least_squares(spark, data_sets):
    data = data_sets("sf0.01")
    result = collect_rows(model_jobs.wine_forest(spark, data.dir))
    for kind in WINE_FEATURES:
        train, test = slow.train_test_split(data, kind, slow.COMPARISON_FEATURES)
        linear_mse = np.mean(
            (
                slow.LeastSquaresModel(train, slow.COMPARISON_FEATURES).predict(test)
                - slow.labels(test)
            )
            ** 2
        )
        assert (
            np.mean(
                [
                    (row["prediction"] - row["quality"]) ** 2
                    for row in result
                    if row["kind"] == kind
                ]
            )
            <= 1.1 * linear_mse
        )


def test_forest_is_independent_of_holdout_labels_and_row_order(
    spark, handmade, tmp_path, as_on_a_cluster
):
    red_samples = slow.samples(handmade, "red")
    relabeled = [
        {**row, "quality": row["quality"] and 9} for row in red_samples[:20]
    ] + red_samples[20:]
    original_df, relabeled_df = (
        model_jobs.wine_forest(
            spark, DataSet.create(tmp_path / name, {"wine_samples": rows}).dir
        ).drop("quality")
        for name, rows in {"first": red_samples, "second": relabeled[::-1]}.items()
    )
    assert_rows(original_df, collect_rows(relabeled_df))


def robust_predictions(model, rows):
    return model["intercept"] + slow.feature_matrix(rows, slow.COMPARISON_FEATURES) @ [
        model[f"w_{name}"] for name in slow.COMPARISON_FEATURES
    ]


def test_wine_robust_linear(spark, data):
    models = {
        row["kind"]: row
        for row in collect_rows(model_jobs.wine_robust_linear(spark, data.dir))
    }
    assert set(models) == {
        kind
        for kind in WINE_FEATURES
        if slow.train_test_split(data, kind, slow.COMPARISON_FEATURES)[0]
    }
    for kind, model in models.items():
        train, test = slow.train_test_split(data, kind, slow.COMPARISON_FEATURES)
        assert (model["train_rows"], model["test_rows"]) == (len(train), len(test))
        assert model["train_mae"] == pytest.approx(
            np.abs(robust_predictions(model, train) - slow.labels(train)).mean()
        )
        assert model["test_r2"] == pytest.approx(
            slow.r_squared(test, robust_predictions(model, test))
        )
        assert model["train_mae"] <= 1.01 * slow.least_absolute_error(train)


def test_robust_regression_is_insensitive_to_label_outliers(spark, data_sets, tmp_path):
    clean_data = data_sets("sf0.01")
    train, _ = slow.train_test_split(clean_data, "red", slow.COMPARISON_FEATURES)
    outlier_ids = {row["sample_id"] for row in train[::100]}
    samples = [
        {**row, "quality": 1000} if row["sample_id"] in outlier_ids else row
        for row in slow.samples(clean_data, "red")
    ]
    (model,) = collect_rows(
        model_jobs.wine_robust_linear(
            spark, DataSet.create(tmp_path, {"wine_samples": samples}).dir
        )
    )
    inliers = [row for row in train if row["sample_id"] not in outlier_ids]
    assert (
        np.abs(robust_predictions(model, inliers) - slow.labels(inliers)).mean()
        < slow.least_absolute_error(inliers) + 0.01
    )
