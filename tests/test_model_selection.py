"""Tests for cross-validated model selection, checked against independently fitted models."""

import json

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor

from tests.brute_force import wine as slow
from tests.support import DataSet, collect_rows, written_json
from vitrine.models import selection
from vitrine.models.forest import repartition_deterministically
from vitrine.models.selection import (
    forest_stages,
    grid,
    least_squares_stages,
    make_regressor_stages,
    select_model,
)
from vitrine.plans.wine.model_jobs import wine_model_selection
from vitrine.sources.tables import rows_to_dataframe

LINEAR_GRID = grid("least_squares", least_squares_stages)


def test_fold_scores_match_independent_fits(spark):
    rng = np.random.default_rng(0)
    points = rng.uniform(-1, 1, 240).tolist()
    rows = [
        (row_id, x, 9 * x * x + rng.normal(0, 0.2), row_id // 80 + 1)
        for row_id, x in enumerate(points)
    ]
    samples_df = rows_to_dataframe(
        spark, rows, "id bigint, x double, quality double, fold int"
    )
    candidates = [
        *LINEAR_GRID,
        *grid("tree", make_regressor_stages(DecisionTreeRegressor), maxDepth=[1]),
        *grid("forest", forest_stages, trees=[5], max_depth=[4]),
    ]
    result = select_model(
        samples_df.repartition(5), "id", ["x"], "quality", candidates, folds=3
    )
    assert (result.best, result.fold_rows) == (2, [80, 80, 80])
    for fold in (1, 2, 3):
        model = (
            candidates[2]
            .pipeline(["x"], "quality")
            .fit(
                repartition_deterministically(
                    samples_df.filter(f"fold != {fold}"), "id"
                )
            )
        )
        scored = collect_rows(
            model.transform(samples_df.filter(f"fold = {fold}")).select(
                "quality", "prediction"
            )
        )
        assert result.scores[2][fold - 1] == pytest.approx(
            slow.r_squared(scored, [row["prediction"] for row in scored])
        )


def test_forests_differing_only_in_depth_share_one_fit_and_match_independent_fits(
    spark, monkeypatch
):
    points = np.random.default_rng(1).uniform(-1, 1, (300, 2)).round(1).tolist()
    rows = [
        (row_id, x, y, round(5 * x * x + 3 * y), row_id % 2 + 1)
        for row_id, (x, y) in enumerate(points)
    ]
    samples_df = rows_to_dataframe(
        spark, rows, "id bigint, x double, y double, quality int, fold int"
    )
    candidates = [
        *grid("forest", forest_stages, trees=[4], max_depth=[1, 6, 4]),
        *grid("forest", forest_stages, trees=[4], max_depth=[2], seed=[5]),
    ]
    original_fit = RandomForestRegressor._fit
    fitted_depths = []
    with monkeypatch.context() as patch:
        patch.setattr(selection, "ROWS_AT_ONCE", 300)
        patch.setattr(
            RandomForestRegressor,
            "_fit",
            lambda self, df: fitted_depths.append(self.getMaxDepth())
            or original_fit(self, df),
        )
        result = select_model(
            samples_df, "id", ["x", "y"], "quality", candidates, folds=2
        )
    assert fitted_depths[:-1] == [6, 2, 6, 2]
    for candidate, scores in zip(candidates, result.scores, strict=True):
        model = candidate.pipeline(["x", "y"], "quality").fit(
            repartition_deterministically(samples_df.filter("fold = 2"), "id")
        )
        scored = collect_rows(
            model.transform(samples_df.filter("fold = 1")).select(
                "quality", "prediction"
            )
        )
        assert scores[0] == pytest.approx(
            slow.r_squared(scored, [row["prediction"] for row in scored]), abs=1e-12
        )


def test_job_scores_refit_and_report_match_numpy(spark, data, out):
    penalties = [1e6, 0.0, 0.0]
    candidates = grid("ridge", least_squares_stages, penalty=penalties)
    result = collect_rows(
        wine_model_selection(spark, data.dir, out, candidates, folds=3).orderBy(
            "candidate", "fold"
        )
    )
    for kind in ("red", "white"):
        kind_rows, (train, test) = [
            row for row in result if row["kind"] == kind
        ], slow.train_test_split(data, kind, slow.COMPARISON_FEATURES)
        if len(train) < 3:
            assert not kind_rows
            continue
        folds = [list(fold) for fold in np.array_split(train, 3)]
        splits = [
            (fold, [row for other in folds if other is not fold for row in other])
            for fold in folds
        ]
        scores = [
            [
                slow.r_squared(
                    fold,
                    slow.LeastSquaresModel(
                        fold_train, slow.COMPARISON_FEATURES, penalty
                    ).predict(fold),
                )
                for fold, fold_train in splits
            ]
            for penalty in penalties
        ]
        assert [row["r2"] for row in kind_rows] == pytest.approx(sum(scores, []))
        assert [row["fold_rows"] for row in kind_rows] == list(map(len, folds)) * 3
        best = int(
            np.argmax(
                [
                    round(np.mean([r2 for r2 in fold_scores if r2 is not None]), 6)
                    for fold_scores in scores
                ]
            )
        )
        predictions = slow.LeastSquaresModel(
            train, slow.COMPARISON_FEATURES, penalties[best]
        ).predict(test)
        expected = [(False, None)] * 3
        expected[best] = True, pytest.approx(slow.r_squared(test, predictions))
        assert [(row["best"], row["test_r2"]) for row in kind_rows[::3]] == expected
        report = {
            row["split"]: row for row in written_json(f"{out}/report/kind={kind}")
        }
        assert json.loads(report["train"]["settings"]) == {"penalty": penalties[best]}
        assert report["test"]["accuracy"] == pytest.approx(
            np.mean(predictions.round() == slow.labels(test))
        )


def test_constant_labels_give_null_scores_and_select_first_candidate(spark, tmp_path):
    kinds = ["red"] * 6 + ["white"]
    samples = [
        dict(sample_id=n, kind=kind, sulphates=n, alcohol=1, ph=3, quality=5)
        for n, kind in enumerate(kinds)
    ]
    data = DataSet.create(tmp_path, {"wine_samples": samples})
    candidates = [
        *grid("forest", forest_stages, trees=[2], max_depth=[2]),
        *LINEAR_GRID,
    ]
    assert sorted(
        wine_model_selection(spark, data.dir, candidates=candidates, folds=2).collect()
    ) == [
        ("red", candidate, fold, depth, 2, None, None, candidate == 1, None)
        for candidate, depth in [(1, 2), (2, None)]
        for fold in (1, 2)
    ]
