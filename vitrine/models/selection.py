"""Regression model selection and hyperparameter tuning using cross-validation on predefined folds."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, product
from statistics import fmean
from typing import Any, NamedTuple

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import count, lit

from vitrine.models import linear
from vitrine.models.forest import Trees, repartition_deterministically, forest_regressor
from vitrine.models.metrics import regression_metrics
from vitrine.workspace import materialize, materialize_with_metrics, run_concurrently

# Each fit caches its samples in executor memory, and a single fit on this many rows saturates a cluster.
ROWS_AT_ONCE = 2_000_000

# Builds pipeline stages that add ``prediction``, given feature names, the label name and any hyperparameters.
Stages = Callable[..., list[Estimator | Transformer]]


@dataclass(frozen=True)
class Candidate:
    """A model type with one combination of hyperparameters."""

    name: str
    stages: Stages
    settings: Mapping[str, Any] = field(default_factory=dict)

    def pipeline(self, features: Sequence[str], label: str) -> Pipeline:
        """Build the unfitted pipeline for this candidate."""
        return Pipeline(stages=self.stages(features, label, **self.settings))


def grid(name: str, stages: Stages, **param_grid: Sequence[Any]) -> list[Candidate]:
    """Build a candidate for every combination in ``param_grid``, with the last parameter varying fastest."""
    return [
        Candidate(name, stages, dict(zip(param_grid, values, strict=True)))
        for values in product(*param_grid.values())
    ]


def make_regressor_stages(regressor: Callable[..., Estimator]) -> Stages:
    """Return a stage factory for an MLlib regressor such as ``GBTRegressor``, passing parameters to its constructor."""

    def build_stages(
        features: Sequence[str], label: str, **params: Any
    ) -> list[Estimator | Transformer]:
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        return [assembler, regressor(**params).setLabelCol(label)]

    return build_stages


class LeastSquares(Estimator):
    """A least squares estimator. Unlike MLlib's, it returns the minimum-norm solution for rank-deficient data."""

    def __init__(
        self, features: Sequence[str], label: str, penalty: float = 0.0
    ) -> None:
        super().__init__()
        self._features = features
        self._label = label
        self._penalty = penalty

    def _fit(self, dataset: DataFrame) -> Transformer:
        single_kind_df = dataset.withColumn("kind", lit(""))
        (moments,) = linear.collect_moments(
            single_kind_df, {"": self._features}, self._label
        ).values()
        formula = linear.least_squares(moments, self._penalty).formula
        return SQLTransformer(
            statement=f"SELECT *, {formula} AS prediction FROM __THIS__"
        )


def least_squares_stages(
    features: Sequence[str], label: str, penalty: float = 0.0
) -> list[Estimator | Transformer]:
    """Return the pipeline stages for least squares, or for ridge regression if ``penalty`` is positive."""
    return [LeastSquares(features, label, penalty)]


forest_stages = make_regressor_stages(forest_regressor)


def _find_deepest_variant(
    candidate: Candidate, candidates: Sequence[Candidate]
) -> Candidate:
    """Return the deepest forest differing from ``candidate`` only in depth. Other models are returned unchanged."""

    def has_max_depth(other: Candidate) -> bool:
        return other.stages is forest_stages and "max_depth" in other.settings

    def is_depth_variant(other: Candidate) -> bool:
        return has_max_depth(other) and {**other.settings, "max_depth": 0} == {
            **candidate.settings,
            "max_depth": 0,
        }

    if not has_max_depth(candidate):
        return candidate
    return max(
        filter(is_depth_variant, candidates),
        key=lambda other: other.settings["max_depth"],
    )


def _predict_candidates(
    train: DataFrame,
    validation: DataFrame,
    features: Sequence[str],
    label: str,
    candidates: Sequence[Candidate],
) -> Iterator[DataFrame]:
    """Yield ``validation`` with each candidate's ``prediction``, truncating deeper forests to avoid retraining."""
    models, trees = {}, {}
    for candidate in candidates:
        deepest = _find_deepest_variant(candidate, candidates)
        if (cache_key := id(deepest)) not in models:
            models[cache_key] = deepest.pipeline(features, label).fit(train)
        if deepest is candidate:
            yield models[cache_key].transform(validation)
            continue
        if cache_key not in trees:
            trees[cache_key] = Trees.of(
                train.sparkSession, models[cache_key].stages[-1]
            )
        yield validation.withColumn(
            "prediction",
            trees[cache_key].prediction(features, int(candidate.settings["max_depth"])),
        )


class SelectionResult(NamedTuple):
    """Cross-validation results. A score is None if the label is constant in that fold."""

    fold_rows: list[int]
    scores: list[list[float | None]]
    """Each candidate's validation R squared on each fold."""
    means: list[float | None]
    """Each candidate's mean score, ignoring None values."""
    best: int
    """The index of the first candidate with the highest mean score, rounded to six decimals."""
    model: PipelineModel
    """The best candidate, refitted on all folds."""


def select_model(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    candidates: Sequence[Candidate],
    folds: int,
) -> SelectionResult:
    """Cross-validate ``candidates`` on complete samples with a unique ``key`` and a ``fold`` from 1 to ``folds``.

    Every fit is distributed, and as many folds run concurrently as ``ROWS_AT_ONCE`` allows. MLlib's
    ``CrossValidator`` is not used because it neither reports per-fold scores nor handles undefined ones.
    """
    if folds < 2 or not candidates:
        raise ValueError("a selection needs two folds and a candidate at least")
    samples, sample_stats = materialize_with_metrics(
        df.select(key, *features, label, "fold"), rows=count("*")
    )

    def evaluate_fold(fold: int) -> list[Row]:
        train = materialize(
            repartition_deterministically(samples.filter(f"fold != {fold}"), key)
        )
        validation = samples.filter(f"fold = {fold}")
        predictions = _predict_candidates(
            train, validation, features, label, candidates
        )
        return [
            regression_metrics(prediction_df, [], label).first()
            for prediction_df in predictions
        ]

    fold_metrics = []
    for fold_batch in batched(
        range(1, folds + 1), max(1, ROWS_AT_ONCE // max(1, sample_stats["rows"]))
    ):
        fold_metrics += run_concurrently(
            samples.sparkSession, *(partial(evaluate_fold, fold) for fold in fold_batch)
        )
    scores = [
        [metrics.r2 for metrics in candidate_metrics]
        for candidate_metrics in zip(*fold_metrics, strict=True)
    ]
    means = [
        fmean(valid) if (valid := [r2 for r2 in cv_scores if r2 is not None]) else None
        for cv_scores in scores
    ]
    best_index = int(
        np.argmax([-math.inf if mean is None else round(mean, 6) for mean in means])
    )
    model = (
        candidates[best_index]
        .pipeline(features, label)
        .fit(repartition_deterministically(samples, key))
    )
    return SelectionResult(
        [metrics[0].samples for metrics in fold_metrics],
        scores,
        means,
        best_index,
        model,
    )
