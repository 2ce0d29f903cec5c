"""Linear models fitted in a single pass over the data.

Least squares, ridge regression, gradient descent and validation errors all depend on the rows only through their
means and covariances. Spark aggregates these sufficient statistics per group. The rest is linear algebra on a matrix
with one row per feature, regardless of the number of groups, folds, penalties or steps.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from vitrine.operators.statistics import nullify_non_finite
from vitrine.sources.sinks import PARQUET, save_table
from vitrine.sources.tables import rows_to_dataframe

Features = Mapping[str, Sequence[str]]

MODEL_SCHEMA = "kind string, term string, mean double, deviation double, weight double, train_rows bigint"
INTERCEPT = "intercept"

# Relative singular value cutoff below which the standardised features are treated as exactly collinear.
_RANK_TOLERANCE = 1e-11


def filter_complete_samples(df: DataFrame, features: Features, label: str) -> DataFrame:
    """Keep rows with a non-null label and finite values for all features of their ``kind``."""
    cases = " ".join(
        f"WHEN '{kind}' THEN {' AND '.join(f'{name} IS NOT NULL' for name in (*names, label))}"
        for kind, names in features.items()
    )
    feature_cols = {name for names in features.values() for name in names}
    return nullify_non_finite(df, sorted(feature_cols)).filter(f"CASE kind {cases} END")


@dataclass(frozen=True)
class Moments:
    """Row count, means, scatter matrix, minima and maxima of the features and the label, with the label last."""

    features: tuple[str, ...]
    rows: int
    mean: np.ndarray
    scatter: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        total_rows = self.rows + other.rows
        mean_delta = other.mean - self.mean
        return Moments(
            self.features,
            total_rows,
            self.mean + mean_delta * other.rows / total_rows,
            self.scatter
            + other.scatter
            + np.outer(mean_delta, mean_delta) * (self.rows * other.rows / total_rows),
            np.minimum(self.lowest, other.lowest),
            np.maximum(self.highest, other.highest),
        )

    @property
    def deviation(self) -> np.ndarray:
        """Population standard deviations, exactly 0 for constant columns."""
        return np.where(
            self.lowest < self.highest,
            np.sqrt(np.abs(self.scatter.diagonal()) / self.rows),
            0.0,
        )

    def standardised(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the covariance matrix of the standardised features and their covariances with the label."""
        scale = _safe_reciprocal(self.deviation[:-1])
        covariance = self.scatter / self.rows
        return (
            covariance[:-1, :-1] * np.outer(scale, scale),
            covariance[:-1, -1] * scale,
        )

    def model(self, weights: np.ndarray, intercept: float) -> LinearModel:
        """Build a model from standardised weights, using these moments for feature scaling."""
        return LinearModel(
            self.features,
            self.mean[:-1],
            self.deviation[:-1],
            weights,
            float(intercept),
            self.rows,
        )


def _safe_reciprocal(values: np.ndarray) -> np.ndarray:
    return np.divide(1.0, values, out=np.zeros_like(values), where=values > 0)


@dataclass(frozen=True)
class LinearModel:
    """A linear model on standardised features, with the scaling parameters used in training."""

    features: tuple[str, ...]
    mean: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray
    intercept: float
    train_rows: int

    @property
    def slopes(self) -> np.ndarray:
        """The coefficients for the unscaled features."""
        return self.weights * _safe_reciprocal(self.deviation)

    @property
    def offset(self) -> float:
        """The intercept for the unscaled features, to be used with :attr:`slopes`."""
        return float(self.intercept - self.slopes @ self.mean)

    @property
    def weight_norm(self) -> float:
        """The L2 norm of the standardised weights."""
        return float(np.linalg.norm(self.weights))

    @property
    def formula(self) -> str:
        """The SQL expression that computes the prediction from the unscaled features."""
        terms = zip(
            self.features, self.mean.tolist(), self.slopes.tolist(), strict=True
        )
        products = (f"({name} - {mean!r}D) * {slope!r}D" for name, mean, slope in terms)
        return " + ".join([f"{self.intercept!r}D", *products])

    def mean_squared_error(self, moments: Moments) -> float:
        """Return the mean squared error on the rows summarised by ``moments``."""
        residual_coefs = np.append(self.slopes, -1.0)
        bias = (
            self.intercept
            + self.slopes @ (moments.mean[:-1] - self.mean)
            - moments.mean[-1]
        )
        return float(
            max(residual_coefs @ moments.scatter @ residual_coefs / moments.rows, 0.0)
            + bias**2
        )

    def r_squared(self, moments: Moments) -> float | None:
        """Return the coefficient of determination, or None if the label is constant."""
        variance = float(moments.deviation[-1] ** 2)
        return 1.0 - self.mean_squared_error(moments) / variance if variance else None


def feature_columns(features: Features) -> list[str]:
    """Return SQL expressions that map each kind's features to columns ``x0``, ``x1``, ..., padding with 0."""
    width = max(map(len, features.values()))
    cases = [
        " ".join(
            f"WHEN '{kind}' THEN {names[i]}"
            for kind, names in features.items()
            if i < len(names)
        )
        for i in range(width)
    ]
    return [
        f"double(CASE kind {case} ELSE 0 END) AS x{i}" for i, case in enumerate(cases)
    ]


def symmetric_from_upper(upper: Sequence[float], size: int) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle, given in row-major order."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper
    return matrix + np.triu(matrix, 1).T


def collect_moments(
    samples: DataFrame, features: Features, label: str, extra_keys: Sequence[str] = ()
) -> dict[Any, Moments]:
    """Collect moments of complete samples, keyed by ``kind`` or a tuple of it and low-cardinality ``extra_keys``."""
    inputs = samples.selectExpr(
        "kind", *extra_keys, *feature_columns(features), f"double({label}) AS y"
    )
    value_cols = inputs.columns[1 + len(extra_keys) :]
    # Sums and variances need smaller buffers than means and covariances, keeping the aggregate in whole-stage codegen.
    covariances_sql = ", ".join(
        f"var_pop({a})" if a == b else f"covar_pop({a}, {b})"
        for a, b in combinations_with_replacement(value_cols, 2)
    )
    summaries = inputs.groupBy("kind", *extra_keys).agg(
        expr("count(*) AS n"),
        expr(f"array({covariances_sql}) AS covariances"),
        *(
            expr(
                f"array({', '.join(f'{stat}({name})' for name in value_cols)}) AS {stat}"
            )
            for stat in ("sum", "min", "max")
        ),
    )
    moments = {}
    for row in summaries.collect():
        indices = [*range(len(features[row.kind])), -1]
        scatter = (
            symmetric_from_upper(row.covariances, len(value_cols))[
                np.ix_(indices, indices)
            ]
            * row.n
        )
        sums, minima, maxima = (
            np.array(row[stat])[indices] for stat in ("sum", "min", "max")
        )
        key = tuple(row[: 1 + len(extra_keys)]) if extra_keys else row.kind
        moments[key] = Moments(
            tuple(features[row.kind]),
            row.n,
            (sums / row.n).clip(minima, maxima),
            scatter,
            minima,
            maxima,
        )
    return moments


def least_squares(moments: Moments, penalty: float = 0.0) -> LinearModel:
    """Minimise the sum of squared errors plus ``penalty`` times the squared weights, using the minimum-norm fit."""
    gram, target = moments.standardised()
    weights = (
        np.linalg.pinv(
            gram + np.eye(len(gram)) * penalty / moments.rows,
            _RANK_TOLERANCE,
            hermitian=True,
        )
        @ target
    )
    return moments.model(weights, moments.mean[-1])


def fit_linear(
    samples: DataFrame, features: Features, label: str
) -> dict[str, LinearModel]:
    """Standardise complete samples and fit a least squares model for each kind present."""
    return {
        kind: least_squares(moments)
        for kind, moments in collect_moments(samples, features, label).items()
    }


def gradient_descent(
    moments: Moments, steps: int, rate: float, report_every: int
) -> Iterator[tuple[int, LinearModel]]:
    """Run full-batch gradient descent on the MSE from zero weights, periodically yielding the step and model."""
    gram, target = moments.standardised()
    weights, intercept = np.zeros(len(gram)), 0.0
    for step in range(steps + 1):
        if step % report_every == 0 or step == steps:
            yield step, moments.model(weights, intercept)
        weights = weights - 2 * rate * (gram @ weights - target)
        intercept -= 2 * rate * (intercept - moments.mean[-1])


def collect_folds(
    samples: DataFrame, features: Features, label: str
) -> dict[str, list[Moments]]:
    """Collect the per-fold moments of each kind, ordered by ``fold``."""
    folds: dict[str, list[Moments]] = {}
    for (kind, _), moments in sorted(
        collect_moments(samples, features, label, ["fold"]).items()
    ):
        folds.setdefault(kind, []).append(moments)
    return folds


def merge_moments(partial_moments: Sequence[Moments]) -> Moments:
    """Merge partial moments into the moments of the combined dataset."""
    return reduce(Moments.__add__, partial_moments)


def cross_validate(
    folds: Sequence[Moments], penalty: float = 0.0
) -> tuple[list[float | None], float | None]:
    """Return the validation R squared of each fold and the mean of the scores that are not None."""
    scores = [
        least_squares(merge_moments([*folds[:i], *folds[i + 1 :]]), penalty).r_squared(
            fold
        )
        for i, fold in enumerate(folds)
    ]
    valid_scores = [score for score in scores if score is not None]
    return scores, sum(valid_scores) / len(valid_scores) if valid_scores else None


def search_penalties(
    folds: Sequence[Moments], penalties: Sequence[float]
) -> tuple[list[float | None], int]:
    """Return each penalty's cross-validated R squared and the index of the first maximum, to six decimals."""
    scores = [cross_validate(folds, penalty)[1] for penalty in penalties]
    return scores, int(
        np.argmax([-np.inf if score is None else round(score, 6) for score in scores])
    )


def prediction(models: Mapping[str, LinearModel]) -> Column:
    """Return a column that scores each row with the model for its ``kind``, or null if there is none."""
    cases = " ".join(
        f"WHEN '{kind}' THEN {model.formula}" for kind, model in models.items()
    )
    return expr(f"CASE kind {cases} END" if models else "double(NULL)")


def save_models(
    spark: SparkSession, models: Mapping[str, LinearModel], path: str
) -> DataFrame:
    """Write the models as a table with one row per kind and term, and return that table."""
    rows = []
    for kind, model in models.items():
        terms = zip(
            model.features,
            model.mean.tolist(),
            model.deviation.tolist(),
            model.weights.tolist(),
            strict=True,
        )
        rows += [
            (kind, *term, model.train_rows)
            for term in (*terms, (INTERCEPT, None, None, model.intercept))
        ]
    return save_table(rows_to_dataframe(spark, rows, MODEL_SCHEMA).coalesce(1), path)


def load_models(spark: SparkSession, path: str) -> dict[str, LinearModel]:
    """Load the models written by :func:`save_models`."""
    rows = PARQUET.read(spark, path, MODEL_SCHEMA).collect()
    models = {}
    for intercept_row in (row for row in rows if row.term == INTERCEPT):
        terms = [
            row
            for row in rows
            if row.kind == intercept_row.kind and row.term != INTERCEPT
        ]
        mean, stddev, weights = (
            np.array([row[name] for row in terms])
            for name in ("mean", "deviation", "weight")
        )
        models[intercept_row.kind] = LinearModel(
            tuple(row.term for row in terms),
            mean,
            stddev,
            weights,
            intercept_row.weight,
            intercept_row.train_rows,
        )
    return models
