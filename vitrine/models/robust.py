"""Least absolute deviations regression using iteratively reweighted least squares (IRLS)."""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping
from dataclasses import replace
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from vitrine.models.linear import (
    Features,
    LinearModel,
    feature_columns,
    fit_linear,
    symmetric_from_upper,
)

# Absolute residuals are floored at this fraction of the mean absolute error to keep sample weights finite.
_SMOOTHING = 0.01


def _vector_lookup_sql(vectors: Mapping[str, np.ndarray], width: int) -> str:
    """Return SQL to look up a vector by ``kind``. Spark doesn't inline map literals, so passes reuse generated code."""

    def to_array_sql(vector: np.ndarray) -> str:
        return (
            "array("
            + ", ".join(
                f"{value!r}D"
                for value in np.pad(vector, (0, width - len(vector))).tolist()
            )
            + ")"
        )

    return (
        "map("
        + ", ".join(
            f"'{kind}', {to_array_sql(vector)}" for kind, vector in vectors.items()
        )
        + ")[kind]"
    )


def _build_design_matrix(
    samples: DataFrame,
    features: Features,
    label: str,
    models: Mapping[str, LinearModel],
) -> DataFrame:
    """Select ``kind``, the intercept column ``z0``, standardised features ``z1``, ``z2``, ... and the label ``y``."""
    width = max(map(len, features.values()))
    means = _vector_lookup_sql(
        {kind: model.mean for kind, model in models.items()}, width
    )
    scales = _vector_lookup_sql(
        {kind: model.deviation for kind, model in models.items()}, width
    )
    scaled_exprs = [
        f"coalesce(try_divide(x{i} - {means}[{i}], {scales}[{i}]), 0D) AS z{i + 1}"
        for i in range(width)
    ]
    inputs = samples.selectExpr(
        "kind", *feature_columns(features), f"double({label}) AS y"
    )
    return inputs.selectExpr("kind", "1D AS z0", *scaled_exprs, "y")


def _irls_step(
    design_matrix: DataFrame,
    models: Mapping[str, LinearModel],
    residual_floors: Mapping[str, float],
) -> Iterator[tuple[str, float, LinearModel]]:
    """Yield each kind, its current MAE and a model refitted with rows weighted by inverse absolute residual."""
    value_cols = design_matrix.columns[1:]
    num_terms = len(value_cols) - 1
    coefs_sql = _vector_lookup_sql(
        {
            kind: np.append(model.intercept, model.weights)
            for kind, model in models.items()
        },
        num_terms,
    )
    floor_sql = _vector_lookup_sql(
        {kind: np.array([value]) for kind, value in residual_floors.items()}, 1
    )
    prediction_sql = " + ".join(f"z{i} * coefficients[{i}]" for i in range(num_terms))
    products_sql = ", ".join(
        f"sum({a} * {b} * weight)"
        for a, b in combinations_with_replacement(value_cols, 2)
    )
    summaries = (
        design_matrix.selectExpr("*", f"{coefs_sql} AS coefficients")
        .selectExpr("*", f"abs(y - ({prediction_sql})) AS error")
        .selectExpr("*", f"1 / greatest(error, {floor_sql}[0]) AS weight")
        .groupBy("kind")
        .agg(avg("error"), expr(f"array({products_sql}) AS products"))
    )
    for kind, mae, upper in summaries.collect():
        gram, model = symmetric_from_upper(upper, len(value_cols)), models[kind]
        intercept, *weights = np.linalg.lstsq(
            gram[:-1, :-1], gram[:-1, -1], rcond=1e-12
        )[0].tolist()
        yield kind, mae, replace(
            model, intercept=intercept, weights=np.array(weights[: len(model.features)])
        )


def fit_least_absolute(
    samples: DataFrame,
    features: Features,
    label: str,
    tolerance: float = 1e-4,
    max_passes: int = 100,
) -> dict[str, LinearModel]:
    """Fit a least absolute deviations model per kind, which is robust to label outliers.

    Each pass over the complete ``samples`` is one aggregation for all kinds. The fit converges when no kind's relative
    improvement in MAE exceeds ``tolerance``. A warning is issued if it does not converge within ``max_passes``.
    """
    models = fit_linear(samples, features, label)
    if not models:
        return models
    design_matrix = _build_design_matrix(samples, features, label, models)
    best_models = dict(models)
    best_maes = dict.fromkeys(models, np.inf)
    residual_floors = dict.fromkeys(models, _SMOOTHING)
    for _ in range(max_passes):
        improved = False
        for kind, mae, refitted in _irls_step(
            design_matrix, dict(models), dict(residual_floors)
        ):
            improved |= mae < best_maes[kind] * (1 - tolerance)
            if mae < best_maes[kind]:
                best_models[kind], best_maes[kind] = models[kind], mae
            models[kind], residual_floors[kind] = refitted, max(mae * _SMOOTHING, 1e-9)
        if not improved:
            return best_models
    warnings.warn(
        f"the fit was still improving after {max_passes} passes",
        RuntimeWarning,
        stacklevel=2,
    )
    return best_models
