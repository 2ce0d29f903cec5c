"""Metrics for evaluating a numeric ``prediction`` against an integer label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, rint


def grade(prediction: Column | str = "prediction") -> Column:
    """Round the prediction to the nearest integer, rounding half to even."""
    return rint(prediction)


def regression_metrics(
    predictions: DataFrame, group_cols: Sequence[str], label: str
) -> DataFrame:
    """Compute per-group ``samples``, ``mae``, ``mse``, ``r2``, and ``hits`` and ``accuracy`` of rounded predictions."""
    error = col("prediction") - col(label)
    return (
        predictions.groupBy(*group_cols)
        .agg(
            count("*").alias("samples"),
            count_if(grade() == col(label)).alias("hits"),
            avg(F.abs(error)).alias("mae"),
            avg(error * error).alias("mse"),
            expr(
                f"if(min({label}) < max({label}), var_pop({label}), NULL) AS variance"
            ),
        )
        .selectExpr(
            *group_cols,
            "samples",
            "hits",
            "hits / samples AS accuracy",
            "mae",
            "mse",
            "1 - mse / variance AS r2",
        )
    )
