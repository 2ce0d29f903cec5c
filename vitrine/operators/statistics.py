"""Exact descriptive statistics per group, at any scale.

Spark's ``percentile`` keeps all of a group's distinct values in one task's memory. This module computes value counts
first and ranks them across many tasks, so it scales to large groups and heavily tied values.
Null, NaN and infinite values are treated as missing throughout.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    expr,
    percentile_approx,
    row_number,
    when,
)

from vitrine.functions.text import finite_or_null
from vitrine.operators.layout import prepare_lookup, widen
from vitrine.operators.ranking import running_total
from vitrine.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Densities below this are reported as 0.
DENSITY_FLOOR = 1e-12
# Kernel contributions below this cannot change a reported density in double precision.
_NEGLIGIBLE_DENSITY = 1e-30


def nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinite values with null."""
    types = dict(df.dtypes)
    return df.withColumns(
        {
            name: finite_or_null(col(name))
            for name in columns
            if types[name] in ("float", "double")
        }
    )


def unpivot_values(
    df: DataFrame, id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value`` rows, with null for missing values."""
    doubles = df.selectExpr(
        *id_columns, *(f"double({name}) AS {name}" for name in columns)
    )
    return doubles.unpivot(
        list(id_columns), list(columns), "column_name", "value"
    ).withColumn("value", finite_or_null(col("value")))


def _count_values(values: DataFrame, by: str) -> DataFrame:
    return (
        values.groupBy(by, "column_name", "value")
        .agg(count("*").alias("n"))
        .filter("value IS NOT NULL")
    )


def _pivot_summary(
    summary: DataFrame, by: str, columns: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Pivot a summary with one row per ``column_name`` into ``<column>_<measure>`` columns."""
    aggregations = (
        f"max(if(column_name = '{name}', {measure}, NULL)) AS {name}_{measure}"
        for name in columns
        for measure in measures
    )
    return summary.groupBy(by).agg(*map(expr, aggregations))


def compute_quantiles(
    values: DataFrame, by: str, probabilities: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles from the output of :func:`unpivot_values`.

    Returns one quantile column per name in ``probabilities``.
    """

    def build_quantile(name: str, probability: float) -> Column:
        position = f"{probability!r}D * (total - 1)"
        lower, upper = (
            f"max(if(before <= {round_fn}({position}), value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return expr(
            f"{lower} + ({upper} - {lower}) * max({position} - floor({position})) AS {name}"
        )

    ranked = running_total(
        _count_values(values, by), "n", ["value"], by=[by, "column_name"]
    )
    return ranked.groupBy(by, "column_name").agg(
        *(build_quantile(*entry) for entry in probabilities.items())
    )


def describe(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Compute each column's counts, mean, sample standard deviation, min, max and exact quartiles."""
    values = unpivot_values(df, [by], columns)
    moments = values.groupBy(by, "column_name").agg(
        expr("count(value) AS n"),
        expr("count_if(value IS NULL) AS missing"),
        expr("avg(value) AS mean"),
        expr("stddev_samp(value) AS std"),
        expr("min(value) AS min"),
        expr("max(value) AS max"),
    )
    summary = moments.join(compute_quantiles(values, by), [by, "column_name"], "left")
    return summary.select(
        by, "column_name", "n", "missing", "mean", "std", "min", *QUARTILES, "max"
    )


def compute_median_deviations(
    df: DataFrame, key: str, by: str, columns: Sequence[str]
) -> DataFrame:
    """Compute each row's absolute deviation from its group's median as ``<column>_dev``."""
    medians = _pivot_summary(
        compute_quantiles(unpivot_values(df, [by], columns), by, {"median": 0.5}),
        by,
        columns,
        ["median"],
    )
    joined = nullify_non_finite(df, columns).join(prepare_lookup(medians), by, "left")
    return joined.selectExpr(
        key,
        by,
        *(f"round(abs({name} - {name}_median), 9) AS {name}_dev" for name in columns),
    )


def with_iqr_bounds(quartiles: DataFrame, factor: float = 1.5) -> DataFrame:
    """Add the outlier bounds ``low`` and ``high``, ``factor`` interquartile ranges (IQR) below Q1 and above Q3.

    Rounding prevents floating-point error from excluding a value that lies exactly on a bound.
    """
    return quartiles.selectExpr(
        "*",
        f"round(q1 - {factor!r}D * (q3 - q1), 9) AS low",
        f"round(q3 + {factor!r}D * (q3 - q1), 9) AS high",
    )


def find_outliers(
    df: DataFrame, key: str, by: str, columns: Sequence[str], iqr_factor: float = 1.5
) -> DataFrame:
    """Return one row per value that lies strictly outside its group's IQR bounds."""
    bounds = with_iqr_bounds(
        compute_quantiles(unpivot_values(df, [by], columns), by), iqr_factor
    ).drop(*QUARTILES)
    with_bounds = unpivot_values(df, [key, by], columns).join(
        prepare_lookup(bounds), [by, "column_name"]
    )
    return with_bounds.filter("value < low OR value > high").select(
        key, "column_name", by, "value", "low", "high"
    )


def approximate_quartiles(
    df: DataFrame, by: str, columns: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Estimate quartiles with a fixed-size sketch and count ``outliers`` exactly against the resulting IQR bounds."""
    values = unpivot_values(df, [by], columns)
    estimates = values.groupBy(by, "column_name").agg(
        percentile_approx("value", list(QUARTILES.values()), accuracy).alias("found")
    )
    quartiles = estimates.selectExpr(
        by,
        "column_name",
        *(f"found[{i}] AS {name}" for i, name in enumerate(QUARTILES)),
    )
    return (
        values.join(prepare_lookup(with_iqr_bounds(quartiles)), [by, "column_name"])
        .groupBy(by, "column_name")
        .agg(
            expr("count(value) AS n"),
            *(F.max(name).alias(name) for name in QUARTILES),
            expr("count_if(value < low OR value > high) AS outliers"),
        )
    )


def validate_samples(
    df: DataFrame,
    key: str,
    by: str,
    label: str,
    measurements: Sequence[str],
    features: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Deduplicate samples and flag invalid ones, keeping each sample's lowest key and its row count as ``copies``.

    ``flaw`` is ``gap`` if the label or one of the group's features is missing, ``outlier`` if a feature lies outside
    the IQR bounds of the complete, deduplicated samples, and null otherwise.
    """
    feature_columns = list(
        dict.fromkeys(name for names in features.values() for name in names)
    )

    def is_feature(name: str) -> Column:
        return col(by).isin(
            *(group for group, names in features.items() if name in names)
        )

    missing_flags = array(
        col(label).isNull(),
        *(is_feature(name) & col(name).isNull() for name in feature_columns),
    )
    deduplicated = materialize(
        nullify_non_finite(df, measurements)
        .groupBy(by, *measurements, label)
        .agg(F.min(key).alias(key), count("*").alias("copies"))
        .withColumn("gap", array_contains(missing_flags, True))
    )
    bounds = _pivot_summary(
        with_iqr_bounds(
            compute_quantiles(
                unpivot_values(deduplicated.filter("NOT gap"), [by], feature_columns),
                by,
            )
        ),
        by,
        feature_columns,
        ["low", "high"],
    )
    outlier_flags = array(
        *(
            is_feature(name) & expr(f"{name} < {name}_low OR {name} > {name}_high")
            for name in feature_columns
        )
    )
    failure_reason = when(col("gap"), "gap").when(
        array_contains(outlier_flags, True), "outlier"
    )
    return deduplicated.join(prepare_lookup(bounds), by, "left").select(
        *df.columns, "copies", failure_reason.alias("flaw")
    )


def compute_correlation_matrix(
    df: DataFrame, by: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair, using rows where both values are present.

    The correlation is null if either column is constant.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    stack_args = ", ".join(
        f"{i}, double({a}), double({b})" for i, (a, b) in enumerate(pairs)
    )
    pair_names = ", ".join(f"array('{a}', '{b}')" for a, b in pairs)
    pearson = "least(1D, greatest(-1D, try_divide(covar_pop(a, b), sqrt(var_pop(a) * var_pop(b)))))"
    return (
        nullify_non_finite(df, columns)
        .selectExpr(by, f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)")
        .selectExpr(
            by, "pair", "if(b IS NULL, NULL, a) AS a", "if(a IS NULL, NULL, b) AS b"
        )
        .groupBy(by, "pair")
        .agg(
            expr("count(a) AS n"),
            expr(
                f"if(min(a) < max(a) AND min(b) < max(b), {pearson}, NULL) AS pearson"
            ),
        )
        .selectExpr("*", f"array({pair_names})[pair] AS names")
        .selectExpr(
            "*", "explode(array_distinct(array(names, reverse(names)))) AS ordered"
        )
        .selectExpr(
            by,
            "ordered[0] AS column_a",
            "ordered[1] AS column_b",
            "n",
            "if(names[0] = names[1], sign(pearson), pearson) AS correlation",
        )
    )


def compute_spearman_correlations(
    df: DataFrame, by: str, columns: Sequence[str], target: str
) -> DataFrame:
    """Compute each column's Spearman correlation with ``target``, ranked in ascending order as ``position``.

    Tied values get their average rank. Ranks are derived from value counts, so individual rows are never sorted.
    """
    group_keys = [by, "column_name"]
    with_target = df.withColumn("target", finite_or_null(col(target).cast("double")))
    joint_counts = materialize(
        unpivot_values(with_target, [by, "target"], columns)
        .groupBy(*group_keys, "value", "target")
        .agg(count("*").alias("n"))
    )
    marginal_counts = (
        joint_counts.dropna(subset=["value", "target"])
        .selectExpr(
            *group_keys,
            "n",
            "stack(2, 'value', value, 'target', target) AS (axis, level)",
        )
        .groupBy(*group_keys, "axis", "level")
        .agg(F.sum("n").alias("n"))
    )
    ranks = prepare_lookup(
        running_total(
            marginal_counts, "n", ["level"], by=[*group_keys, "axis"]
        ).selectExpr(
            *group_keys, "axis", "level", "before + (n - total) / 2 AS centred"
        )
    )
    ranked = joint_counts
    for axis, name in (("value", "x"), ("target", "y")):
        ranked = ranked.join(
            ranks.filter(f"axis = '{axis}'").drop("axis").toDF(*group_keys, axis, name),
            [*group_keys, axis],
            "left",
        )
    correlations = (
        ranked.withColumn("n", expr("if(value IS NULL OR target IS NULL, 0, n)"))
        .groupBy(*group_keys)
        .agg(
            expr("sum(n) AS samples"),
            expr(
                "try_divide(sum(n * x * y), sqrt(sum(n * x * x) * sum(n * y * y))) AS correlation"
            ),
        )
        .withColumnRenamed("samples", "n")
    )
    rank_window = Window.partitionBy(by).orderBy(
        F.round("correlation", 9).asc_nulls_last(), "column_name"
    )
    return correlations.withColumn("position", row_number().over(rank_window))


def estimate_kernel_densities(
    df: DataFrame, by: str, columns: Sequence[str], grid_size: int = 1000
) -> DataFrame:
    """Estimate each column's Gaussian kernel density with Scott's bandwidth, on a grid twice as wide as its range.

    Each distinct value is processed once and contributes only to grid points within the kernel's cutoff radius.
    """
    group_keys = [by, "column_name"]
    values = unpivot_values(df, [by], columns)
    grids = prepare_lookup(
        values.groupBy(*group_keys)
        .agg(
            expr("count(value) AS total"),
            expr("min(value) AS lowest"),
            expr("max(value) - min(value) AS span"),
            expr("stddev_samp(value) * pow(count(value), -0.2D) AS bandwidth"),
        )
        .filter("span > 0")
        .selectExpr(
            "*",
            "lowest - span / 2 AS start",
            f"2 * span / {grid_size - 1} AS spacing",
            f"bandwidth * sqrt(2 * greatest(0D, -ln(bandwidth * {_NEGLIGIBLE_DENSITY!r}D))) AS reach",
        )
    )
    x = f"(start + 2 * span * point / {grid_size - 1})"
    kernel = (
        f"exp(-0.5D * pow(({x} - value) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))"
    )
    first_point = "int(greatest(0, floor((value - reach - start) / spacing)))"
    last_point = f"int(least({grid_size - 1}, ceil((value + reach - start) / spacing)))"
    densities = (
        widen(_count_values(values, by), *group_keys, "value")
        .join(grids, group_keys)
        .selectExpr("*", f"explode(sequence({first_point}, {last_point})) AS point")
        .groupBy(*group_keys, "point")
        .agg(expr(f"sum(n / total * {kernel}) AS density"))
    )
    return (
        grids.selectExpr("*", f"explode(sequence(0, {grid_size - 1})) AS point")
        .join(densities, [*group_keys, "point"], "left")
        .selectExpr(
            *group_keys,
            "point",
            f"round({x}, 9) AS x",
            f"if(density >= {DENSITY_FLOOR!r}D, density, 0D) AS density",
        )
    )
