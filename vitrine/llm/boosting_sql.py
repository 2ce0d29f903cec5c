"""Train and score boosted trees in pure Spark SQL, using aggregations for histograms and expressions for trees."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, expr, posexplode

from vitrine.llm.boosting import (
    BoostedTrees,
    BoostingSettings,
    Tree,
    grow_tree,
    prior_log_odds,
)
from vitrine.llm.frames import checkpoint_with_metrics

_HISTOGRAM_CELLS_PER_TASK = 200_000


def _tree_sql(tree: Tree, feature_cols: Sequence[str], node: int = 0) -> str:
    if node >= len(tree.features):
        return f"{float(tree.leaves[node - len(tree.features)])!r}D"
    left = _tree_sql(tree, feature_cols, 2 * node + 1)
    if math.isinf(tree.thresholds[node]):
        return left
    right = _tree_sql(tree, feature_cols, 2 * node + 2)
    return f"if({feature_cols[tree.features[node]]} > {float(tree.thresholds[node])!r}D, {right}, {left})"


def probability(model: BoostedTrees, feature_cols: Sequence[str]) -> Column:
    """Build an expression over ``feature_cols`` for the model's positive-class probability."""
    tree_exprs = (
        _tree_sql(Tree(*fields), feature_cols)
        for fields in zip(*model[1:], strict=True)
    )
    return expr(f"1 / (1 + exp(-({model.bias!r}D + {' + '.join(tree_exprs)})))")


def fit_on_dataframe(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    settings: BoostingSettings,
) -> BoostedTrees:
    """Fit on all rows. ``feature_cols`` must hold bin indices below ``settings.bins``; ``label_col`` must be boolean.

    Rows with identical bins are pre-aggregated into counts. Each tree level then takes one aggregation over those
    counts, and only its histogram (at most leaves * features * bins entries) is collected to the driver.
    """
    bin_counts, totals = checkpoint_with_metrics(
        df.groupBy(*feature_cols).agg(
            count("*").alias("n"), count_if(label_col).alias("positives")
        ),
        cells=count("*"),
        rows=F.sum("n"),
        positives=F.sum("positives"),
    )
    bias = prior_log_odds(totals["positives"] or 0, totals["rows"] or 0)
    trees = []
    bin_counts = bin_counts.coalesce(totals["cells"] // _HISTOGRAM_CELLS_PER_TASK + 1)

    def compute_histograms(tree: Tree) -> np.ndarray:
        leaf = expr(
            _tree_sql(tree._replace(leaves=np.arange(len(tree.leaves))), feature_cols)
        ).cast("int")
        histogram = (
            bin_counts.withColumns(
                {
                    "leaf": leaf,
                    "p": probability(BoostedTrees.of(bias, trees), feature_cols),
                }
            )
            .select(
                "leaf",
                "p",
                "n",
                "positives",
                posexplode(array(*feature_cols)).alias("feature", "bin"),
            )
            .groupBy("leaf", "feature", "bin")
            .agg(
                expr("sum(positives - n * p) AS residual"),
                expr("sum(n * p * (1 - p)) AS weight"),
            )
        )
        sums = np.zeros((2, len(tree.leaves), len(feature_cols), settings.bins))
        for row in histogram.collect():
            sums[:, row.leaf, row.feature, row.bin] = row.residual, row.weight
        return sums

    while len(trees) < settings.trees and not (
        trees and math.isinf(trees[-1].thresholds[0])
    ):
        trees.append(grow_tree(compute_histograms, settings))
    return BoostedTrees.of(bias, trees)
