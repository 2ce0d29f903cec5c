"""Random forest regression with MLlib."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf

from vitrine.functions.randomness import DEFAULT_SEED
from vitrine.operators.layout import get_shuffle_partitions
from vitrine.workspace import check_safe_to_overwrite, resolve_job_folder

# Each task shuffles a histogram for every node of every tree, which far outweighs the data in a small partition.
_MIN_ROWS_PER_TASK = 5000


def _assemble_features(samples: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        samples
    )


def repartition_deterministically(samples: DataFrame, key: str) -> DataFrame:
    """Repartition and sort by ``key``. MLlib samples by partition and row position, so this makes fits reproducible."""
    n_partitions = min(
        get_shuffle_partitions(samples.sparkSession),
        samples.count() // _MIN_ROWS_PER_TASK + 1,
    )
    return samples.repartition(n_partitions, key).sortWithinPartitions(key)


def forest_regressor(
    trees: int = 100, max_depth: int = 5, seed: int = DEFAULT_SEED
) -> RandomForestRegressor:
    """Build a random forest regressor that considers all features at each split, with at least five samples per leaf.

    Node ids are cached between levels to avoid traversing every tree from the root for each sample.
    """
    return RandomForestRegressor(
        numTrees=trees,
        maxDepth=max_depth,
        minInstancesPerNode=5,
        featureSubsetStrategy="all",
        seed=seed,
    ).setCacheNodeIds(True)


class Trees(NamedTuple):
    """The nodes of a fitted forest as flat arrays, ordered by tree. A leaf's child indices point to itself.

    :func:`forest_regressor` uses no randomness after bootstrap sampling, so truncating its trees gives exactly the
    trees it would fit with a smaller ``max_depth``.
    """

    roots: np.ndarray
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    mean: np.ndarray

    @classmethod
    def of(cls, spark: SparkSession, model: RandomForestRegressionModel) -> Trees:
        """Read the nodes from a saved copy of the model, the only place MLlib exposes the means of internal nodes."""
        path = f"{resolve_job_folder(spark, 'trees')}/model"
        model.save(path)
        fields = ["id", "leftChild", "rightChild", "split.featureIndex", "prediction"]
        nodes = spark.read.parquet(f"{path}/data").selectExpr(
            "treeID",
            *(f"nodeData.{name}" for name in fields),
            "get(nodeData.split.leftCategoriesOrThreshold, 0)",
        )
        sorted_nodes = nodes.toArrow().sort_by(
            [("treeID", "ascending"), ("id", "ascending")]
        )
        _, ids, left, right, feature, mean, threshold = (
            column.to_numpy() for column in sorted_nodes.columns
        )
        indices = np.arange(len(ids))
        children = (
            np.where(child < 0, indices, indices - ids + child)
            for child in (left, right)
        )
        return cls(indices[ids == 0], *children, feature.clip(0), threshold, mean)

    def prediction(self, features: Sequence[str], max_depth: int) -> Column:
        """Return a column of the forest's predictions with its trees truncated at ``max_depth``."""

        def predict(*columns: pd.Series) -> pd.Series:
            values = np.array(columns, dtype=float)
            row_indices = np.arange(len(columns[0]))
            total = 0.0
            for root in self.roots:
                nodes = np.full(len(row_indices), root)
                for _ in range(max_depth):
                    goes_left = (
                        values[self.feature[nodes], row_indices]
                        <= self.threshold[nodes]
                    )
                    nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
                total = total + self.mean[nodes]
            return pd.Series(total / len(self.roots))

        return pandas_udf(predict, "double")(*features)


def fit_forest(
    samples: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    path: str,
    trees: int = 100,
    max_depth: int = 5,
    seed: int = DEFAULT_SEED,
) -> None:
    """Fit a random forest on samples with no missing values and save it to ``path``."""
    check_safe_to_overwrite(samples.sparkSession, path)
    regressor = forest_regressor(trees, max_depth, seed).setLabelCol(label)
    regressor.fit(
        _assemble_features(repartition_deterministically(samples, key), features)
    ).write().overwrite().save(path)


def predict_with_forest(
    samples: DataFrame, features: Sequence[str], path: str
) -> DataFrame:
    """Add a ``prediction`` column using the forest saved at ``path``."""
    return (
        RandomForestRegressionModel.load(path)
        .transform(_assemble_features(samples, features))
        .drop("features")
    )
