"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Trees are complete and use a binary heap layout: node ``i`` has children ``2i + 1`` and ``2i + 2``, and a row goes
right if its feature value exceeds the node's threshold. Unsplit nodes have an infinite threshold. Growing a tree only
requires sums per node, feature and bin, so the training data can be in either NumPy or Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np


class BoostingSettings(NamedTuple):
    """Hyperparameters for model size and regularization."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_gain: float = 0.1
    min_child_weight: float = 0.2
    """The minimum sum of Hessians, ``p * (1 - p)``, required in a child node."""


class Tree(NamedTuple):
    """A decision tree. A tree of depth ``d`` has ``2 ** d`` leaves and ``2 ** d - 1`` internal nodes."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray


class BoostedTrees(NamedTuple):
    """A tree ensemble: the initial log-odds and the :class:`Tree` arrays, stacked with one row per tree."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def of(cls, bias: float, trees: Sequence[Tree]) -> BoostedTrees:
        """Build an ensemble by stacking trees of equal depth."""
        return cls(
            bias,
            *(np.array(field) for field in zip(*(trees or [_stump()]), strict=True)),
        )

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of a feature matrix."""
        leaf_ids = leaf_indices(self.features, self.thresholds, rows)
        return logistic(
            self.bias + self.leaves[np.arange(len(self.leaves)), leaf_ids].sum(axis=1)
        )


def _stump() -> Tree:
    return Tree(np.zeros(0, np.int64), np.zeros(0), np.zeros(1))


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 * (1 + np.tanh(log_odds / 2))


def prior_log_odds(num_positives: float, num_rows: float) -> float:
    """Return the positive-class log-odds, smoothed to stay finite for single-class or empty input."""
    return float(np.log((num_positives + 0.5) / (num_rows - num_positives + 0.5)))


def leaf_indices(
    features: np.ndarray, thresholds: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return each row's leaf index in each tree. Traversal is vectorized over rows and trees, one level per step."""
    trees = np.arange(len(features))
    num_internal_nodes = features.shape[1]
    nodes = np.zeros((len(rows), len(trees)), np.int64)
    for _ in range(num_internal_nodes.bit_length()):
        nodes = (
            2 * nodes
            + 1
            + (
                np.take_along_axis(rows, features[trees, nodes], axis=1)
                > thresholds[trees, nodes]
            )
        )
    return nodes - num_internal_nodes


def grow_tree(
    compute_histograms: Callable[[Tree], np.ndarray], settings: BoostingSettings
) -> Tree:
    """Grow a tree level by level, using bin indices as thresholds.

    ``compute_histograms`` takes the current tree and returns the residual sums and weight sums, each indexed by leaf,
    feature and bin. Ties between splits go to the lowest feature and bin index.
    """
    tree, growing = _stump(), True
    for _ in range(settings.depth):
        width = len(tree.leaves)
        features = np.zeros(width, np.int64)
        thresholds = np.full(width, np.inf)
        leaves = np.repeat(tree.leaves, 2)
        if growing:
            left = compute_histograms(tree).cumsum(axis=-1)
            total = np.broadcast_to(left[..., -1:], left.shape)
            residuals, weights = np.stack([left, total - left, total], axis=1).reshape(
                2, 3, width, -1
            )
            values = residuals / (weights + settings.l2)
            gains = np.tensordot([1, 1, -1], residuals * values, 1)
            gains[weights[:2].min(axis=0) < settings.min_child_weight] = 0
            # Floating-point sums depend on row order, so use a tolerance to keep tie-breaking deterministic.
            best = (gains >= gains.max(axis=1, keepdims=True) * (1 - 1e-9)).argmax(
                axis=1
            )
            split_mask = gains[np.arange(width), best] > settings.min_gain
            updates = settings.learning_rate * values[:, np.arange(width), best]
            features, bins = np.divmod(best, left.shape[-1])
            thresholds = np.where(split_mask, bins, np.inf)
            leaves = np.where(split_mask, updates[:2], updates[2]).T.ravel()
            growing = split_mask.any()
        tree = Tree(
            np.append(tree.features, features),
            np.append(tree.thresholds, thresholds),
            leaves,
        )
    return tree


def _bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return upper edges of quantile bins, each moved to the midpoint of the widest nearby gap. The last is infinite."""
    sorted_values = np.sort(values)
    gaps = np.diff(sorted_values)
    widest = [
        part[gaps[part].argmax()]
        for part in np.array_split(np.arange(len(gaps)), bins - 1)
        if gaps[part].any()
    ]
    return np.concatenate(
        [sorted_values[widest] + gaps[widest] / 2, np.full(bins - len(widest), np.inf)]
    )


def fit_boosted_trees(
    rows: np.ndarray, labels: np.ndarray, settings: BoostingSettings
) -> BoostedTrees:
    """Fit a model to 0/1 ``labels`` by minimizing log loss on an in-memory matrix of finite feature values."""
    edges = np.array([_bin_edges(column, settings.bins) for column in rows.T])
    binned = np.stack(
        [
            np.searchsorted(edge, column)
            for edge, column in zip(edges, rows.T, strict=True)
        ],
        axis=1,
    )
    feature_bin_ids = binned + settings.bins * np.arange(len(edges))
    bias = prior_log_odds(labels.sum(), len(labels))
    log_odds, trees = np.full(len(rows), bias), []

    def assign_leaves(tree: Tree) -> np.ndarray:
        return leaf_indices(tree.features[None], tree.thresholds[None], binned)

    def compute_histograms(tree: Tree) -> np.ndarray:
        p = logistic(log_odds)
        size = len(tree.leaves) * edges.size
        flat_indices = (assign_leaves(tree) * edges.size + feature_bin_ids).ravel()
        sums = [
            np.bincount(flat_indices, np.repeat(stat, len(edges)), size)
            for stat in (labels - p, p * (1 - p))
        ]
        return np.array(sums, float).reshape(2, -1, *edges.shape)

    for _ in range(settings.trees):
        tree = grow_tree(compute_histograms, settings)
        log_odds += tree.leaves[assign_leaves(tree)[:, 0]]
        bins = np.minimum(tree.thresholds, settings.bins - 1).astype(np.int64)
        trees.append(tree._replace(thresholds=edges[tree.features, bins]))
    return BoostedTrees.of(bias, trees)
