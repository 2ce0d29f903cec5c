"""A tree-structured conditional random field, with exact marginals by sum-product message passing.

A labelling's score is the sum of unary potentials, linear in each node's features, and pairwise potentials over parent
and child states. Trees are batched into one forest, and all nodes at the same depth are processed in one step.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Approximate variance ``p * (1 - p)`` of a node's state under a fitted model.
_TYPICAL_VARIANCE = 0.02


class Forest:
    """A batch of trees, represented by each node's parent index (-1 for a root) and depth."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray) -> None:
        self.parents, self.depths = parents, depths
        self.roots, *self.levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )

    def subtree_sums(
        self, values: np.ndarray, cut_off: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum ``values`` over each node's subtree. Nodes marked in ``cut_off`` do not propagate to their parents."""
        sums = values.astype(float)
        for level in reversed(self.levels):
            attached = level if cut_off is None else level[~cut_off[level]]
            np.add.at(sums, self.parents[attached], sums[attached])
        return sums

    def path_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` along the path from the root to each node, inclusive."""
        sums = values.astype(float)
        for level in self.levels:
            sums[level] += sums[self.parents[level]]
        return sums

    def nearest_marked(self, is_marked: np.ndarray) -> np.ndarray:
        """Return each node's nearest marked ancestor, including the node itself, or -1 if there is none."""
        nearest = np.where(is_marked, np.arange(len(is_marked)), -1)
        for level in self.levels:
            nearest[level] = np.where(
                is_marked[level], level, nearest[self.parents[level]]
            )
        return nearest


class TreeCrf(NamedTuple):
    """Log-potentials: ``weights`` indexed by (feature, state), and ``transitions`` by (parent state, child state)."""

    weights: np.ndarray
    transitions: np.ndarray


class Beliefs(NamedTuple):
    """The result of sum-product inference."""

    marginals: np.ndarray
    """Marginal state probabilities for each node."""
    pair_counts: np.ndarray
    """Expected edge counts, indexed by (parent state, child state)."""
    log_partition: float


def sum_product(
    forest: Forest, potentials: np.ndarray, transitions: np.ndarray
) -> Beliefs:
    """Run the upward and downward message passes. ``potentials`` holds each node's log-potential per state."""
    inside_scores = potentials.astype(float)
    conditionals = []
    for level in reversed(forest.levels):
        joint = transitions + inside_scores[level, None, :]
        max_scores = joint.max(axis=2, keepdims=True)
        exp_scores = np.exp(joint - max_scores)
        totals = exp_scores.sum(axis=2, keepdims=True)
        np.add.at(
            inside_scores, forest.parents[level], (max_scores + np.log(totals))[..., 0]
        )
        conditionals.append(exp_scores / totals)
    log_partitions = np.logaddexp.reduce(
        inside_scores[forest.roots], axis=1, keepdims=True
    )
    marginals = np.zeros_like(inside_scores)
    pair_counts = np.zeros_like(transitions)
    marginals[forest.roots] = np.exp(inside_scores[forest.roots] - log_partitions)
    for level, conditional in zip(forest.levels, reversed(conditionals), strict=True):
        pair_marginals = marginals[forest.parents[level], :, None] * conditional
        marginals[level] = pair_marginals.sum(axis=1)
        pair_counts += pair_marginals.sum(axis=0)
    return Beliefs(marginals, pair_counts, float(log_partitions.sum()))


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    inverse_hessian: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Run BFGS on a positive convex function until a step's relative improvement is at most ``tolerance``."""
    point = np.zeros(len(inverse_hessian))
    value, gradient = objective(point)
    while True:
        step = -inverse_hessian @ gradient
        while (trial := objective(point + step))[0] > value + 1e-4 * gradient @ step:
            step /= 4
        if value - trial[0] <= tolerance * value:
            return point + step
        gradient_delta = trial[1] - gradient
        scaled_step = step / (step @ gradient_delta)
        implied_step = inverse_hessian @ gradient_delta
        correction = np.outer(
            scaled_step,
            (step + (gradient_delta @ implied_step) * scaled_step) / 2 - implied_step,
        )
        inverse_hessian = inverse_hessian + correction + correction.T
        point, (value, gradient) = point + step, trial


def fit_tree_crf(
    forest: Forest,
    features: np.ndarray,
    labels: np.ndarray,
    n_states: int,
    l2: float = 1.0,
    tolerance: float = 1e-4,
) -> TreeCrf:
    """Maximise the log-likelihood of ``labels`` given the features. Its gradient is observed minus expected counts."""
    has_parent = forest.parents >= 0
    one_hot = np.eye(n_states)[labels]
    pair_counts = one_hot[forest.parents[has_parent]].T @ one_hot[has_parent]
    observed = np.vstack([features.T @ one_hot, pair_counts]).ravel()

    def unpack(parameters: np.ndarray) -> TreeCrf:
        return TreeCrf(*np.split(parameters.reshape(-1, n_states), [-n_states]))

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack(parameters)
        beliefs = sum_product(forest, features @ model.weights, model.transitions)
        expected = np.vstack(
            [features.T @ beliefs.marginals, beliefs.pair_counts]
        ).ravel()
        value = (
            beliefs.log_partition
            - parameters @ observed
            + l2 / 2 * parameters @ parameters
        )
        return value, expected - observed + l2 * parameters

    # Features are strongly correlated, so starting from an approximate Hessian saves most of the iterations.
    curvature = np.diag(
        np.concatenate([np.zeros(features.shape[1]), pair_counts.sum(axis=1)])
    )
    curvature[:-n_states, :-n_states] = features.T @ features
    inverse_hessian = np.linalg.inv(
        _TYPICAL_VARIANCE * curvature + l2 * np.eye(len(curvature))
    )
    return unpack(
        _minimise(loss, np.kron(inverse_hessian, np.eye(n_states)), tolerance)
    )
