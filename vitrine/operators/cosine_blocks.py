"""Executor-side routines for the cosine index: scoring a batch of queries against one block of items.

A vector is a list of terms, ordered rarest first. Each term has a ``token``, a ``weight`` and a ``matched`` weight,
which replaces ``weight`` when the other vector also contains the token.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Scores count as tied when they agree to this many decimals.
SCORE_DECIMALS = 6

_TOKENS_PER_PRODUCT = 2048


class Terms(NamedTuple):
    """The terms of ``count`` vectors, flattened into parallel arrays. ``owners`` holds each term's vector index."""

    count: int
    owners: np.ndarray
    tokens: np.ndarray
    weights: np.ndarray
    matched: np.ndarray

    @classmethod
    def of(cls, rows: pa.StructArray) -> Terms:
        """Flatten the ``terms`` field of query or item rows."""
        term_lists = rows.field("terms")
        vector_indices = np.repeat(
            np.arange(len(rows)), pc.list_value_length(term_lists).to_numpy()
        )
        fields = (
            term_lists.flatten().field(name).to_numpy()
            for name in ("token", "weight", "matched")
        )
        return cls(len(rows), vector_indices, *fields)

    def reach(self, weights: np.ndarray) -> np.ndarray:
        """Return each term's suffix norm: the L2 norm from that term onward over the full vector's, rounded up."""
        squared_norms = np.bincount(self.owners, weights**2, self.count)[self.owners]
        ratios = np.divide(
            weights**2,
            squared_norms,
            out=np.zeros(len(squared_norms)),
            where=squared_norms > 0,
        )
        cumsum = np.cumsum(ratios)
        return np.sqrt(
            cumsum[np.searchsorted(self.owners, self.owners, "right") - 1]
            - cumsum
            + ratios
            + 1e-10
        )


def cosine_similarities(queries: Terms, items: Terms) -> np.ndarray:
    """Compute the cosine similarity of every query-item pair, returning 0 where either is a zero vector."""
    shared_tokens = pa.array(np.intersect1d(queries.tokens, items.tokens))
    dot_products = np.zeros((queries.count, items.count))
    squared_norms = (
        np.bincount(items.owners, items.weights**2, items.count) + dot_products
    )
    for start in range(0, len(shared_tokens), _TOKENS_PER_PRODUCT):
        tokens = shared_tokens[start : start + _TOKENS_PER_PRODUCT]
        query_weights, query_mask = _to_dense(
            queries, tokens, queries.matched, np.ones(len(queries.tokens))
        )
        item_weights, norm_corrections = _to_dense(
            items, tokens, items.matched, items.weights**2 - items.matched**2
        )
        dot_products += query_weights @ item_weights.T
        if norm_corrections.any():
            squared_norms -= query_mask @ norm_corrections.T
    squared_norms *= np.bincount(queries.owners, queries.matched**2, queries.count)[
        :, None
    ]
    return np.divide(
        dot_products,
        np.sqrt(np.abs(squared_norms)),
        out=dot_products,
        where=dot_products > 0,
    )


def _to_dense(terms: Terms, tokens: pa.Array, *values: np.ndarray) -> np.ndarray:
    columns = pc.index_in(pa.array(terms.tokens), tokens).fill_null(-1).to_numpy()
    matrices = np.zeros((len(values), terms.count, len(tokens)))
    is_present = columns >= 0
    matrices[:, terms.owners[is_present], columns[is_present]] = np.array(values)[
        :, is_present
    ]
    return matrices


def levels(scores: np.ndarray) -> np.ndarray:
    """Quantize scores for comparison, rounding to integers in units of ``10**-SCORE_DECIMALS``."""
    return np.floor(scores * 10**SCORE_DECIMALS + 0.5).astype(np.int64)


def top_k_columns(costs: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of up to ``k`` lowest-cost columns per row, in no particular order."""
    return np.argpartition(costs, min(k, costs.shape[1]) - 1, axis=1)[:, :k]


def capped_top_k_columns(
    costs: np.ndarray, categories: np.ndarray, caps: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of up to ``k`` lowest-cost columns per row, subject to per-category caps."""
    by_category = (
        np.flatnonzero(categories == category) for category in np.unique(categories)
    )
    eligible = np.hstack(
        [
            columns[top_k_columns(costs[:, columns], caps[columns[0]])]
            for columns in by_category
        ]
    )
    return np.take_along_axis(
        eligible, top_k_columns(np.take_along_axis(costs, eligible, axis=1), k), axis=1
    )
