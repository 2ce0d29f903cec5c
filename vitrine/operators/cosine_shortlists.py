"""Shortlists: per token subset, the blocks with an item that can rank in the top k by matching only those tokens.

Among items with the same term frequencies for a subset, the score from that subset is proportional to its *norm ratio*
(the subset's norm over the item's), regardless of the query. Additional shared tokens only increase the score. An item
can therefore be pruned for a subset if its norm ratio is clearly below that of ``k`` other items, or of enough items to
fill its category's cap. A short description has few subsets, and each lists at most about ``k`` blocks, regardless of
index size. Only ties at the cutoff make a shortlist longer, because all tied items are retained.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from vitrine.operators.cosine_blocks import SCORE_DECIMALS, Terms

# Maximum number of distinct tokens in a short description.
MAX_SHORT_TOKENS = 6

# A norm ratio gap this large guarantees a lower rounded score, unless a query token's ratio is below ``_MIN_SHARE``.
_SCORE_MARGIN = 1e-3
_MIN_SHARE = 2 / 10**SCORE_DECIMALS / _SCORE_MARGIN
_POSTING_SCHEMA = "block bigint, token bigint, subset bigint, reach double"


class Subsets(NamedTuple):
    """The token subsets of a batch of vectors, excluding subsets with zero weight."""

    owners: np.ndarray
    rarest: np.ndarray
    names: np.ndarray
    """A hash of the tokens."""
    patterns: np.ndarray
    """A hash of the tokens and their matched weights."""
    shares: np.ndarray

    @classmethod
    def of(
        cls, terms: Terms, unmatched_weights: np.ndarray, mask: np.ndarray | bool = True
    ) -> Subsets:
        """Enumerate subsets of the short vectors in ``mask``. Terms outside a subset use ``unmatched_weights``."""
        sizes = np.bincount(terms.owners, minlength=terms.count)
        parts = []
        term_hashes = _mix64(terms.tokens ^ terms.matched.view(np.int64))
        for size in range(1, MAX_SHORT_TOKENS + 1):
            vector_idx = np.flatnonzero(mask & (sizes == size))
            term_idx = np.searchsorted(terms.owners, vector_idx)[:, None] + np.arange(
                size
            )
            membership = np.arange(1, 2**size) >> np.arange(size)[:, None] & 1
            tokens = terms.tokens[term_idx]
            subset_sq = terms.matched[term_idx] ** 2 @ membership
            total_sq, idx = subset_sq + unmatched_weights[term_idx] ** 2 @ (
                1 - membership
            ), np.nonzero(subset_sq)
            hashes = (
                tokens[:, membership.argmax(axis=0)],
                tokens @ membership,
                term_hashes[term_idx] @ membership,
            )
            parts.append(
                (
                    vector_idx[idx[0]],
                    *(col[idx] for col in hashes),
                    np.sqrt(subset_sq[idx] / total_sq[idx]),
                )
            )
        return cls(*map(np.concatenate, zip(*parts, strict=True)))


def _mix64(values: np.ndarray) -> np.ndarray:
    bits = values.view(np.uint64)
    for _ in range(3):
        bits = (bits ^ (bits >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return bits.view(np.int64)


def can_use_shortlists(queries: Terms) -> np.ndarray:
    """Return a mask of short queries with no token weight so small that rounding could erase the score margin."""
    squared_weights = queries.matched**2
    squared_norms = np.bincount(queries.owners, squared_weights, queries.count)[
        queries.owners
    ]
    is_eligible = (
        np.bincount(queries.owners, minlength=queries.count) <= MAX_SHORT_TOKENS
    )
    is_eligible[
        queries.owners[
            (squared_weights > 0) & (squared_weights < _MIN_SHARE**2 * squared_norms)
        ]
    ] = False
    return is_eligible


def _top_n_with_cutoff(
    groups: np.ndarray, values: np.ndarray, n: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each row is in its group's top ``n``, and the group's n-th value (0 if it has fewer rows)."""
    order = np.lexsort((-values, groups))
    starts, ends = (
        np.searchsorted(groups[order], groups, side) for side in ("left", "right")
    )
    cutoff_idx = starts + n - 1
    return np.argsort(order) <= cutoff_idx, np.where(
        cutoff_idx < ends, values[order].take(cutoff_idx, mode="clip"), 0
    )


def _shortlist_masks(rows: pa.RecordBatch, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for each pattern's capped top ``k`` rows, and for rows above the cutoff minus ``_SCORE_MARGIN``."""
    patterns, categories, caps, norm_ratios = (
        rows[name].to_numpy() for name in ("pattern", "kind", "cap", "reach")
    )
    within_cap, category_cutoff = _top_n_with_cutoff(
        patterns + categories, norm_ratios, caps
    )
    in_top_k, top_k_cutoff = _top_n_with_cutoff(patterns, norm_ratios * within_cap, k)
    return (
        within_cap & in_top_k,
        norm_ratios > np.maximum(category_cutoff, top_k_cutoff) - _SCORE_MARGIN,
    )


def build_shortlists(blocks: DataFrame, k: int) -> DataFrame:
    """Build a posting for each shortlisted ``block``, keyed by ``scope``, ``subset`` and the subset's rarest ``token``.

    ``reach`` is the block's highest norm ratio for the subset. Each block emits only its local top ``k`` per subset
    before the shuffle, which limits skew from common tokens.
    """
    posting_schema = StructType(
        [blocks.schema["scope"], *StructType.fromDDL(_POSTING_SCHEMA)]
    ).toNullable()
    candidate_schema = StructType(
        [
            *posting_schema,
            *StructType.fromDDL("pattern bigint, kind bigint, cap bigint"),
        ]
    )

    def select_local_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for scope, block, salt, entries in zip(*batch.columns, strict=True):
                terms = Terms.of(entries.values)
                subsets = Subsets.of(terms, terms.weights)
                columns = [
                    pa.repeat(value, len(subsets.owners)) for value in (scope, block)
                ]
                columns += [
                    subsets.rarest,
                    subsets.names,
                    subsets.shares,
                    _mix64(subsets.patterns ^ salt.as_py()),
                ]
                columns += [
                    entries.values.field(name).cast("int64").take(subsets.owners)
                    for name in ("kind", "cap")
                ]
                if (
                    rows := pa.record_batch(columns, names=candidate_schema.names)
                ).num_rows:
                    yield rows.filter(_shortlist_masks(rows, k)[0])

    def aggregate_postings(rows: pa.RecordBatch) -> list[pa.RecordBatch]:
        by_block = (
            pa.table(rows)
            .group_by(posting_schema.names[:-1], use_threads=False)
            .aggregate([("reach", "max")])
        )
        return (
            by_block.rename_columns({"reach_max": "reach"})
            .select(posting_schema.names)
            .to_batches()
        )

    def merge_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            rows = pa.concat_batches([*carryover, batch])
            is_shortlisted = _shortlist_masks(rows, k)[1]
            patterns = rows["pattern"].to_numpy()
            carryover = [rows.filter(is_shortlisted & (patterns == patterns[-1]))]
            yield from aggregate_postings(
                rows.filter(is_shortlisted & (patterns != patterns[-1]))
            )
        for rows in carryover:
            yield from aggregate_postings(rows)

    salted = blocks.selectExpr("scope", "block", "xxhash64(scope) AS salt", "entries")
    top_k = salted.mapInArrow(select_local_top_k, candidate_schema)
    return (
        top_k.repartition("pattern")
        .sortWithinPartitions("pattern")
        .mapInArrow(merge_candidates, posting_schema)
    )
