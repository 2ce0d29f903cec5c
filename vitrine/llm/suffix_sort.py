"""Executor-side kernels for duplicate substring search: minimizer bucketing and per-bucket radix sort of windows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from vitrine.llm.frames import concat_ranges, run_starts
from vitrine.llm.texts import flatten, repeat_indices, mix64

STRETCH_WINDOWS = 256
_BLOCK_WINDOWS = 1 << 15


class Segments(NamedTuple):
    """Runs of consecutive windows that fall into the same bucket."""

    owners: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    buckets: np.ndarray
    periodic: np.ndarray
    """Whether the minimizer recurs within the segment. Only then can the segment contain duplicate windows."""


def _pack_uint64_prefixes(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a big-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=1)


def _minimizers(
    data: np.ndarray, width: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum byte n-gram hash, and whether its last n-gram has that hash."""
    span = min(ngram_size, 8)
    hashes = _pack_uint64_prefixes(data)[: len(data) - span + 1] >> np.uint64(
        64 - 8 * span
    )
    while span < ngram_size:
        step = min(span, ngram_size - span)
        hashes = mix64(hashes[:-step] + np.uint64(span)) + hashes[step:]
        span = span + step
    hashes = mix64(hashes)
    min_hashes, span = hashes, 1
    while span <= width - ngram_size:
        step = min(span, width - ngram_size + 1 - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    return min_hashes, hashes[width - ngram_size :] == min_hashes


def find_segments(texts: pa.Array, width: int, ngram_size: int) -> Segments:
    """Bucket all windows of ``texts`` by minimizer. Identical windows always share a bucket."""
    data, offsets = flatten(texts)
    limits = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    boundaries = np.union1d(offsets, limits)
    starts = [np.zeros(0, np.int64)]
    buckets = [np.zeros(0, np.uint64)]
    recurrences = np.zeros(len(data), bool)
    for block_start in range(0, len(data) - width + 1, _BLOCK_WINDOWS):
        # Overlap blocks by one window to detect segments that continue from the previous block.
        first = max(block_start - 1, 0)
        min_hashes, min_at_end = _minimizers(
            data[first : block_start + _BLOCK_WINDOWS + width - 1], width, ngram_size
        )
        is_start = run_starts(min_hashes)
        is_start[
            boundaries[
                slice(*np.searchsorted(boundaries, [first, first + len(min_hashes)]))
            ]
            - first
        ] = True
        recurrences[first : first + len(min_hashes)] |= min_at_end & ~is_start
        is_start[: block_start - first] = False
        starts.append(first + np.flatnonzero(is_start))
        buckets.append(min_hashes[is_start])
    starts = np.concatenate(starts)
    buckets = np.concatenate(buckets)
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)), limits[text_ids])
    periodic = np.logical_or.reduceat(recurrences, starts)
    segment_counts = -(np.minimum(starts - ends, 0) // STRETCH_WINDOWS)
    run_ids = repeat_indices(segment_counts)
    starts = starts[run_ids] + STRETCH_WINDOWS * concat_ranges(
        np.zeros_like(segment_counts), segment_counts
    )
    n_windows = np.minimum(ends[run_ids] - starts, STRETCH_WINDOWS)
    text_ids = text_ids[run_ids]
    return Segments(
        text_ids,
        starts - offsets[text_ids],
        n_windows,
        buckets[run_ids].view(np.int64),
        periodic[run_ids],
    )


def find_repeated_suffixes(
    data: np.ndarray,
    suffixes: np.ndarray,
    group_ids: np.ndarray,
    is_duplicated: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Return the suffixes whose first ``depth`` bytes occur at least twice, using an MSD radix sort.

    ``group_ids`` numbers the suffixes' buckets in ascending order, and ``is_duplicated`` marks the positions of
    ``data`` that represent multiple occurrences. Each pass sorts every group by its next few bytes and splits it where
    they differ. Unique suffixes are dropped, so the groups that remain at ``depth`` are exactly the repeated windows.
    """
    prefixes = _pack_uint64_prefixes(data).astype(np.uint64)
    sorted_bytes = 0
    while sorted_bytes < depth and len(suffixes):
        digit_bytes = min(
            (63 - int(group_ids[-1]).bit_length()) // 8, depth - sorted_bytes
        )
        digits = prefixes[suffixes + sorted_bytes] >> np.uint64(64 - 8 * digit_bytes)
        keys = group_ids << 8 * digit_bytes | digits.view(np.int64)
        order = np.argsort(keys, kind="stable")
        suffixes = suffixes[order]
        is_group_start = run_starts(keys[order])
        is_tied = (
            ~(is_group_start & np.append(is_group_start[1:], True))
            | is_duplicated[suffixes]
        )
        suffixes = suffixes[is_tied]
        group_ids = np.cumsum(is_group_start[is_tied])
        sorted_bytes += digit_bytes
    return np.sort(suffixes)


def find_repeated_ranges(
    segments: pa.Array, buckets: np.ndarray, copies: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the (segment, start, end) byte ranges of repeated windows. Buckets must be complete and contiguous."""
    data, offsets = flatten(segments)
    lengths = np.diff(offsets)
    n_windows = lengths - width + 1
    group_ids = np.repeat(np.cumsum(run_starts(buckets)), n_windows)
    repeats = find_repeated_suffixes(
        data,
        concat_ranges(offsets[:-1], n_windows),
        group_ids,
        np.repeat(copies > 1, lengths),
        width,
    )
    segment_ids = np.searchsorted(offsets, repeats, "right") - 1
    run_offsets = np.flatnonzero(
        run_starts(repeats - np.arange(len(repeats)), segment_ids)
    )
    starts = repeats[run_offsets] - offsets[segment_ids[run_offsets]]
    return (
        segment_ids[run_offsets],
        starts,
        starts + np.diff(run_offsets, append=len(repeats)) + width - 1,
    )
