"""Vectorised text operations on contiguous byte buffers. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from vitrine.llm.frames import binary_array

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts."""

    counts: np.ndarray
    """Number of words in each text."""
    ids: np.ndarray
    """Each word's index in the vocabulary."""
    vocabulary: pa.Array

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return repeat_indices(self.counts)


def repeat_indices(counts: np.ndarray) -> np.ndarray:
    """Return each index ``i`` repeated ``counts[i]`` times."""
    return np.repeat(np.arange(len(counts)), counts)


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of an Arrow string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def _word_starts(in_word: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[offsets] = True
    return in_word & after_boundary[:-1]


def count_words(texts: pa.Array) -> np.ndarray:
    """Return the number of words in each text."""
    data, offsets = flatten(texts)
    return np.diff(
        np.searchsorted(np.flatnonzero(_word_starts(~is_space(data), offsets)), offsets)
    )


def split_words(
    texts: pa.Array,
    lower_ascii: bool = False,
    separates: Callable[[np.ndarray], np.ndarray] = is_space,
) -> Words:
    """Split each text into words at the bytes matched by ``separates``, optionally lowercasing ASCII letters."""
    data, offsets = flatten(texts)
    in_word = ~separates(data)
    is_start = _word_starts(in_word, offsets)
    word_bytes = data[in_word]
    if lower_ascii:
        word_bytes = word_bytes | (
            ((word_bytes >= 0x41) & (word_bytes <= 0x5A)).view(np.uint8) << 5
        )
    lengths = np.diff(np.flatnonzero(is_start[in_word]), append=len(word_bytes))
    encoded = binary_array(word_bytes, lengths).dictionary_encode()
    counts = np.diff(np.searchsorted(np.flatnonzero(is_start), offsets))
    return Words(
        counts, encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
    )


def pair_ids(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dictionary-encode the pairs from two arrays of small integers, assigning ids in order of first appearance."""
    return (
        pa.array((first.astype(np.int64) << 31) | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def first_occurrence_mask(ids: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each id in the output of :func:`pair_ids`."""
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values. ``mix64(a) + b`` hashes an ordered pair."""
    mixed = values * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= _ODD_MULTIPLIER
    return mixed
