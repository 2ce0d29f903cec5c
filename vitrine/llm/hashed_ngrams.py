"""Compute CRC-32 checksums of word n-grams without materialising the n-gram strings.

CRC is linear: the checksum of a concatenation is the first string's checksum, shifted by the second string's length,
XOR the second string's checksum. Only distinct words are hashed byte by byte; longer n-grams use table lookups.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitrine.llm.texts import Words, split_words

_IS_SEPARATOR = np.array(
    [
        byte < 0x80 and chr(byte) not in string.ascii_letters + string.digits
        for byte in range(256)
    ]
)


def alphanumeric_words(texts: pa.Array) -> Words:
    """Tokenise each text into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A to Z."""
    return split_words(texts, lower_ascii=True, separates=_IS_SEPARATOR.take)


def _crc_shift_table(length: int) -> np.ndarray:
    """Build a 4 x 256 lookup table of each CRC byte's contribution to the CRC after ``length`` more bytes."""
    zeros = bytes(length)
    bit_crcs = np.array(
        [zlib.crc32(zeros, 1 << bit) for bit in range(32)], np.uint32
    ) ^ np.uint32(zlib.crc32(zeros))
    has_bit = (
        np.arange(256, dtype=np.uint32)[:, None] >> np.arange(8, dtype=np.uint32)
    ) & 1
    return np.bitwise_xor.reduce(has_bit * bit_crcs.reshape(4, 1, 8), axis=2)


def ngram_checksums(
    words: Words, max_n: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n from 1 to ``max_n``, yield the CRCs of the space-joined n-grams and the n-gram count per text."""
    if not len(words.ids):
        return
    vocabulary = words.vocabulary.to_pylist()
    checksums = np.fromiter(map(zlib.crc32, vocabulary), np.uint32)[words.ids]
    yield checksums, words.counts

    space_crc = zlib.crc32(b" ")
    suffix_crcs = np.array(
        [zlib.crc32(word, space_crc) for word in vocabulary], np.uint32
    )[words.ids]
    lengths, table_indices = np.unique(
        pc.binary_length(words.vocabulary).to_numpy() + 1, return_inverse=True
    )
    tables = np.hstack([_crc_shift_table(length) for length in lengths])
    table_offsets = 256 * table_indices[words.ids]
    text_indices = words.owners
    for offset in range(1, max_n):
        prefix_crcs = checksums[:-1]
        checksums = suffix_crcs[offset:].copy()
        for byte_index, table in enumerate(tables):
            checksums ^= table[
                table_offsets[offset:] + (prefix_crcs >> 8 * byte_index & 0xFF)
            ]
        yield checksums[text_indices[offset:] == text_indices[:-offset]], np.maximum(
            words.counts - offset, 0
        )
