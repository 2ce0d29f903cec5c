"""Per-text statistics shared by the quality rules and the quality classifier."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitrine.llm.texts import (
    Words,
    count_words,
    first_occurrence_mask,
    flatten,
    repeat_indices,
    pair_ids,
    split_words,
)

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "punctuation",
    "markup",
    "symbol",
    "unprintable",
)

# Characters that are typical of markup, tables and spam, and rare in prose.
MARKUP = "#*$%&|<>"

_CLASS_OF_CATEGORY = {
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "P": "punctuation",
    "S": "symbol",
    "Z": "symbol",
}


class TextStatistics(NamedTuple):
    """Word, character and repetition counts for a batch of texts."""

    words: Words
    local_ids: np.ndarray
    """An id for each word, shared only by identical words within the same text."""
    characters: np.ndarray
    """Code point counts by text and character class."""
    n_lines: np.ndarray
    """Number of non-blank lines."""
    n_dup_lines: np.ndarray
    """Number of non-blank lines that duplicate an earlier line."""
    n_repeat_words: np.ndarray
    """Number of words covered by a trigram that occurs more than once in the text."""

    def of_class(self, name: str) -> np.ndarray:
        """Return each text's code point count for the given character class."""
        return self.characters[:, CHARACTER_CLASSES.index(name)]


def character_class(character: str) -> str:
    """Classify a character as one of ``CHARACTER_CLASSES``."""
    category = unicodedata.category(character)
    if character in " \t\n\v\f\r":
        return "space"
    if character in MARKUP:
        return "markup"
    if character == "\N{REPLACEMENT CHARACTER}":
        return "unprintable"
    return (
        "capital"
        if category == "Lu"
        else _CLASS_OF_CATEGORY.get(category[0], "unprintable")
    )


def _character_counts(texts: pa.Array) -> np.ndarray:
    code_points = np.frombuffer(
        flatten(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    counts = np.bincount(code_points)
    classes = np.zeros(len(counts), np.intp)
    classes[counts > 0] = [
        CHARACTER_CLASSES.index(character_class(chr(code)))
        for code in np.flatnonzero(counts)
    ]
    return count_pairs(
        repeat_indices(pc.utf8_length(texts).to_numpy()),
        classes[code_points],
        len(texts),
        len(CHARACTER_CLASSES),
    )


def count_pairs(
    rows: np.ndarray, columns: np.ndarray, n_rows: int, n_columns: int
) -> np.ndarray:
    """Return a matrix counting the occurrences of each (row, column) pair."""
    return np.bincount(
        rows * n_columns + columns, minlength=n_rows * n_columns
    ).reshape(n_rows, n_columns)


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_words = count_words(lines) > 0
    text_ids = pc.list_parent_indices(lines_by_text).to_numpy()[has_words]
    is_duplicate = ~first_occurrence_mask(
        pair_ids(text_ids, lines.dictionary_encode().indices.to_numpy()[has_words])
    )
    return np.bincount(text_ids, minlength=len(texts)), np.bincount(
        text_ids[is_duplicate], minlength=len(texts)
    )


def _count_repeated_words(words: Words, local_ids: np.ndarray) -> np.ndarray:
    text_ids = words.owners
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    trigram_ids = pair_ids(
        pair_ids(local_ids[starts], words.ids[starts + 1]), words.ids[starts + 2]
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_covered = np.zeros(len(text_ids), bool)
    for offset in range(3):
        is_covered[repeated_starts + offset] = True
    return np.bincount(text_ids[is_covered], minlength=len(words.counts))


def compute_text_statistics(texts: pa.Array) -> TextStatistics:
    """Count the words, characters and repetitions in an Arrow string array without nulls."""
    words = split_words(texts)
    local_ids = pair_ids(words.owners, words.ids)
    return TextStatistics(
        words,
        local_ids,
        _character_counts(texts),
        *_line_counts(texts),
        _count_repeated_words(words, local_ids),
    )
