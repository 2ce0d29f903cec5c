"""Group spelling variants in a corpus by mapping each word to a much more frequent word at edit distance 1.

Word pairs are found by composing the vocabulary's minimal acceptor, a single-edit transducer and the acceptor again.
The full acceptor is never built on one machine. An edit affects one half of a word and leaves the other unchanged, so
the unchanged half identifies an initial state from which the pair can be found. States with too many words are split
recursively in the same way. Initial states are partitioned across tasks, and each task minimizes and composes the
automata for its own states.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
    translate,
    xxhash64,
)

from vitrine.llm.automata import END, one_edit_pairs
from vitrine.llm.frames import (
    lookup,
    map_batches,
    checkpoint,
    checkpoint_with_metrics,
    rebatch_by_key,
)
from vitrine.operators.layout import prepare_lookup, widen

LATIN_WORD = r"[A-Za-zÀ-ÿ]+"

_WORDS_PER_ACCEPTOR = 32_768
_MAX_PATH_LENGTH = 32


class VariantSettings(NamedTuple):
    """Thresholds for including a word in the vocabulary and treating it as a misspelling of another."""

    min_length: int = 5
    min_count: int = 3
    form_ratio: int = 2
    """Minimum ratio of the preferred form's frequency to the variant's."""
    state_words: int = 1024
    """Initial states with more words than this are split. Does not affect the result."""


def word_occurrences(docs: DataFrame, pattern: str = LATIN_WORD) -> DataFrame:
    """Return a ``doc_id``, ``word`` row for each match of ``pattern`` in the full ``text``, lowercasing ASCII letters.

    Null or empty texts produce no rows, duplicate rows produce their words again, and other columns are ignored.
    """
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(
        "doc_id", explode(regexp_extract_all(lowercased, lit(pattern), 0)).alias("word")
    )


def _split_paths(paths: DataFrame) -> DataFrame:
    """Split each path in two by moving either half of the editable substring ``rest`` into the initial ``state`` key.

    ``rest`` has ``width`` characters, or one fewer if the word represents the result of a deletion.
    """
    prefix_len = "int(width DIV 2)"
    suffix_len = "int(width - width DIV 2)"
    split_expr = f"""inline(array(
        named_struct(
            'state', concat(state, '<', left(rest, {prefix_len})), 'rest', substr(rest, {prefix_len} + 1), 'width', {suffix_len}),
        named_struct(
            'state', concat(state, '>', right(rest, {suffix_len})), 'rest', left(rest, length(rest) - {suffix_len}),
            'width', {prefix_len})))"""
    return (
        paths.selectExpr("word", "n", split_expr)
        .filter("width > 0")
        .withColumn("part", xxhash64("state"))
    )


def _assign_initial_states(vocabulary: DataFrame, state_words: int) -> DataFrame:
    """Return each word's ``rest`` for each of its initial states. Words one edit apart share at least one state."""
    widths_expr = "explode(array(length(word), length(word) + 1)) AS width"
    paths = vocabulary.selectExpr("word", "n", "word AS rest", widths_expr).withColumn(
        "state", expr("string(width)")
    )
    join_keys, completed_paths = ["part", "width"], []
    while True:
        paths = _split_paths(paths)
        state_sizes = paths.groupBy(*join_keys).count()
        oversized = lookup(
            state_sizes.filter(
                f"width > {_MAX_PATH_LENGTH} OR (width > 1 AND count > {state_words})"
            )
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed_paths, paths)
        completed_paths.append(paths.join(oversized, join_keys, "left_anti"))
        paths = checkpoint(
            paths.join(oversized.filter("count > 1"), join_keys, "left_semi")
        )


def _encode_labels(texts: pa.Array) -> np.ndarray:
    """Encode each text as a row of acceptor labels, padded with ``END``."""
    lengths = pc.utf8_length(texts).to_numpy()
    labels = np.full((len(texts), lengths.max() + 1), END, np.int32)
    code_points = np.frombuffer(
        "".join(texts.to_pylist()).encode("utf-32-le"), np.int32
    )
    labels[np.arange(labels.shape[1]) < lengths[:, None]] = code_points + 1
    return labels


def find_near_pairs(
    vocabulary: DataFrame, state_words: int = VariantSettings().state_words
) -> DataFrame:
    """Return each pair of the distinct ``word`` values at edit distance 1 once, as ``word, n, other, other_n``."""

    def enumerate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        for paths in rebatch_by_key(batches, "part", _WORDS_PER_ACCEPTOR):
            pairs = one_edit_pairs(
                paths["state"].dictionary_encode().indices.to_numpy(),
                _encode_labels(paths["rest"]),
            )
            # Skip pairs of two shorter words: they are also found in a state where they are the longer words.
            is_longer = pc.equal(
                pc.utf8_length(paths["rest"]), paths["width"]
            ).to_numpy(zero_copy_only=False)
            yield [
                paths[name].take(indices)
                for indices in pairs[is_longer[pairs[:, 0]]].T
                for name in ("word", "n")
            ]

    partitioned_paths = widen(
        _assign_initial_states(vocabulary, state_words), "part"
    ).sortWithinPartitions("part", "state", "rest")
    return map_batches(
        partitioned_paths,
        enumerate_pairs,
        "word string, n bigint, other string, other_n bigint",
    ).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form by pointer jumping, doubling the hops on each pass."""
    ancestors = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        joined = ancestors.join(
            prepare_lookup(ancestors.toDF("root", "beyond")), "root", "left"
        )
        joined, metrics = checkpoint_with_metrics(joined, moved=count("beyond"))
        ancestors = joined.selectExpr("word", "coalesce(beyond, root) AS root")
        if not metrics["moved"]:
            return ancestors


def group_variants(
    occurrences: DataFrame, settings: VariantSettings = VariantSettings()
) -> DataFrame:
    """Return one row per ``word`` in ``occurrences`` that meets the minimum length and count, with its count ``n``.

    ``n_near`` counts the words that differ by one inserted, deleted or substituted code point. ``form`` is the most
    frequent of those (ties broken by code point order) and ``form_n`` is its count. Both are null unless ``form_n`` is
    at least ``form_ratio`` times ``n``. ``root`` is the end of the chain of forms, or the word itself if it has none.

    Each input row counts as one occurrence, and null words are skipped. There is no maximum word length. Empty input
    returns no rows, and other columns are ignored.
    """
    if settings.form_ratio <= 1:
        raise ValueError("form_ratio must exceed 1, or forms could lead in a circle")
    words = occurrences.filter(length("word") >= max(settings.min_length, 1))
    vocabulary = checkpoint(
        words.groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= settings.min_count)
    )
    symmetric_pairs_expr = (
        "stack(2, word, other, other_n, other, word, n) AS (word, other, other_n)"
    )
    neighbor_stats = (
        find_near_pairs(vocabulary, settings.state_words)
        .selectExpr(symmetric_pairs_expr)
        .groupBy("word")
        .agg(
            count("*").alias("n_near"),
            expr("min(struct(-other_n AS rarity, other)) AS best"),
        )
    )
    meets_form_ratio = f"-best.rarity >= {settings.form_ratio} * n"
    forms = checkpoint(
        vocabulary.join(neighbor_stats, "word", "left").selectExpr(
            "word",
            "n",
            "coalesce(n_near, 0) AS n_near",
            f"if({meets_form_ratio}, best.other, NULL) AS form",
            f"if({meets_form_ratio}, -best.rarity, NULL) AS form_n",
        )
    )
    return forms.join(_roots(forms), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )
