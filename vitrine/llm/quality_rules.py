"""Filter out documents whose character or common-word distribution matches no language in the corpus.

Each document is represented by two histograms: one over character classes, and one over a language's most common words
with an extra bin for all other words. Each is compared with the language references by Jensen-Shannon distance.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    expr,
    lit,
    percentile,
    sort_array,
    struct,
    when,
)

from vitrine.llm.frames import (
    map_batches,
    sizes_to_offsets,
    concat_ranges,
    checkpoint,
    text_chunks,
    sanitize_text,
    with_arrow_udf_columns,
)
from vitrine.llm.text_statistics import (
    CHARACTER_CLASSES,
    TextStatistics,
    count_pairs,
    compute_text_statistics,
)
from vitrine.llm.texts import Words, first_occurrence_mask, repeat_indices, pair_ids
from vitrine.operators.ranking import top_per_group

# Punctuation trimmed from both ends of a word before the common-word lookup.
_SENTENCE_PUNCTUATION = ".,;:!?\"'()¿¡«»“”„‘’"
_SHARE_STEPS = 1000
_WHOLE_DOCUMENT = 1 << 20
_COUNTS_PER_MERGE = 500_000

_OUTPUT_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, char_distance double, word_distance double, reason string"""


class QualityThresholds(NamedTuple):
    """Thresholds for rejecting a document. Distances range from 0 (identical histograms) to 1 (disjoint)."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.25
    max_word_distance: float = 0.28
    joint_share: float = 0.75
    """A document also fails if both distances exceed this fraction of their thresholds."""
    min_chars_to_compare: int = 100
    """Shorter texts skip the character distribution check because the sample is too small."""
    min_words_to_compare: int = 50
    """Shorter texts skip the word distribution check because the sample is too small."""


class LanguageReference(NamedTuple):
    """Reference character and word distributions for a language."""

    characters: np.ndarray
    """Relative frequency of each character class."""
    common_words: list[str]
    word_shares: np.ndarray
    """Relative frequency of each common word, with a final bin for all other words."""


# Typical alphabetic prose, in ``CHARACTER_CLASSES`` order. Fallback for a corpus too small to fit any reference.
_DEFAULT_REFERENCE = LanguageReference(
    np.array([0.78, 0.025, 0.005, 0.16, 0.03, 0, 0, 0]), [], np.ones(1)
)


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance between each row of ``counts`` and the ``reference`` distribution."""
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    return np.sqrt(
        np.clip(
            entropy((frequencies + reference) / 2)
            - (entropy(frequencies) + entropy(reference)) / 2,
            0,
            1,
        )
    )


def _allowed_distance(
    threshold: float, n_bins: int, sample_sizes: np.ndarray
) -> np.ndarray:
    """Adjust ``threshold`` for the divergence expected from sampling noise at each sample size."""
    return np.sqrt(
        threshold**2 + (n_bins - 1) / (8 * np.log(2) * np.maximum(sample_sizes, 1))
    )


def _check_base_rules(
    stats: TextStatistics, thresholds: QualityThresholds
) -> dict[str, np.ndarray]:
    return {
        "short": stats.words.counts < thresholds.min_words,
        "repetitive": 100 * stats.n_repeat_words
        > thresholds.max_repeat_percent * stats.words.counts,
    }


def _normalize_words(words: Words) -> pa.Array:
    return pc.utf8_lower(
        pc.utf8_trim(words.vocabulary.cast(pa.string()), _SENTENCE_PUNCTUATION)
    )


def _reference_counts(
    texts: pa.Array, languages: pa.Array, thresholds: QualityThresholds
) -> Iterator[pa.Table]:
    """Count documents per language for each word (feature -1) and each frequency bin of each character class.

    Also sums each word's relative frequency in those documents, as integers so the result is independent of row order.
    """
    stats = compute_text_statistics(texts)
    is_valid = ~np.logical_or.reduce(
        list(_check_base_rules(stats, thresholds).values())
    )
    language_ids = languages.dictionary_encode().indices.to_numpy()

    def aggregate_feature(
        doc_indices: np.ndarray,
        feature: int,
        value_ids: np.ndarray,
        values: pa.Array,
        frequencies: np.ndarray,
    ) -> pa.Table:
        group_ids = pair_ids(language_ids[doc_indices], value_ids)
        is_first = first_occurrence_mask(group_ids)
        keys = [
            languages.take(doc_indices[is_first]),
            np.full(is_first.sum(), feature),
            values.take(value_ids[is_first]),
        ]
        sums = [
            np.bincount(group_ids),
            np.bincount(group_ids, frequencies).astype(np.int64),
        ]
        return pa.table(
            [*keys, *sums], names=["lang", "feature", "value", "n", "shares"]
        )

    normalized = _normalize_words(stats.words).dictionary_encode()
    word_mask = is_valid[stats.words.owners]
    doc_indices = stats.words.owners[word_mask]
    word_ids = normalized.indices.to_numpy()[stats.words.ids[word_mask]]
    doc_word_ids = pair_ids(doc_indices, word_ids)
    is_first = first_occurrence_mask(doc_word_ids)
    frequencies = (
        np.bincount(doc_word_ids)
        * _WHOLE_DOCUMENT
        // stats.words.counts[doc_indices[is_first]]
    )
    yield aggregate_feature(
        doc_indices[is_first],
        -1,
        word_ids[is_first],
        normalized.dictionary,
        frequencies,
    )

    char_counts = stats.characters[is_valid]
    bins = np.rint(
        _SHARE_STEPS
        * char_counts
        / np.maximum(char_counts.sum(axis=1, keepdims=True), 1)
    ).astype(np.int64)
    bin_labels = pa.array(np.arange(_SHARE_STEPS + 1)).cast(pa.string())
    for feature, column in enumerate(bins.T):
        yield aggregate_feature(
            np.flatnonzero(is_valid), feature, column, bin_labels, np.zeros(len(column))
        )


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n", "shares")]


def _count_features(docs: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    def merge_counts(tables: list[pa.Table]) -> list[pa.Array]:
        grouped = pa.concat_tables(tables).group_by(
            ["lang", "feature", "value"], use_threads=False
        )
        return [
            column.combine_chunks()
            for column in grouped.aggregate([("n", "sum"), ("shares", "sum")]).columns
        ]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        buffer: list[pa.Table] = []
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                buffer.extend(
                    _reference_counts(
                        batch["text"][chunk], batch["lang"][chunk], thresholds
                    )
                )
                if sum(map(len, buffer)) >= _COUNTS_PER_MERGE:
                    yield merge_counts(buffer)
                    buffer = []
        if buffer:
            yield merge_counts(buffer)

    texts = docs.select(
        sanitize_text().alias("text"), sanitize_text("lang").alias("lang")
    )
    partial_counts = map_batches(
        texts,
        count_partition,
        "lang string, feature int, value string, n bigint, shares bigint",
    )
    return partial_counts.groupBy("lang", "feature", "value").agg(*_sum_aggregates())


def fit_references(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    max_common_words: int = 20,
    min_doc_frequency: float = 0.4,
    min_documents: int = 10,
    max_languages: int = 10_000,
) -> dict[str, LanguageReference]:
    """Fit one reference per ``lang`` value from all documents that pass the length and repetition rules.

    The character reference is the median relative frequency of each class. The common words are the top words by
    document frequency that appear in at least a ``min_doc_frequency`` fraction of documents, each with its mean
    relative frequency. A minority of junk or duplicate documents therefore cannot skew the character reference or
    determine the common words. Documents without a language are grouped under ``""``. A language needs
    ``min_documents`` documents and at least one common word; if none qualifies, all documents are pooled under ``""``.
    References are held in memory, so exceeding ``max_languages`` raises ``ValueError``. The default is higher than the
    number of language codes. Empty input returns no references.
    """
    counts = checkpoint(_count_features(docs, thresholds))
    pooled_counts = counts.groupBy(lit("").alias("lang"), "feature", "value").agg(
        *_sum_aggregates()
    )
    fit_params = max_common_words, min_doc_frequency, min_documents, max_languages
    return _build_references(counts, *fit_params) or _build_references(
        pooled_counts, *fit_params
    )


def _build_references(
    counts: DataFrame,
    max_common_words: int,
    min_doc_frequency: float,
    min_documents: int,
    max_languages: int,
) -> dict[str, LanguageReference]:
    medians = [
        percentile(
            when(col("feature") == feature, col("value").try_cast("int")), 0.5, col("n")
        )
        for feature in range(len(CHARACTER_CLASSES))
    ]
    language_stats = (
        counts.where("feature >= 0")
        .groupBy("lang")
        .agg(
            array(*medians).alias("medians"),
            expr("sum(n) FILTER (WHERE feature = 0) AS documents"),
        )
        .where(col("documents") >= min_documents)
    )
    word_counts = counts.where((col("feature") == -1) & col("value").rlike(r"^\p{L}"))
    top_words = (
        top_per_group(
            word_counts,
            ["lang"],
            [desc("n"), desc("shares"), "value"],
            max_common_words,
        )
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("rank", "value", "n", "shares"))).alias(
                "common"
            )
        )
    )
    language_rows = (
        language_stats.join(top_words, "lang").orderBy("lang").take(max_languages + 1)
    )
    if len(language_rows) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages: merge some, or raise max_languages"
        )
    references = {}
    for row in language_rows:
        if common_words := [
            word for word in row.common if word.n >= min_doc_frequency * row.documents
        ]:
            frequencies = np.array([word.shares for word in common_words]) / (
                _WHOLE_DOCUMENT * row.documents
            )
            references[row.lang] = LanguageReference(
                np.array(row.medians) / max(sum(row.medians), 1),
                [word.value for word in common_words],
                np.append(frequencies, max(1 - frequencies.sum(), 0)),
            )
    return references


def _word_distances(
    words: Words, references: Mapping[str, LanguageReference]
) -> Iterator[np.ndarray]:
    """Yield the distances of all texts to each reference, scanning only occurrences of its common words."""
    common_words = sorted(
        {word for reference in references.values() for word in reference.common_words}
    )
    word_to_id = {word: word_id for word_id, word in enumerate(common_words)}
    word_ids = (
        pc.index_in(_normalize_words(words), pa.array(common_words, pa.string()))
        .fill_null(-1)
        .to_numpy()[words.ids]
    )
    doc_indices = words.owners[word_ids >= 0]
    word_ids = word_ids[word_ids >= 0]
    postings = doc_indices[np.argsort(word_ids)]
    word_counts = np.bincount(word_ids, minlength=len(common_words))
    offsets = sizes_to_offsets(word_counts)
    for reference in references.values():
        ref_word_ids = [word_to_id[word] for word in reference.common_words]
        other_bin = len(reference.common_words)
        ref_postings = postings[
            concat_ranges(offsets[ref_word_ids], word_counts[ref_word_ids])
        ]
        counts = count_pairs(
            ref_postings,
            repeat_indices(word_counts[ref_word_ids]),
            len(words.counts),
            other_bin + 1,
        )
        counts[:, other_bin] += words.counts - counts.sum(axis=1)
        yield jensen_shannon(counts, reference.word_shares)


def apply_quality_rules(
    docs: DataFrame,
    references: Mapping[str, LanguageReference],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Evaluate the quality rules on each row's full ``text``, in one pass without a shuffle.

    Adds the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``; ``base_failed``
    for a text that is too short or too repetitive; ``char_distance`` and ``word_distance``; ``kept``; and ``reason``,
    the first rule that failed. Existing columns with these names are replaced and all others are preserved.

    Distances are measured to the nearest reference, regardless of the row's language label, so a text in a language
    without a reference passes only if it resembles another language. With no references, only characters are compared,
    against a default for typical prose. If a text is too short to compare, the distance is null and that check passes.
    Null text is treated as empty and fails as too short. Each text is processed whole, using roughly 50 times its size
    in memory. Duplicate rows each get the same result, and empty input returns no rows.
    """
    references = references or {"": _DEFAULT_REFERENCE}
    n_word_bins = max(
        (len(reference.word_shares) for reference in references.values()), default=1
    )

    def evaluate_rules(texts: pa.Array) -> list[Any]:
        stats = compute_text_statistics(texts)
        n_words = stats.words.counts
        n_chars = stats.characters.sum(axis=1)
        failures = _check_base_rules(stats, thresholds)
        base_failed = np.logical_or.reduce(list(failures.values()))

        def min_distance(distances: Any, is_comparable: np.ndarray) -> np.ndarray:
            return np.where(
                is_comparable,
                reduce(np.minimum, distances, np.ones(len(texts))),
                np.nan,
            )

        char_distance = min_distance(
            (
                jensen_shannon(stats.characters, reference.characters)
                for reference in references.values()
            ),
            n_chars >= thresholds.min_chars_to_compare,
        )
        word_distance = min_distance(
            _word_distances(stats.words, references),
            n_words >= thresholds.min_words_to_compare,
        )
        char_ratio = char_distance / _allowed_distance(
            thresholds.max_char_distance, len(CHARACTER_CLASSES), n_chars
        )
        word_ratio = word_distance / _allowed_distance(
            thresholds.max_word_distance, n_word_bins, n_words
        )
        failures["characters"], failures["words"] = char_ratio > 1, word_ratio > 1
        failures["characters and words"] = (
            np.minimum(char_ratio, word_ratio) > thresholds.joint_share
        )
        reasons = np.select(list(failures.values()), list(failures), "")
        return [
            n_words,
            n_chars - stats.of_class("space"),
            stats.of_class("markup"),
            stats.n_dup_lines,
            stats.n_repeat_words,
            base_failed,
            reasons == "",
            pa.array(char_distance, from_pandas=True),
            pa.array(word_distance, from_pandas=True),
            pa.array(reasons, mask=reasons == ""),
        ]

    return with_arrow_udf_columns(
        docs, evaluate_rules, [sanitize_text()], _OUTPUT_SCHEMA
    )
