"""Score document quality with boosted trees, using only text statistics as features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from vitrine.llm.boosting import BoostedTrees, BoostingSettings, fit_boosted_trees
from vitrine.llm.frames import (
    arrow_udf_columns,
    list_array,
    sanitize_text,
    with_arrow_udf_columns,
)
from vitrine.llm.sampling import collect_sample, sample_by_hash
from vitrine.llm.text_statistics import CHARACTER_CLASSES, compute_text_statistics
from vitrine.llm.texts import first_occurrence_mask

FEATURES = (
    *(f"{name}_share" for name in CHARACTER_CLASSES),
    "repeated_run_share",
    "repeated_line_share",
    "stutter_share",
    "distinct_word_share",
    "top_word_share",
    "short_word_share",
    "word_length",
    "words_per_line",
    "words",
)


def document_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text. Ratios with a zero denominator are 0."""
    stats = compute_text_statistics(texts)
    words = stats.words
    doc_indices = stats.words.owners
    word_ids = stats.local_ids
    char_counts = stats.characters.sum(axis=1)
    word_denom = np.maximum(words.counts, 1)
    line_denom = np.maximum(stats.n_lines, 1)
    distinct_word_docs = doc_indices[first_occurrence_mask(word_ids)]
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, distinct_word_docs, np.bincount(word_ids))

    def compute_word_share(matched_doc_indices: np.ndarray) -> np.ndarray:
        return np.bincount(matched_doc_indices, minlength=len(texts)) / word_denom

    return np.column_stack(
        [
            stats.characters / np.maximum(char_counts, 1)[:, None],
            stats.n_repeat_words / word_denom,
            stats.n_dup_lines / line_denom,
            compute_word_share(doc_indices[1:][word_ids[1:] == word_ids[:-1]]),
            compute_word_share(distinct_word_docs),
            top_word_counts / word_denom,
            compute_word_share(
                doc_indices[
                    pc.binary_length(words.vocabulary).to_numpy()[words.ids] <= 3
                ]
            ),
            (char_counts - stats.of_class("space")) / word_denom,
            words.counts / line_denom,
            words.counts,
        ]
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 50_000,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit a binary classifier for ``labels.quality`` on up to ``sample_rows`` documents, sampled by ``doc_id`` hash.

    Labels other than 0 or 1, including nulls, and labels with no matching document are ignored. Each remaining row is a
    training example, so duplicate labels add weight and conflicting labels produce an intermediate score. With no
    labels, the model scores every document 0.5.
    """
    valid_labels = labels.filter("quality IN (0, 1)").select("doc_id", "quality")
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = broadcast(
        sample_by_hash(valid_labels, "doc_id", sample_rows, valid_labels.count())
    )

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        return [
            list_array(
                document_features(texts).ravel(), np.full(len(texts), len(FEATURES))
            )
        ]

    labelled = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    training_data = labelled.select(
        "doc_id",
        "quality",
        arrow_udf_columns(
            extract_features, [sanitize_text()], "features array<double>"
        ),
    )
    sample = collect_sample(training_data, "doc_id", sample_rows)
    feature_matrix = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_boosted_trees(feature_matrix, sample["quality"].to_numpy(), settings)


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add ``score``, the probability of quality 1 given the full ``text``, in one pass without a shuffle.

    Null text is scored as empty text. Texts are never chunked, and each needs roughly 50 times its size in memory.
    Identical texts get identical scores. The output has one row per input row, so empty input produces no rows. An
    existing ``score`` column is replaced, and all other columns are preserved.
    """
    return with_arrow_udf_columns(
        docs,
        lambda texts: [model.probabilities(document_features(texts))],
        [sanitize_text()],
        "score double",
    )
