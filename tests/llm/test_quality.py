"""Tests for the quality rules and the quality classifier. All texts are synthetic."""

import math
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.brute_force import (
    EDGE_CASE_TEXTS,
    base_counts,
    documents,
    create_df,
    prose,
    split_words,
)
from tests.support import collect_rows
from vitrine.llm import jobs
from vitrine.llm.boosting import BoostingSettings, fit_boosted_trees
from vitrine.llm.quality_classifier import (
    document_features,
    fit_quality_model,
    score_quality,
)
from vitrine.llm.quality_rules import (
    apply_quality_rules,
    fit_references,
    jensen_shannon,
)
from vitrine.llm.sampling import collect_sample
from vitrine.llm.text_statistics import (
    CHARACTER_CLASSES,
    character_class,
    compute_text_statistics,
)

SCHEMA = "doc_id bigint, text string, lang string"


def junk(seed):
    words = prose(seed, 300).split()
    return [
        " | ".join(word for word in words if len(word) > 5),
        "$$$ ".join(words),
        " ".join(words).upper(),
    ][seed % 3]


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (seed, prose(seed, 200, lang), lang)
        for seed in range(30)
        for lang in ("en", "de")
    ]
    return fit_references(
        create_df(
            spark,
            rows + [(0, junk(1), "en")] * 15 + [(1, prose(1, 99), "rare")],
            SCHEMA,
        )
    )


@settings(deadline=None)
@given(st.lists(st.text("ab é#\n\t\x00\x1c", max_size=40), min_size=1, max_size=6))
def test_text_statistics_match_brute_force(texts):
    actual = compute_text_statistics(pa.array(["skipped", *texts])[1:])
    expected = [base_counts(text) for text in texts]
    assert actual.words.counts.tolist() == [row["n_words"] for row in expected]
    assert actual.of_class("markup").tolist() == [row["n_symbols"] for row in expected]
    assert actual.n_dup_lines.tolist() == [row["n_dup_lines"] for row in expected]
    assert actual.n_repeat_words.tolist() == [row["n_repeat_words"] for row in expected]


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon(np.array([[4, 0], [0, 7], [3, 3]]), np.array([1.0, 0.0]))
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_character_reference_is_robust_to_one_third_junk(references):
    assert set(references) == {"en", "de"}
    assert references["en"].characters == pytest.approx(
        references["de"].characters, abs=0.03
    )
    assert {"der", "für"} <= set(references["de"].common_words[:10])


def test_rules_keep_prose_and_report_rejection_reasons(spark, references):
    cases = [
        (prose(100, 300), "en", None),
        (prose(101, 300, "de"), "en", None),
        (prose(102, 300), None, None),
        (" ".join(chr(0x4E00 + n) * 2 for n in range(300)), "rare", "words"),
        (prose(104, 300), "rare", None),
        *[(junk(4), lang, "characters") for lang in ("en", "EN", "und", "rare")],
        (prose(103, 50), "en", None),
        (prose(103, 49), "en", "short"),
        ("buy it now " * 40, "en", "repetitive"),
        (junk(3), "en", "words"),
        (junk(4), None, "characters"),
        (junk(5), "de", "characters"),
    ]
    docs = create_df(
        spark, [(n, text, lang) for n, (text, lang, _) in enumerate(cases)], SCHEMA
    )
    actual = collect_rows(apply_quality_rules(docs, references).orderBy("doc_id"))
    assert [(row["reason"], row["kept"]) for row in actual] == [
        (reason, not reason) for *_, reason in cases
    ]


def jensen_shannon_distance(counts, reference):
    pairs = [
        (count / sum(counts), ref_prob)
        for count, ref_prob in zip(counts, reference, strict=True)
    ]
    return math.sqrt(
        max(
            sum(p * math.log2(2 * p / sum(pair)) for pair in pairs for p in pair if p)
            / 2,
            0,
        )
    )


def class_counts(text):
    counts = Counter(map(character_class, text))
    return [counts[name] for name in CHARACTER_CLASSES]


def passes_quality_rules(text, references):
    if base_counts(text)["base_failed"]:
        return False
    word_counts = Counter(word.strip(".,").lower() for word in split_words(text))
    word_distances = []
    for reference in references:
        common_counts = [word_counts[word] for word in reference.common_words]
        word_distances.append(
            jensen_shannon_distance(
                [*common_counts, word_counts.total() - sum(common_counts)],
                reference.word_shares,
            )
        )
    char_distances = [
        jensen_shannon_distance(class_counts(text), reference.characters)
        for reference in references
    ]
    word_bins = max(len(reference.common_words) for reference in references)
    normalized_distances = [
        min(char_distances) / math.sqrt(0.25**2 + 7 / (8 * math.log(2) * len(text))),
        min(word_distances)
        / math.sqrt(0.28**2 + word_bins / (8 * math.log(2) * word_counts.total())),
    ]
    return max(normalized_distances) <= 1 and min(normalized_distances) <= 0.75


def test_rules_match_brute_force_on_increasingly_corrupted_texts(spark, references):
    texts = []
    for seed in range(150):
        words = prose(seed, 200, ["en", "de"][seed % 2]).split()
        corrupt = [str.upper, "#{}".format, "x{}".format][seed % 3]
        texts.append(
            " ".join(
                corrupt(word) if i < 4 * seed // 3 else word
                for i, word in enumerate(words)
            )
        )
    expected = [passes_quality_rules(text, references.values()) for text in texts]
    result_df = apply_quality_rules(documents(spark, texts), references).orderBy(
        "doc_id"
    )
    assert [row.kept for row in result_df.collect()] == expected and 30 < sum(
        expected
    ) < 120


@pytest.mark.parametrize(("clean", "languages"), [(12, {""}), (1, set())])
def test_rules_reject_junk_without_language_specific_references(
    spark, clean, languages
):
    docs = create_df(
        spark,
        [
            *((n, prose(n, 200), f"made-up-{n}") for n in range(clean)),
            (-1, junk(1), "und"),
        ],
        SCHEMA,
    )
    references = fit_references(docs)
    assert set(references) == languages
    assert {
        row.doc_id
        for row in apply_quality_rules(docs, references).filter("kept").collect()
    } == set(range(clean))


def test_fits_references_and_rejects_junk_for_hundreds_of_languages(spark):
    docs = create_df(
        spark, [(n, prose(n, 200), f"made-up-{n}") for n in range(600)], SCHEMA
    )
    references_by_lang = fit_references(docs, min_documents=1)
    result_df = apply_quality_rules(
        docs.union(docs.withColumn("text", lit(junk(1)))), references_by_lang
    )
    assert len(references_by_lang) == 600 and dict(
        result_df.groupBy("reason").count().collect()
    ) == {None: 600, "characters": 600}
    with pytest.raises(ValueError, match="more than 599 languages"):
        fit_references(docs, min_documents=1, max_languages=599)


def test_rules_handle_edge_case_rows(spark, references):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(0, 250_000)]
    docs = create_df(spark, [(None, text, None) for text in texts], SCHEMA)
    actual = collect_rows(
        apply_quality_rules(
            docs.withColumns({"Kept": lit("x"), "a.b": lit(1)}), references
        )
    )
    assert len(actual) == len(texts)
    for row in actual:
        assert (
            row.items()
            >= {
                **base_counts(row["text"]),
                "a.b": 1,
                "kept": row["n_words"] > 50,
            }.items()
        )
        assert "Kept" not in row


def test_rules_handle_empty_input_and_malformed_utf8(spark):
    empty_df = create_df(spark, [], SCHEMA)
    assert fit_references(empty_df) == {}
    assert not apply_quality_rules(empty_df, {}).collect()
    malformed_df = spark.sql("SELECT string(X'61FF20C3') AS text, 'en' AS lang")
    assert apply_quality_rules(malformed_df, {}).select(
        "n_words", "word_chars"
    ).first() == (2, 3)


def test_boosted_trees_learn_feature_interaction_and_match_naive_traversal():
    rows = np.random.default_rng(0).random((3000, 4))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > 0.6)).astype(int)
    model = fit_boosted_trees(rows[:2000], labels[:2000], BoostingSettings(trees=20))
    assert ((model.probabilities(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.96
    for row in rows[:20]:
        logit = model.bias
        for features, thresholds, leaves in zip(*model[1:]):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            logit += leaves[node - len(features)]
        assert model.probabilities(row[None])[0] == pytest.approx(
            1 / (1 + math.exp(-logit))
        )


@settings(deadline=None)
@given(st.lists(st.text("aB é#1.\n", max_size=40), min_size=1, max_size=5))
def test_document_features_match_brute_force(texts):
    for text, actual in zip(texts, document_features(pa.array(texts)), strict=True):
        counts, words = base_counts(text), split_words(text)
        word_divisor, line_divisor = max(len(words), 1), max(
            len(re.findall(r"(?m)^ *\S", text)), 1
        )
        word_stats = [
            sum(a == b for a, b in pairwise(words)),
            len(set(words)),
            max(Counter(words).values(), default=0),
            sum(len(word.encode()) <= 3 for word in words),
            counts["word_chars"],
        ]
        expected = [
            *(count / max(len(text), 1) for count in class_counts(text)),
            *(
                counts["n_repeat_words"] / word_divisor,
                counts["n_dup_lines"] / line_divisor,
            ),
            *(count / word_divisor for count in word_stats),
            *(len(words) / line_divisor, len(words)),
        ]
        assert actual == pytest.approx(expected)


@pytest.mark.parametrize("seed", range(5))
def test_root_split_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    rows = rng.integers(0, 6, (300, 4)).astype(float)
    labels = rng.integers(0, 2, 300)
    model = fit_boosted_trees(rows, labels, BoostingSettings(trees=1, depth=1))
    p = 1 / (1 + math.exp(-model.bias))

    def compute_gain(split):
        right_mask = rows[:, split[0]] > split[1]
        return sum(
            (labels[mask] - p).sum() ** 2 / (mask.sum() * p * (1 - p) + 1)
            for mask in (right_mask, ~right_mask)
        )

    best_split = max(
        ((feature, value + 0.5) for feature in range(4) for value in range(5)),
        key=compute_gain,
    )
    assert (model.features[0, 0], model.thresholds[0, 0]) == best_split


def test_classifier_counts_duplicate_and_conflicting_labels_and_scores_edge_cases(
    spark,
):
    docs = documents(spark, [prose(0, 80), "", prose(1, 200_000), None])
    labels = create_df(
        spark,
        [(0, 1)] * 150 + [(0, 0)] * 50 + [(1, 0)] * 200,
        "doc_id bigint, quality int",
    )
    scores = [
        row.score
        for row in score_quality(docs, fit_quality_model(docs, labels))
        .orderBy("doc_id")
        .collect()
    ]
    assert scores == pytest.approx([0.75, 0, 0.75, 0], abs=0.01)


def test_classifier_predicts_held_out_rows_without_label_leakage(spark, tmp_path):
    true_labels = [int(n % 4 > 0) for n in range(240)]
    held_out = [zlib.crc32(str(n).encode()) % 5 == 0 for n in range(240)]
    texts = [
        prose(n, 60 + n) if label else junk(n) for n, label in enumerate(true_labels)
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    def run_job(labels):
        labels_df = create_df(
            spark,
            [*enumerate(labels), (999, 0), (None, 1), (3, None)],
            "doc_id bigint, quality int",
        )
        labels_df.write.mode("overwrite").parquet(f"{tmp_path}/labels.parquet")
        return sorted(jobs.quality_scores(spark, str(tmp_path)).collect())

    scored = run_job(true_labels)
    assert [(row.held_out, row.predicted) for row in scored] == list(
        zip(held_out, true_labels)
    )
    assert (
        run_job(
            [
                1 - label if is_held_out else label
                for label, is_held_out in zip(true_labels, held_out)
            ]
        )
        == scored
    )


def test_classifier_handles_edge_case_rows_and_empty_labels(spark):
    docs = documents(spark, [*EDGE_CASE_TEXTS, prose(0, 200_000)]).withColumn(
        "score", lit("old")
    )
    model = fit_quality_model(docs, create_df(spark, [], "doc_id bigint, quality int"))
    assert [row.score for row in score_quality(docs.union(docs), model).collect()] == [
        0.5
    ] * 2 * (len(EDGE_CASE_TEXTS) + 1)
    assert not score_quality(docs.limit(0), model).collect()


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        collect_sample(spark.range(0, 5000, 1, num_partitions), "id", 100)
        for num_partitions in (1, 7)
    )
    assert len(first) == 100 and first == second
