"""Tests for importance resampling against explicit n-gram features and a full sort. All texts are synthetic."""

import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.brute_force import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    importance_sample,
    prose,
)
from tests.support import assert_rows, collect_rows
from vitrine.llm.hashed_ngrams import ngram_checksums
from vitrine.llm.importance_resampling import fit_importance, resample, with_weights
from vitrine.llm.quickselect import kth_key
from vitrine.llm.texts import split_words


def run_resampling(spark, rows, target_texts):
    docs_df = create_df(spark, rows, "doc_id bigint, text string")
    docs_df = docs_df.withColumns(
        {name: lit("x") for name in ("weight", "score", "rank", "row")}
    )
    sample_df = resample(
        with_weights(docs_df, fit_importance(docs_df, documents(spark, target_texts)))
    )
    assert Counter(
        sample_df.filter("row = 'x'").select("doc_id", "text").collect()
    ) == Counter(rows)
    return collect_rows(sample_df.drop("text", "row", "n_words"))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("aé9😀", min_size=1, max_size=70), max_size=6),
        min_size=1,
        max_size=4,
    )
)
def test_combined_checksums_match_crc32_of_ngram_strings(texts):
    actual = list(
        ngram_checksums(split_words(pa.array([" ".join(words) for words in texts])), 4)
    )
    assert len(actual) == (4 if any(texts) else 0)
    for n, (checksums, counts) in enumerate(actual, 1):
        ngrams_by_text = [
            [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]
            for words in texts
        ]
        assert checksums.tolist() == [
            zlib.crc32(ngram.encode()) for ngrams in ngrams_by_text for ngram in ngrams
        ]
        assert counts.tolist() == list(map(len, ngrams_by_text))


@pytest.mark.parametrize(("k", "pivots"), [(1, 32), (230, 2), (600, 32)])
def test_quickselect_finds_kth_key_with_duplicates(spark, k, pivots):
    rng = random.Random(k)
    keys = [(0, 0)] * 200 + [
        (rng.randint(-9, 9), rng.choice([-(2**63), 1, 2**63 - 1])) for _ in range(400)
    ]
    keys_df = create_df(spark, keys, "a bigint, b bigint")
    assert (
        keys_df.select(kth_key(keys_df, ["a", "b"], k, pivots)).first()[0]
        == sorted(keys)[k - 1]
    )


def test_quickselect_rejects_out_of_range_rank(spark):
    with pytest.raises(ValueError, match="k must lie"):
        kth_key(spark.range(3), ["id"], 4)


def test_samples_documents_similar_to_target(spark, as_on_a_cluster):
    texts = [
        prose(seed, 15 + seed % 60, "de" if seed % 5 == 0 else "en")
        for seed in range(400)
    ]
    rows = [
        *enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                "It's A_B-c 3.14 [Zed]`x` \x7f",
                prose(1, 150_000),
            ]
        ),
        (None, texts[30]),
    ]
    target_texts = [None, *(prose(seed, 300, "de") for seed in range(1000, 1100))]
    actual = run_resampling(spark, rows, target_texts)
    assert_rows(actual, importance_sample(rows, target_texts))
    assert {row["doc_id"] % 5 for row in actual if row["rank"]} == {0}


def test_sample_size_is_exact_when_duplicate_rows_tie(spark):
    rows = [(1, prose(1, 30))] * 100
    assert_rows(run_resampling(spark, rows, []), importance_sample(rows, []))


def test_score_ties_are_broken_by_lowest_id(spark):
    uniform_df = spark.range(100).selectExpr(
        "id AS doc_id", "20 AS n_words", "57 AS n_features", "0L AS weight"
    )
    tied_df = resample(uniform_df, share=0).withColumn("weight", -col("score"))
    selected_df = (
        resample(tied_df).filter("rank IS NOT NULL").select("rank", "doc_id", "score")
    )
    assert sorted(selected_df.collect()) == [
        (doc_id + 1, doc_id, 0) for doc_id in range(5)
    ]


@pytest.mark.parametrize(
    "rows", [[], [(doc_id, prose(doc_id, 25)) for doc_id in range(19)]]
)
def test_handles_too_few_documents_to_sample(spark, rows):
    assert_rows(
        run_resampling(spark, rows, ["a b c"]), importance_sample(rows, ["a b c"])
    )
