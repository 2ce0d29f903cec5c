"""Tests for repeated span detection. All texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count_distinct, lit

from tests.llm.brute_force import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    prose,
    repeated_spans,
)
from tests.support import collect_rows
from vitrine.llm import repeated_spans as operator
from vitrine.llm import suffix_sort
from vitrine.llm.frames import rebatch_by_key
from vitrine.llm.repeated_spans import (
    find_repeated_spans,
    with_kept_bytes,
    with_kept_text,
)

SMALL_TEXTS = st.lists(st.text("ab\x00", max_size=50), min_size=1, max_size=5)


@settings(deadline=None, max_examples=300)
@given(SMALL_TEXTS, st.integers(1, 20), st.integers(1, 20))
def test_segments_cover_each_window_once_and_equal_windows_share_bucket(
    texts, width, ngram_size
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_sort, "_BLOCK_WINDOWS", 7)
        patch.setattr(suffix_sort, "STRETCH_WINDOWS", 9)
        segments = suffix_sort.find_segments(
            pa.array(texts), width, min(ngram_size, width)
        )
    positions, bucket_by_window = [], {}
    for doc_idx, start, count, bucket, is_periodic in zip(*segments):
        windows = [
            texts[doc_idx][position : position + width]
            for position in range(start, start + count)
        ]
        positions += [(doc_idx, position) for position in range(start, start + count)]
        assert all(
            bucket_by_window.setdefault(window, bucket) == bucket for window in windows
        )
        assert is_periodic or len(set(windows)) == count
    assert positions == [
        (doc_idx, start)
        for doc_idx, text in enumerate(texts)
        for start in range(len(text) - width + 1)
    ]


@settings(deadline=None, max_examples=300)
@given(SMALL_TEXTS, st.integers(1, 20))
def test_radix_sort_finds_exactly_the_repeated_windows(texts, width):
    texts = [text + "a" * width for text in texts]
    ranges = suffix_sort.find_repeated_ranges(
        pa.array(texts), np.zeros(len(texts)), np.ones(len(texts)), width
    )
    expected = enumerate(repeated_spans(texts, width))
    assert {
        (doc_idx, offset)
        for doc_idx, *bounds in zip(*ranges)
        for offset in range(*bounds)
    } == {
        (doc_idx, offset)
        for doc_idx, spans in expected
        for span in spans
        for offset in range(*span.values())
    }


@given(
    st.lists(st.integers(0, 6), max_size=40).map(sorted),
    st.integers(1, 9),
    st.integers(1, 9),
)
def test_rebatch_never_splits_key_across_batches(keys, batch_rows, target_rows):
    batches = [
        pa.record_batch({"key": keys[start : start + batch_rows]})
        for start in range(0, len(keys), batch_rows)
    ]
    key_batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(batches, "key", target_rows)
    ]
    assert sum(key_batches, []) == keys and sum(
        len(set(batch)) for batch in key_batches
    ) == len(set(keys))
    assert all(batch.index(batch[-1]) < target_rows for batch in key_batches)


def test_spans_match_brute_force_on_injected_duplicates_and_edge_cases(spark):
    passage = prose(1, 200).encode("ascii", "ignore").decode()
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{delimiter}{passage[:199]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{passage[200:400]}{delimiter}" for delimiter in "34"),
        *(passage[400:520], passage[520:640], passage[400:640]),
        *(passage[700:900], passage[900:1100], passage[700:1100]),
        *("q" * 200, "r" * 201, "hey ho " * 40, "z" * 5000),
        prose(2, 80) + prose(3, 50) + prose(2, 80),
        prose(4, 170_000) + passage[200:400],
    ]
    rows = [
        *enumerate(texts),
        *[(50, prose(5, 90))] * 2,
        (50, prose(6, 90)),
        (None, prose(7, 90)),
        (None, texts[-2]),
    ]
    docs = create_df(spark, rows, "doc_id bigint, text string").withColumns(
        {"spans": lit(1), "document": lit(2)}
    )
    texts = [text for _, text in rows]
    expected = dict(zip(texts, repeated_spans(texts, 200)))
    actual = collect_rows(find_repeated_spans(docs))
    assert len(actual) == len(rows)
    assert all(
        row["spans"] == expected[row["text"]] and row["document"] == 2 for row in actual
    )


def test_frequent_passage_does_not_cause_bucket_skew(
    spark, monkeypatch, as_on_a_cluster
):
    texts = [
        f"{prose(n, 12)} {prose(0, 6 + n % 2 * 9)} {prose(1000 + n, 12)}"
        for n in range(1, 150)
    ]
    sort_buckets = operator._sort_buckets
    distinct_counts = []

    def sort_buckets_spy(segments, width):
        distinct_counts.extend(
            row[1]
            for row in segments.groupBy("bucket").agg(count_distinct("data")).collect()
        )
        return sort_buckets(segments, width)

    monkeypatch.setattr(operator, "_sort_buckets", sort_buckets_spy)
    actual = collect_rows(
        find_repeated_spans(documents(spark, texts), width=48, bucket_stretches=10)
    )
    assert {row["doc_id"]: row["spans"] for row in actual} == dict(
        enumerate(repeated_spans(texts, 48))
    )
    assert max(distinct_counts) <= 10


def test_span_splitting_multibyte_characters_keeps_exact_bytes_or_whole_characters(
    spark,
):
    spans_df = spark.sql(
        "SELECT 'aéxñb' AS text, array(struct(2 AS start, 5 AS end)) AS spans"
    )
    row = with_kept_text(with_kept_bytes(spans_df)).first()
    assert (row.kept_bytes, row.kept_text) == (b"a\xc3\xb1b", "ab")


def test_empty_input_returns_no_rows(spark):
    assert not find_repeated_spans(documents(spark, [])).collect()
