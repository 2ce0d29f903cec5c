"""Tests for spelling variant grouping against a brute-force pairwise comparison. All words are synthetic."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tests.llm.brute_force import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    latin_words,
    one_edit_apart,
    spelling_groups,
)
from tests.support import assert_rows
from vitrine.llm import jobs, spelling_variants
from vitrine.llm.automata import minimal_acceptor, one_edit_pairs
from vitrine.llm.spelling_variants import (
    VariantSettings,
    group_variants,
    word_occurrences,
)

GROUPED_STRINGS = st.sets(
    st.tuples(st.integers(0, 2), st.text("abc", max_size=5)), min_size=1
).map(sorted)


def as_arrays(grouped_strings):
    labels = [
        [ord(char) for char in text.ljust(6, "\0")] for _, text in grouped_strings
    ]
    return np.array([group for group, _ in grouped_strings]), np.array(labels, np.int32)


def create_words_df(spark, words):
    return create_df(spark, [(word,) for word in words], "word string")


@settings(deadline=None)
@given(GROUPED_STRINGS)
def test_acceptor_has_one_state_per_distinct_suffix_set(grouped_strings):
    suffix_sets = {
        frozenset(
            other[prefix_len:]
            for other_group, other in grouped_strings
            if other_group == group and other.startswith(text[:prefix_len])
        )
        for group, text in grouped_strings
        for prefix_len in range(len(text) + 1)
    }
    num_final_states = 1
    assert (
        len(minimal_acceptor(*as_arrays(grouped_strings)).first_arcs) - 1
        == len(suffix_sets) + num_final_states
    )


@settings(deadline=None, max_examples=300)
@given(GROUPED_STRINGS)
def test_one_edit_pairs_match_brute_force(grouped_strings):
    expected = [
        [a, b]
        for a, b in combinations(range(len(grouped_strings)), 2)
        if grouped_strings[a][0] == grouped_strings[b][0]
        and one_edit_apart(grouped_strings[a][1], grouped_strings[b][1])
    ]
    assert (
        sorted(map(sorted, one_edit_pairs(*as_arrays(grouped_strings)).tolist()))
        == expected
    )


def test_resolves_canonical_forms_with_ties_and_chains(spark):
    counts = {
        "coat": 99,
        "cloaks": 3,
        "cloak": 6,
        "croak": 12,
        "creak": 24,
        "crook": 24,
        "creaks": 13,
        "cloaky": 2,
    }
    result_df = group_variants(
        create_words_df(
            spark, [word for word, n in counts.items() for _ in range(n)] + [None] * 3
        )
    )
    assert sorted(result_df.collect()) == [
        ("cloak", "croak", "creak", 6, 2, 12),
        ("cloaks", "cloak", "creak", 3, 1, 6),
        ("creak", None, "creak", 24, 2, None),
        ("creaks", None, "creaks", 13, 1, None),
        ("croak", "creak", "creak", 12, 3, 24),
        ("crook", None, "crook", 24, 1, None),
    ]


def test_splitting_skewed_states_and_long_words_preserves_all_pairs(
    spark, as_on_a_cluster
):
    rng = random.Random(3)
    short_words = [
        "".join(rng.choices("ab\0é😀", k=rng.randint(1, 6))) for _ in range(700)
    ]
    shared_affix_words = [
        "inter" + "".join(middle) + "ation" for middle in product("xyz", repeat=3)
    ]
    long_word = "q" * 150 + "r" * 150
    vocabulary = [
        *short_words,
        *shared_affix_words,
        long_word,
        long_word[1:],
        long_word + "s",
        "s" + long_word[1:],
        long_word[:77] + "s" + long_word[78:],
    ]
    words = [word for word in vocabulary for _ in range(rng.choice([1, 1, 2, 5, 11]))]
    result_df = group_variants(
        create_words_df(spark, words),
        VariantSettings(min_length=1, min_count=1, state_words=8),
    )
    assert_rows(result_df, spelling_groups(words, 1, 1))


def test_initial_states_respect_word_limit(spark):
    vocabulary = spark.range(3000).selectExpr(
        "concat('commonstart', lpad(id, 4, '0')) AS word", "3L AS n"
    )
    paths = spelling_variants._assign_initial_states(vocabulary, state_words=100)
    assert paths.groupBy("state").count().agg(F.max("count")).first()[0] <= 100


def test_job_handles_edge_case_duplicate_and_very_long_texts(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *["Colour COLOR colour, Écran écran×2 naïve na1ve"] * 3,
        "colors " * 50_000,
        "z" * 100_000,
    ]
    docs = documents(spark, texts).withColumns(
        {"word": lit(1), "doc_id": expr("nullif(doc_id DIV 2, 5)")}
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = spelling_groups(word for text in texts for word in latin_words(text))
    assert_rows(jobs.spelling_variants(spark, str(tmp_path)), expected)
    assert word_occurrences(docs).count() == sum(
        len(latin_words(text)) for text in texts
    )


def test_handles_empty_input_and_rejects_form_ratio_that_allows_cycles(spark):
    assert not group_variants(word_occurrences(documents(spark, []))).collect()
    with pytest.raises(ValueError, match="form_ratio"):
        group_variants(create_words_df(spark, []), VariantSettings(form_ratio=1))
