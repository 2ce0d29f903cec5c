"""Tests for the Jaccard join and connected components. All texts are synthetic."""

import random

import pytest
from pyspark.sql.functions import expr, lit

from tests.llm import brute_force
from tests.llm.brute_force import EDGE_CASE_TEXTS, documents, create_df, prose
from vitrine.llm import jaccard_join as operator
from vitrine.llm.components import connected_components
from vitrine.llm.jaccard_join import (
    JoinSettings,
    jaccard_join,
    near_duplicate_components,
)


def apply_random_edits(rng, text):
    words = text.split()
    start = rng.randrange(len(words) + 1)
    words[start : start + rng.randint(0, 3)] = [
        f"w{rng.randrange(10**6)}" for _ in range(rng.randint(0, 3))
    ]
    return " ".join(words)


def make_edit_chains(seed):
    """Generate chains of edited texts with similarities above and below the threshold, some sharing boilerplate."""
    rng = random.Random(seed)
    texts = [
        prose(i, rng.choice([3, 8, 20, 45, 90])) + f" {prose(999, 25)}" * (i % 2)
        for i in range(30)
    ]
    for _ in range(370):
        texts.append(apply_random_edits(rng, rng.choice(texts)))
    return texts


def test_components_match_brute_force(spark):
    long_text = prose(1, 170_000)
    at_threshold = ["a b c d e f g", "A b c d e f g h", "b c d e f g h i j"]
    texts = [
        *make_edit_chains(0),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *at_threshold,
        "Ü",
        "ü",
        long_text,
        long_text[100_000:],
        long_text[:500_000],
    ]
    sets = [brute_force.shingles(text) for text in texts]
    components = brute_force.components(range(len(sets)), brute_force.links(sets))
    docs_df = create_df(
        spark,
        [*enumerate(texts), (40, texts[40]), (None, texts[41])],
        "doc_id bigint, text string",
    )
    actual = near_duplicate_components(
        docs_df.withColumns({"size": lit("x"), "component_id": lit(0)})
    ).collect()
    expected = [(i, len(sets[i]), components[i]) for i in [*range(len(sets)), 40]] + [
        (None, len(sets[41]), None)
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize(
    "settings",
    [JoinSettings(group_sets=3), JoinSettings(shingle_words=2, threshold=0.4)],
)
def test_join_finds_all_similar_pairs_regardless_of_grouping(
    spark, as_on_a_cluster, settings
):
    texts = make_edit_chains(1)
    sets = [brute_force.shingles(text, settings.shingle_words) for text in texts]
    canonical_ids = {
        i: sets.index(shingles) if shingles else i for i, shingles in enumerate(sets)
    }
    links = brute_force.links(sets, round(100 * settings.threshold))
    result = jaccard_join(documents(spark, texts), settings)
    assert {
        row.doc_id: row.representative for row in result.membership.collect()
    } == canonical_ids
    expected = [
        (a, b, score)
        for (a, b), score in links.items()
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    assert sorted(map(tuple, result.links.collect())) == expected


@pytest.fixture
def compared(monkeypatch):
    """Record the number of set pairs compared in each call to `_open_groups`."""
    open_groups, counts = operator._open_groups, []

    def open_groups_spy(tiles_df, *args):
        counts.append(
            tiles_df.agg(
                expr("coalesce(sum(size(queries) * size(members)), 0)")
            ).first()[0]
        )
        return open_groups(tiles_df, *args)

    monkeypatch.setattr(operator, "_open_groups", open_groups_spy)
    return counts


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, compared):
    rng, original = random.Random(2), prose(2, 150)
    texts = [
        apply_random_edits(rng, apply_random_edits(rng, original)) for _ in range(3000)
    ] + [original] * 5
    assert {
        row.component_id
        for row in near_duplicate_components(documents(spark, texts)).collect()
    } == {0}
    assert sum(compared) < 10 * len(texts)


def make_filled_forms(count, values=4):
    """Generate forms from a 150-word template with ten fields. Two forms match if at most four fields differ."""
    rng = random.Random(4)
    words = prose(4, 150).split()
    return [
        " ".join(
            f"field{i}value{rng.randrange(values)}" if i % 15 == 7 else word
            for i, word in enumerate(words)
        )
        for _ in range(count)
    ]


def test_comparisons_scale_near_linearly_for_templated_documents(spark, compared):
    totals = []
    for count in (4000, 8000):
        components_df = near_duplicate_components(
            documents(spark, make_filled_forms(count))
        )
        assert {row.component_id for row in components_df.collect()} == {0}
        totals.append(sum(compared) - sum(totals))
    assert totals[1] < 2.6 * totals[0] and totals[1] < 8000**2 / 10


def test_merging_dense_groups_preserves_exact_components(spark):
    texts = [*make_filled_forms(500, values=6), *make_edit_chains(2)]
    sets = [brute_force.shingles(text) for text in texts]
    expected = brute_force.components(range(len(sets)), brute_force.links(sets))
    components_df = near_duplicate_components(
        documents(spark, texts), JoinSettings(group_sets=20, crowd_groups=2)
    )
    assert {row.doc_id: row.component_id for row in components_df.collect()} == expected


def test_handles_empty_input(spark):
    assert not near_duplicate_components(documents(spark, [])).collect()


def test_connected_components_on_shuffled_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((299, leaf) for leaf in range(200, 300))]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        create_df(spark, edges, "a bigint, b bigint")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
