"""Tests for source mixing. All texts are synthetic."""

import math
from collections import Counter
from itertools import islice

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit, spark_partition_id

from tests.llm.brute_force import EDGE_CASE_TEXTS, create_df, mix_targets, split_words
from vitrine.llm import mixing
from vitrine.llm.mixing import MixSettings, mix_sources, source_schedule, source_targets
from vitrine.llm.stages import SOURCE_WEIGHTS
from vitrine.operators.layout import salted_join

SCHEMA = "doc_id bigint, text string, source string"
GOLDEN_RATIO_CONJUGATE = (math.sqrt(5) - 1) / 2


@given(st.lists(st.integers(0, 10**6), min_size=1, max_size=9))
def test_targets_match_iterative_redistribution(source_sizes):
    expected = mix_targets(dict(enumerate(source_sizes)))
    targets = source_targets(source_sizes, ([3, 1, 2] * 3)[: len(source_sizes)], 1.5, 2)
    assert targets == pytest.approx(
        [expected[index] for index in range(len(source_sizes))]
    )


def test_every_schedule_prefix_preserves_source_proportions(spark):
    block_counts = [6000, 0, 2900, 1000, 100]
    slots = np.array(sorted(source_schedule(spark, block_counts).collect()))
    assert slots[:, 0].tolist() == list(range(10_000))
    for index, count in enumerate(block_counts):
        source_mask = slots[:, 1] == index
        assert slots[source_mask, 2].tolist() == list(range(source_mask.sum()))
        assert (
            np.abs(source_mask.cumsum() - np.arange(1, 10_001) * count / 10_000).max()
            < 5
        )


def simulated_slots(mix, targets):
    """Count the words sampled from each row by filling each slot in order with its source's next block."""
    epochs_df = mix.documents.selectExpr("*", "explode(array(0, 1)) AS epoch")
    sorted_rows = epochs_df.orderBy(
        "epoch", expr("xxhash64(0, epoch, key)"), "row"
    ).collect()
    sources = sorted(targets, key=lambda name: (name is None, name))
    words = [
        iter(
            [
                row.row
                for row in sorted_rows
                if row.source == name
                for _ in range(row.size)
            ]
        )
        for name in sources
    ]
    bounds = np.cumsum([targets[name] for name in sources])
    word_counts = Counter()
    for slot in range(math.ceil(bounds[-1] / mix.block_words)):
        point = slot * GOLDEN_RATIO_CONJUGATE % 1
        word_counts.update(
            islice(
                words[np.searchsorted(bounds, point * bounds[-1], "right")],
                mix.block_words,
            )
        )
    return word_counts


def test_sources_meet_targets_regardless_of_partitioning(spark):
    rows = [
        (i, "w " * (i % 37), ["hot", "hot", "Zed", None, "é", "😀"][i % 6])
        for i in range(300)
    ]
    rows += (
        [(None, text, "odd") for text in EDGE_CASE_TEXTS]
        + [(300, None, "void"), (301, "w " * 9000, "long")]
        + rows[5:9]
    )
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))

    def run_mix(num_partitions):
        docs_df = create_df(spark, rows, SCHEMA, num_partitions).withColumns(
            {"size": lit("x"), "key": lit(0)}
        )
        return mix_sources(
            docs_df, SOURCE_WEIGHTS, MixSettings(block_words=16, source_blocks=1)
        )

    mix = run_mix(5)
    targets = mix_targets(source_sizes)
    sampled_sizes = Counter()
    actual = mix.taken().collect()
    assert Counter(row[1:] for row in actual) == Counter(
        row[1:] for row in run_mix(1).taken().collect()
    )
    assert len(actual) == len(rows) and mix.block_words == 16
    assert Counter({row.row: row.taken for row in actual}) == simulated_slots(
        mix, targets
    )
    for row in actual:
        assert 0 <= row.taken <= 2 * row.size
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= 3 * 16
        for source, target in targets.items()
    )


def test_block_size_shrinks_to_keep_small_source_near_target(spark):
    docs_df = create_df(
        spark, [(i, "w " * 500, "large" if i else "small") for i in range(100)], SCHEMA
    )
    totals_df = (
        mix_sources(docs_df, {"large": 99, "small": 1})
        .taken()
        .groupBy("source")
        .sum("taken")
    )
    assert dict(totals_df.collect()) == pytest.approx(
        {"large": 74_250, "small": 750}, abs=5
    )


def test_documents_are_interleaved_by_weight(spark):
    docs_df = create_df(
        spark,
        [(i, "w " * 10, "ab"[i % 2]) for i in range(400)] + [(400, "w", "unlisted")],
        SCHEMA,
    )
    settings = MixSettings(volume=1.0, block_words=10, source_blocks=1)
    mixed_rows = (
        mix_sources(docs_df, {"a": 3, "b": 1}, settings).in_order(docs_df).collect()
    )
    assert [row.source for row in mixed_rows] == [
        "ab"[slot * GOLDEN_RATIO_CONJUGATE % 1 >= 0.75] for slot in range(401)
    ]
    assert Counter(
        Counter(row.doc_id for row in mixed_rows if row.source == "a").values()
    ) == {1: 98, 2: 102}
    assert all(
        8 <= sum(row.source == "b" for row in mixed_rows[start : start + 40]) <= 12
        for start in range(360)
    )


def test_salted_join_spreads_heavily_duplicated_row_across_partitions(
    spark, as_on_a_cluster, monkeypatch
):
    joined_dfs = []
    monkeypatch.setattr(
        mixing,
        "salted_join",
        lambda *args: joined_dfs.append(salted_join(*args)) or joined_dfs[0],
    )
    docs_df = create_df(
        spark, [(0, "w w", "a")] * 6000 + [(i, "w", "a") for i in range(1, 100)], SCHEMA
    )
    mixed_df = mix_sources(docs_df, {"a": 1}, MixSettings(volume=2.0)).in_order(docs_df)
    assert Counter(row.doc_id for row in mixed_df.collect()) == {
        0: 12_000,
        **dict.fromkeys(range(1, 100), 2),
    }
    assert (
        max(
            row["count"]
            for row in joined_dfs[0].groupBy(spark_partition_id()).count().collect()
        )
        < 6000
    )


def test_handles_empty_input_and_rejects_too_many_sources(spark):
    assert (
        not mix_sources(create_df(spark, [], SCHEMA), SOURCE_WEIGHTS).taken().collect()
    )
    with pytest.raises(ValueError, match="more than 1 sources"):
        mix_sources(
            create_df(spark, [(0, "w", "a"), (1, "w", "b")], SCHEMA),
            {},
            MixSettings(max_sources=1),
        )
