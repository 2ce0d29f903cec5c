"""Tests for large-input code paths and query plan regressions."""

import pytest

from tests.brute_force import cameras, recommender
from tests.support import assert_rows, collect_rows
from vitrine.operators import layout
from vitrine.plans import get_all_jobs, get_check_queries
from vitrine.session import temporary_settings
from vitrine.workspace import materialize


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_small_lookups_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(layout, "BROADCAST_BYTES", 10_000)
    facts_df = spark.range(100)
    for payload_size, strategy in [(1, "BroadcastHashJoin"), (500, "SortMergeJoin")]:
        lookup_df = layout.prepare_lookup(
            facts_df.selectExpr(
                "id", f"struct(array(repeat('x', {payload_size}))) AS payload"
            )
        )
        assert strategy in get_executed_plan(facts_df.join(lookup_df, "id"))


def test_aqe_splits_skewed_partition_in_large_lookup_join(spark, as_on_a_cluster):
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with temporary_settings(spark, skew_settings):
        facts_df = spark.range(0, 60_000, 1, 8).selectExpr(
            "if(id % 9 > 0, 0, id) AS key", "id"
        )
        joined_df = facts_df.join(
            layout.prepare_lookup(facts_df.groupBy("key").count()), "key"
        )
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_executed_plan(joined_df)


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(3)
    for _ in range(9):
        df = materialize(
            df.join(df.alias("second"), "id").join(df.alias("third"), "id")
        )
    assert (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length()
        < 1000
    )
    assert sorted(df.collect()) == [(0,), (1,), (2,)]


def test_salted_join_matches_unsalted_join(spark):
    left_df = spark.range(40).selectExpr("id AS a", "id DIV 30 AS key")
    right_df = spark.range(90).selectExpr("id AS b", "id DIV 88 AS key")
    assert_rows(
        layout.salted_join(left_df, right_df, ["key"], "b", block=7),
        collect_rows(left_df.join(right_df, "key")),
    )


@pytest.mark.parametrize(
    "name",
    [
        "similar_items",
        "similar_pairs",
        "catalog_one_hot",
        "wine_outliers",
        "wine_rank_correlation",
    ],
)
def test_jobs_match_reference_sql_without_broadcast(
    spark, handmade, as_on_a_cluster, name
):
    assert_rows(
        get_all_jobs()[name](spark, handmade.dir),
        handmade.sql(get_check_queries()[name]),
    )


def test_outfits_and_estimates_match_reference_without_broadcast(
    spark, handmade, as_on_a_cluster
):
    assert_rows(
        get_all_jobs()["recommend_outfits"](spark, handmade.dir),
        handmade.once(recommender.outfits),
    )
    assert_rows(
        get_all_jobs()["track_estimates"](spark, handmade.dir),
        cameras.estimates(handmade, "ts"),
    )
