"""Tests for the URL filter rules and the fallback boosted-tree classifier. All URLs are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.brute_force import SYLLABLES, create_df
from tests.support import assert_rows
from vitrine.llm import jobs, url_filter
from vitrine.llm.boosting import BoostingSettings
from vitrine.llm.boosting_sql import fit_on_dataframe, probability
from vitrine.llm.jobs import URL_RULES
from vitrine.llm.url_filter import (
    UNWANTED_HOST_WORDS,
    UrlRule,
    fit_url_model,
    classify_urls,
)

LABELLED_SCHEMA = "url string, blocked boolean"


def labelled_url(seed):
    rng = random.Random(seed)
    name = rng.choice(["", "-"]).join(rng.choices(SYLLABLES, k=4))
    return [
        (f"http://{name}{rng.randrange(10**5, 10**7)}.example/a", True),
        (f"http://{name}.example/go?" + "&".join(f"{key}=1" for key in name), True),
        (f"https://{name}.invalid/{name}", True),
        (f"https://{name}.example/{name}", False),
        (f"https://www.{name}.example/news/{rng.randrange(10_000)}?page=2", False),
        (f"https://casino.{name}.example/", True),
        (f"https://roads.{name}.example/casino", False),
    ][seed % 7]


@pytest.fixture(scope="module")
def trained(spark):
    return fit_url_model(
        create_df(spark, map(labelled_url, range(1000)), LABELLED_SCHEMA)
    )


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_url_model(
        create_df(spark, [(None, True), ("http://a.example/", None)], LABELLED_SCHEMA)
    )


def test_parses_urls_and_applies_rules(spark, untrained):
    cases = [
        ("https://Shop.COM/Path?q=/x#y", "shop.com", "/Path", "com/", "allow"),
        (
            "http://a.example.com/en/1",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://x.www.example.com/en/",
            "x.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
        ("http://net/fr/", "net", "/fr/", "net/fr/", "block"),
        ("http://a.net/ES/", "a.net", "/ES/", None, "allow"),
        ("http://example.com?u=http://a.net/es/", "example.com", "", None, "allow"),
        ("x\n://É.Org/a\nb#c", "É.org", "/a\nb", None, "allow"),
        ("http://a.org/" + "9" * 200_000, "a.org", "/" + "9" * 200_000, None, "allow"),
        *[(url, "", "", None, "allow") for url in ("example.com/en/", "", None, None)],
    ]
    pages = create_df(spark, [case[:1] for case in cases], "url string")
    pages = pages.withColumns({"host": lit(1), "carried": lit(2), "score": lit(3)})
    expected = [
        dict(zip(["url", "host", "path", "rule", "verdict"], case), carried=2, score=3)
        for case in cases
    ]
    assert_rows(
        classify_urls(pages, untrained, URL_RULES),
        [{**row, "block_score": 0.5} for row in expected],
    )
    assert not classify_urls(pages.limit(0), untrained).collect()


def test_block_rule_takes_precedence_on_tie(spark, untrained):
    rules = [UrlRule("allow", "a.example"), UrlRule("block", "a.example")]
    assert (
        classify_urls(
            create_df(spark, [("http://a.example/",)], "url string"), untrained, rules
        )
        .first()
        .verdict
        == "block"
    )


def test_model_classifies_unseen_urls_using_multiple_features_without_python_udfs(
    spark, trained
):
    result_df = classify_urls(
        create_df(spark, map(labelled_url, range(1000, 1300)), LABELLED_SCHEMA), trained
    )
    assert len(set(trained.trees.features[np.isfinite(trained.trees.thresholds)])) >= 4
    assert (
        np.mean(
            [(row.verdict == "block") == row.blocked for row in result_df.collect()]
        )
        > 0.97
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [keyword for keyword in ("Python", "Arrow", "Pandas") if keyword in plan]


def test_stump_fitted_on_dataframe_has_newton_step_leaf_values(spark):
    train_df = create_df(spark, [(0, False)] * 8 + [(5, True)] * 8, "x int, y boolean")
    model = fit_on_dataframe(
        train_df, ["x"], "y", BoostingSettings(trees=1, depth=1, learning_rate=1.0)
    )
    assert model.leaves[0] == pytest.approx([-4 / 3, 4 / 3])
    scores = sorted(
        row[0]
        for row in train_df.distinct().select(probability(model, ["x"])).collect()
    )
    assert scores == pytest.approx(
        [1 / (1 + math.exp(4 / 3)), 1 / (1 + math.exp(-4 / 3))]
    )
    assert scores == pytest.approx(model.probabilities(np.array([[0], [5]])))


def expected_feature_bins(url, labelled_rows):
    def parse_url(text):
        return re.search("://([^/?#]*)([^?#]*)", text).groups()

    def digit_ratio(text):
        return sum(map(str.isdigit, text)) / len(text)

    def entropy(text):
        return -sum(
            count / len(text) * math.log2(count / len(text))
            for count in Counter(text).values()
        )

    (host, path), block_rates, log_host_counts = parse_url(url), [], []
    for depth in (1, 2):
        suffix_rows = [
            row
            for row in labelled_rows
            if parse_url(row[0])[0].split(".")[-depth:] == host.split(".")[-depth:]
        ]
        num_hosts = len({parse_url(other_url)[0] for other_url, _ in suffix_rows})
        block_rates.append(
            sum(blocked for _, blocked in suffix_rows) / len(suffix_rows) / 0.02
            if num_hosts >= 10
            else 0
        )
        log_host_counts.append(math.log2(1 + num_hosts) if num_hosts >= 10 else 0)
    values = [
        *(
            host.count("-"),
            host.count("."),
            len(host) / 2,
            digit_ratio(host) / 0.05,
            entropy(host) / 0.2,
        ),
        sum(word in UNWANTED_HOST_WORDS for word in re.findall("[a-z]+", host)),
        *(len(url) / 8, digit_ratio(url) / 0.05, entropy(url) / 0.2),
        *(
            len(re.findall("[^/]+", path)),
            len(re.findall("[^&]+", url.partition("?")[2])),
        ),
    ]
    return [
        min(math.floor(value), 63)
        for value in (*values, *block_rates, *log_host_counts)
    ]


def test_job_scores_match_model_on_brute_force_features(
    spark, tmp_path, monkeypatch, trained
):
    labelled_rows = list(map(labelled_url, range(1000)))
    urls = [labelled_url(seed)[0] for seed in range(2000, 2100)]
    create_df(spark, enumerate(urls), "page_id bigint, url string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    create_df(spark, labelled_rows, LABELLED_SCHEMA).write.parquet(
        f"{tmp_path}/labelled_urls.parquet"
    )
    monkeypatch.setattr(
        jobs,
        "fit_url_model",
        lambda df: trained if df.count() == len(labelled_rows) else None,
    )
    actual = sorted(jobs.url_verdicts(spark, str(tmp_path)).collect())
    bins = np.array([expected_feature_bins(url, labelled_rows) for url in urls])
    parsed_df = url_filter._parse_urls(
        create_df(spark, enumerate(urls), "id int, url string"), col("id")
    )
    features_df = url_filter._binned_features(parsed_df, trained.suffixes)
    assert [list(row[3:]) for row in sorted(features_df.collect())] == bins.tolist()
    scores = trained.trees.probabilities(bins)
    assert [row.block_score for row in actual] == pytest.approx(scores)
    assert [row.verdict for row in actual] == [
        "block" if score > 0.5 else "allow" for score in scores
    ]
