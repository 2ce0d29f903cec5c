"""Allow or block URLs using explicit rules, falling back to boosted trees over URL features.

Parsing, features, training histograms and scoring are all Spark SQL expressions. No Python runs on the executors.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    lit,
    regexp_extract,
    struct,
    substring_index,
    translate,
    when,
)

from vitrine.llm.boosting import BoostedTrees, BoostingSettings
from vitrine.llm.boosting_sql import fit_on_dataframe, probability
from vitrine.llm.frames import columns_except
from vitrine.operators.layout import prepare_lookup

URL_BOOSTING = BoostingSettings(
    trees=10, depth=4, learning_rate=0.6, l2=5.0, min_gain=0.5
)

# Hostname keywords that indicate gambling, adult, pharmacy, advertising and spam sites.
UNWANTED_HOST_WORDS = (
    *("casino", "poker", "bets", "betting"),
    *("adult", "porn", "xxx"),
    *("pills", "viagra"),
    *("ads", "adserver", "spam", "warez"),
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_SUFFIX_LABELS = {"top_level": 1, "domain": 2}
_UNWANTED = f"(?<![a-z])(?:{'|'.join(UNWANTED_HOST_WORDS)})(?![a-z])"


def _entropy_sql(column: str) -> str:
    frequency_sql = (
        f"(length({column}) - length(replace({column}, c))) / length({column})"
    )
    frequencies_sql = f"transform(array_remove(array_distinct(split({column}, '')), ''), c -> {frequency_sql})"
    return f"aggregate({frequencies_sql}, 0D, (bits, p) -> bits - p * coalesce(log2(p), 0))"


def _char_count_sql(column: str, characters: str) -> str:
    return f"(length({column}) - length(translate({column}, '{characters}', '')))"


# SQL expression and histogram bin width for each feature. Larger values are clamped to the last bin.
_FEATURES = {
    "host_hyphens": (_char_count_sql("host", "-"), 1),
    "host_depth": (_char_count_sql("host", "."), 1),
    "host_length": ("length(host)", 2),
    "host_digit_ratio": (
        f"{_char_count_sql('host', string.digits)} / greatest(length(host), 1)",
        0.05,
    ),
    "host_entropy": (_entropy_sql("host"), 0.2),
    "host_unwanted_words": (f"regexp_count(host, '{_UNWANTED}')", 1),
    "url_length": ("length(url)", 8),
    "url_digit_ratio": (
        f"{_char_count_sql('url', string.digits)} / greatest(length(url), 1)",
        0.05,
    ),
    "url_entropy": (_entropy_sql("url"), 0.2),
    "path_depth": ("regexp_count(path, '[^/]+')", 1),
    "parameters": (
        "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)', 1), '[^&]+')",
        1,
    ),
    **{
        f"{suffix}_block_rate": (f"coalesce({suffix}.block_rate, 0)", 0.02)
        for suffix in _SUFFIX_LABELS
    },
    **{
        f"{suffix}_familiarity": (f"log2(1 + coalesce({suffix}.hosts, 0))", 1)
        for suffix in _SUFFIX_LABELS
    },
}


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a host and its subdomains, matching paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


class UrlModel(NamedTuple):
    """Boosted trees and a lookup table of the labelled host count and block rate for each common host suffix."""

    trees: BoostedTrees
    suffixes: DataFrame


def _url() -> Column:
    return coalesce("url", lit(""))


def _host() -> Column:
    return translate(
        regexp_extract(_url(), _HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def _parse_urls(urls: DataFrame, passthrough: Column) -> DataFrame:
    path = regexp_extract(_url(), _HOST_AND_PATH, 2)
    return urls.select(
        passthrough.alias("carried"),
        _url().alias("url"),
        _host().alias("host"),
        path.alias("path"),
    )


def _binned_features(parsed: DataFrame, suffix_stats: DataFrame) -> DataFrame:
    for name, n_labels in _SUFFIX_LABELS.items():
        lookup = suffix_stats.select(
            "suffix", struct("hosts", "block_rate").alias(name)
        )
        parsed = parsed.withColumn(
            "suffix", substring_index("host", ".", -n_labels)
        ).join(lookup, "suffix", "left")
    bin_exprs = (
        f"int(least(floor(({expr}) / {bin_width}), {URL_BOOSTING.bins - 1})) AS {name}"
        for name, (expr, bin_width) in _FEATURES.items()
    )
    return parsed.selectExpr("carried", "host", "path", *bin_exprs)


def fit_url_model(
    labelled: DataFrame,
    n_trees: int = URL_BOOSTING.trees,
    depth: int = URL_BOOSTING.depth,
    min_suffix_hosts: int = 10,
) -> UrlModel:
    """Train on all rows with a non-null ``url`` and boolean ``blocked``. Rows are not deduplicated.

    Statistics are kept only for suffixes with at least ``min_suffix_hosts`` labelled hosts. With fewer, the block rate
    would leak their labels and not generalise to unseen hosts. With no labelled rows, the model scores every URL 0.5.
    """
    parsed = _parse_urls(
        labelled.filter("url IS NOT NULL AND blocked IS NOT NULL"), col("blocked")
    )
    suffixes = array_distinct(
        array(*(substring_index("host", ".", -n) for n in _SUFFIX_LABELS.values()))
    )
    suffix_stats = prepare_lookup(
        parsed.select("carried", "host", explode(suffixes).alias("suffix"))
        .groupBy("suffix")
        .agg(
            count_distinct("host").alias("hosts"),
            F.expr("count_if(carried) / count(*) AS block_rate"),
        )
        .filter(col("hosts") >= min_suffix_hosts)
    )
    settings = URL_BOOSTING._replace(trees=n_trees, depth=depth)
    return UrlModel(
        fit_on_dataframe(
            _binned_features(parsed, suffix_stats), list(_FEATURES), "carried", settings
        ),
        suffix_stats,
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest matching rule. Block rules take precedence on ties."""
    matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (
                -len(rule.host + rule.path),
                rule.verdict != "block",
                rule,
            ),
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<name string, verdict string>"))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule``, ``verdict`` and ``block_score`` for each row's ``url``.

    If no rule matches, a URL is blocked when its score exceeds ``threshold``. A URL that is null or has no ``://`` gets
    an empty host and path and is still scored. There is no length limit. Each input row, including duplicates, yields
    one output row, and empty input yields none. Existing columns with the output names are replaced; others are kept.
    """
    features = _binned_features(_parse_urls(pages, struct("*")), model.suffixes)
    scored = features.withColumns(
        {
            "fit": _match_longest_rule(rules),
            "score": probability(model.trees, list(_FEATURES)),
        }
    )
    results = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("fit.name"),
        "verdict": coalesce(
            "fit.verdict", when(col("score") > threshold, "block").otherwise("allow")
        ),
        "block_score": col("score"),
    }
    return scored.select(
        *columns_except(pages, results, "carried"),
        *(results[name].alias(name) for name in results),
    )
