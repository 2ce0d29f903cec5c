"""Test catalog ingestion and export, hashed TF-IDF and approximate nearest neighbours."""

from collections import Counter

from tests.brute_force import files, recommender
from tests.support import assert_rows, collect_rows, written_json, written_rows
from vitrine.plans import get_check_queries
from vitrine.plans.catalog import jobs


def test_flat_catalog_ingest(spark, data, out):
    expected = data.once(files.flat_catalog)
    assert_rows(jobs.flat_catalog_ingest(spark, data.dir, out), expected)
    assert len(
        [row["raw"] for row in written_rows(f"{out}/lines/outcome=quarantined")]
    ) == sum(row["bad"] for row in expected)


def test_catalog_jsonl_ingest(spark, data, out):
    expected = files.json_catalog(data)
    assert_rows(jobs.catalog_jsonl_ingest(spark, data.dir, out), expected)
    assert len(written_rows(f"{out}/catalog/outcome=accepted/segment=male")) == sum(
        row["segment"] == "male" for row in expected
    )
    assert all(
        row["origin"]["path"].endswith(".jsonl")
        for row in written_rows(f"{out}/catalog/outcome=quarantined")
    )


def test_catalog_token_export(spark, data, out):
    complete_rows = [
        row
        for row in data.once(files.flat_catalog)
        if None not in row.values() and row["materials"]
    ]
    distinct_rows = {
        (row["file_path"], row["style"], row["category"], " ".join(row["materials"]))
        for row in complete_rows
    }
    expected = [
        {
            **dict(zip(("file_path", "style", "category", "material"), row)),
            "tokens": " ".join(row[1:]).split(" "),
        }
        for row in distinct_rows
    ]
    exported = collect_rows(jobs.catalog_token_export(spark, data.dir, out))
    assert_rows(exported, expected, ignore=["id"])
    assert len({row["id"] for row in exported}) == len(exported)
    assert_rows(written_json(f"{out}/catalog"), exported)
    (report,) = written_json(f"{out}/report")
    assert (report["exported"], report["dropped_as_repeats"]) == (
        len(distinct_rows),
        len(complete_rows) - len(distinct_rows),
    )


def test_catalog_hashed_tfidf(spark, data):
    actual = collect_rows(jobs.catalog_hashed_tfidf(spark, data.dir))
    buckets = {row["token"]: row["bucket"] for row in actual}
    documents = {
        item["item_id"]: recommender.full_tokens(item)
        for item in recommender.items(data)
    }
    vectorize = recommender.fit_tfidf(
        [tuple(map(buckets.get, tokens)) for tokens in documents.values()]
    )
    expected = [
        {
            "item_id": item_id,
            "token": token,
            "bucket": buckets[token],
            "unit_weight": vectorize(tuple(map(buckets.get, tokens)))[buckets[token]],
        }
        for item_id, tokens in documents.items()
        for token in set(tokens)
    ]
    assert_rows(actual, expected)
    assert all(0 <= bucket < 262_144 for bucket in buckets.values())
    assert (
        sum(count for count in Counter(buckets.values()).values() if count > 1)
        <= 10 + 2 * len(buckets) ** 2 / 262_144
    )


def test_similar_items_approx(spark, data):
    actual = collect_rows(jobs.similar_items_approx(spark, data.dir))
    exact_neighbours = [
        {name: row[name] for name in ("item_id", "rank", "score")}
        for row in data.sql(get_check_queries()["similar_items"])
    ]
    assert_rows(actual, exact_neighbours, ignore=["other_id"], tolerance=1.1e-6)

    tokens = {
        item["item_id"]: recommender.full_tokens(item)
        for item in recommender.items(data)
    }
    vectorize = recommender.fit_tfidf(list(tokens.values()))
    assert_rows(
        actual,
        [
            {
                **row,
                "score": recommender.cosine_similarity(
                    vectorize(tokens[row["item_id"]]),
                    vectorize(tokens[row["other_id"]]),
                ),
            }
            for row in actual
        ],
    )
    assert len(
        {
            (row["item_id"], row["other_id"])
            for row in actual
            if row["item_id"] != row["other_id"]
        }
    ) == len(actual)
