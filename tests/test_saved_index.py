"""Tests for serving recommendations from a saved index."""

import re
from collections import defaultdict
from functools import partial
from pathlib import Path

from tests.brute_force import recommender as slow
from tests.support import DataSet, assert_rows, collect_rows, written_rows
from vitrine.operators import cosine_index
from vitrine.operators.cosine_index import CosineIndex
from vitrine.operators.recommender import Recommender
from vitrine.operators.requests import parse_fields, create_single_request, to_queries
from vitrine.plans.inputs import load_recommender
from vitrine.plans.recommend.jobs import saved_index_recommend
from vitrine.session import temporary_settings
from vitrine.sources import keyed_tables
from vitrine.sources.keyed_tables import KeyedTable


def test_saved_index_recommend(spark, data, out):
    scorers = {
        "whole": slow.eligible_scores,
        "split": partial(slow.eligible_scores, tokens=slow.split_tokens),
    }
    expected = [
        {"style_tokens": mode, **row}
        for mode in scorers
        for row in slow.recommendations(data, scorers[mode])
    ]
    assert_rows(saved_index_recommend(spark, data.dir, out), expected)
    assert_rows(written_rows(f"{out}/recommendations"), expected)


def catalog_of_rare_styles(folder):
    segment_categories = [
        (segment, category)
        for segment in ("female", "male")
        for category in ("셔츠", "팬츠")
    ] * 100
    common_fields = {"file_id": 1, "style_folder": "f", "detail": "d"}
    items = [
        dict(
            common_fields,
            item_id=n,
            segment=segment,
            category=category,
            style=f"s{n},plain",
            material=f"m{n % 7}",
        )
        for n, (segment, category) in enumerate(segment_categories)
    ]
    return DataSet.create(
        folder, {"garment_catalog": items, "garment_annotations": [{"file_id": 1}]}
    )


def test_loaded_recommender_does_not_rescan_or_reindex_items(
    spark, tmp_path, out, monkeypatch
):
    data = catalog_of_rare_styles(tmp_path / "data")
    load_recommender(spark, data.dir, "split").save(out)
    recommender = Recommender.load(spark, out)

    # Make any later attempt to read the items or rebuild the index fail.
    for file in [
        *(tmp_path / "data").iterdir(),
        *(tmp_path / "out/items").rglob("part-*"),
    ]:
        file.write_bytes(b"")
    monkeypatch.delattr(CosineIndex, "build")
    for item_id in (2, 42):
        request_df = create_single_request(
            spark,
            None,
            f"{{style=s{item_id}, detail=d, category=c, texture=new}}",
            None,
        )
        assert (
            recommender.recommend(to_queries(parse_fields(request_df)))
            .filter("rank = 1")
            .first()
            .item_id
            == item_id
        )


def test_single_request_prunes_unrelated_shards(spark, tmp_path, out, monkeypatch):
    monkeypatch.setattr(cosine_index, "BLOCK_ITEMS", 10)
    monkeypatch.setattr(keyed_tables, "SHARD_BYTES", 1500)
    recommender = load_recommender(
        spark, catalog_of_rare_styles(tmp_path / "data").dir, "split"
    )
    recommender.save(out)
    top = "{style=s42, detail=d, category=c, texture=x}"
    queries_df = to_queries(parse_fields(create_single_request(spark, None, top, None)))
    expected = collect_rows(recommender.recommend(queries_df))
    original_lookup = KeyedTable.lookup
    scanned = defaultdict(set)

    def spy_lookup(table, keys_df=None):
        df = original_lookup(table, keys_df)
        plan = df._jdf.queryExecution().executedPlan().toString()
        table_name, shards = re.search(
            r"/out/(\w+)], PartitionFilters: .*?(?:IN \(|INSET |= )([\d, ]+)", plan
        ).groups()
        assert re.search(r"PushedFilters: .*(In|EqualTo)\(address", plan)
        scanned[table_name] |= {f"shard={shard.strip()}" for shard in shards.split(",")}
        return df

    monkeypatch.setattr(KeyedTable, "lookup", spy_lookup)
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        assert_rows(Recommender.load(spark, out).recommend(queries_df), expected)
        assert (
            len(scanned["token_counts"]) <= 2
            and len(scanned["postings"]) <= 3
            and len(scanned["blocks"]) <= 7
        )
        for table_name, shards in scanned.items():
            pruned_files = [
                file
                for file in Path(out, table_name).rglob("part-*")
                if file.parent.name not in shards
            ]
            assert len(pruned_files) > 3 * len(shards)
            for file in pruned_files:
                file.write_bytes(b"spoilt")
        assert_rows(Recommender.load(spark, out).recommend(queries_df), expected)


def test_lookup_filters_by_key_unless_key_limit_is_exceeded(spark, out, monkeypatch):
    monkeypatch.setattr(keyed_tables, "_MOST_LISTED_KEYS", 5)
    metadata = KeyedTable.of(spark.range(100), ["id"]).save(out)
    table = KeyedTable.load(spark, out, metadata)
    assert [
        table.lookup(spark.range(key_count)).count() for key_count in (0, 5, 6)
    ] == [0, 5, 100]
