"""Compare recommendations, outfits and responses with a brute-force reference that scores every query-item pair."""

import json
from collections import Counter, defaultdict

import pytest

from tests.brute_force import pictures
from tests.brute_force import recommender as slow
from tests.support import DataSet, assert_rows, collect_rows, written_json, written_rows
from vitrine.operators.requests import parse_fields, create_single_request, to_queries
from vitrine.plans.inputs import load_recommender
from vitrine.plans.recommend import jobs


def test_request_parse(spark, data, out):
    assert_rows(jobs.request_parse(spark, data.dir, out), slow.queries(data))
    assert all(
        row["malformed"] is not None
        for row in written_rows(f"{out}/requests/outcome=quarantined")
    )


def test_candidate_pools(spark, data):
    catalog, expected = slow.items(data), []
    for query in slow.queries(data):
        tiers_used, candidates = slow.candidate_pool(query, catalog)
        pool_stats = {
            "tiers_used": tiers_used,
            "pool_size": 1 + len(candidates),
            "distinct_items": len({item["item_id"] for item in candidates}),
        }
        expected.append(
            {"post_id": query["post_id"], "side": query["side"], **pool_stats}
        )
    assert_rows(jobs.candidate_pools(spark, data.dir), expected)


def test_recommend_garments(spark, data, out):
    assert_rows(
        jobs.recommend_garments(spark, data.dir, out), data.once(slow.recommendations)
    )
    assert_rows(written_rows(f"{out}/recommendations"), data.once(slow.recommendations))


def test_single_request_matches_batch_result(spark, handmade):
    post_id, form = slow.outfit_posts(handmade)[2]
    request_df = create_single_request(
        spark, form["gender"], form["top"], form["bottom"], post_id
    )
    result_df = load_recommender(spark, handmade.dir).recommend(
        to_queries(parse_fields(request_df))
    )
    assert_rows(
        result_df,
        [
            row
            for row in handmade.once(slow.recommendations)
            if row["post_id"] == post_id
        ],
    )


def test_recommend_varied_ties(spark, data):
    result = collect_rows(jobs.recommend_varied_ties(spark, data.dir))
    expected = [
        {
            **{name: row[name] for name in ("post_id", "side", "rank")},
            "score": round(row["score"], 6),
        }
        for row in data.once(slow.recommendations)
    ]
    assert_rows(result, expected, ignore=("item_id", "category"))

    rows_by_query = defaultdict(list)
    for row in result:
        rows_by_query[row["post_id"], row["side"]].append(row)
    for query, scored_items in data.once(slow.eligible_scores):
        rows = rows_by_query[query["post_id"], query["side"]]
        eligible = {
            item["item_id"]: (item["category"], round(score, 6))
            for score, item in scored_items
        }
        assert all(
            eligible[row["item_id"]] == (row["category"], row["score"]) for row in rows
        )
        assert len({row["item_id"] for row in rows}) == len(rows)
        assert (
            max(Counter(row["category"] for row in rows).values(), default=0)
            <= slow.CATEGORY_LIMITS[query["side"]]
        )


def test_seeded_tie_breaking_is_independent_of_other_posts(spark, handmade):
    recommender = load_recommender(spark, handmade.dir)
    queries_df = jobs.request_parse(spark, handmade.dir)
    batch_result_df = recommender.recommend(queries_df, tie_seed=3).filter(
        "post_id = 0"
    )
    assert_rows(
        recommender.recommend(queries_df.filter("post_id = 0"), tie_seed=3),
        collect_rows(batch_result_df),
    )


def test_recommend_one_per_category(spark, data):
    assert_rows(
        jobs.recommend_one_per_category(spark, data.dir), slow.one_per_category(data)
    )


def test_request_nearest_items(spark, data):
    assert_rows(jobs.request_nearest_items(spark, data.dir), slow.nearest_items(data))


def test_crop_reconcile(spark, data):
    assert_rows(jobs.crop_reconcile(spark, data.dir), data.once(slow.crops))


def test_recommend_outfits(spark, data):
    assert_rows(jobs.recommend_outfits(spark, data.dir), data.once(slow.outfits))


def test_outfit_responses(spark, data, out):
    selected = slow.selected_items(data)
    outfit_counts = Counter(row["post_id"] for row in data.once(slow.outfits))
    requested = {
        (query["post_id"], query["side"]): (query["style"], query["category"])
        for query in slow.queries(data)
    }

    def build_entry(post_id, side, item):
        label_candidates = [
            (slow.normalize_styles(item["style"]), item["category"]),
            requested[post_id, side],
            ("모던, 컨템포러리", "의류"),
        ]
        context, title = next(filter(all, label_candidates))
        return {
            "image": f"static/{side}/{item['file_id']}.png",
            "context": context,
            "title": title,
        }

    expected = []
    for post_id, _ in slow.outfit_posts(data):
        response = {
            side: [build_entry(post_id, side, item) for item in selected[post_id, side]]
            for side in ("top", "bottom")
        }
        response["recommend"] = [
            f"static/recommend/{post_id}_{i + 1}.png"
            for i in range(outfit_counts[post_id])
        ]
        counts = dict(zip(("tops", "bottoms", "outfits"), map(len, response.values())))
        expected.append(
            {
                "post_id": post_id,
                **counts,
                "response": json.dumps(
                    response, ensure_ascii=False, separators=(",", ":")
                ),
            }
        )
    assert_rows(jobs.outfit_responses(spark, data.dir, out), expected)
    assert_rows(written_json(f"{out}/responses"), expected)


def test_outfit_images(spark, data):
    crops = {
        (region["file_id"], region["slot"]): crop
        for region, crop, _ in data.once(pictures.garment_crops)
    }
    slots = {
        (crop["file_id"], crop["side"]): crop["slot"] for crop in data.once(slow.crops)
    }
    expected, expected_means = [], {}
    for file_ids, post_count in Counter(
        (row["top_file_id"], row["bottom_file_id"]) for row in data.once(slow.outfits)
    ).items():
        parts = [
            crops.get((file_id, slots[file_id, side]))
            for file_id, side in zip(file_ids, ("top", "bottom"))
            if file_id is not None
        ]
        if all(part is not None for part in parts):
            name = "_".join(
                "" if file_id is None else str(file_id) for file_id in file_ids
            )
            height = sum(map(len, parts))
            expected.append(
                dict(
                    outfit=name,
                    posts=post_count,
                    stack_width=parts[-1].shape[1],
                    stack_height=height,
                    width=450,
                    height=900,
                )
            )
            expected_means[name] = (
                sum(part.mean() * len(part) for part in parts) / height
            )

    rendered = collect_rows(jobs.outfit_images(spark, data.dir))
    assert_rows(rendered, expected, ignore=["mean_level"])
    assert {row["outfit"]: row["mean_level"] for row in rendered} == pytest.approx(
        expected_means, abs=1
    )


def test_empty_catalog_returns_empty_responses(spark, handmade, tmp_path):
    data = DataSet.create(tmp_path, {"form_posts": handmade.stored("form_posts")})
    responses = [
        row["response"] for row in collect_rows(jobs.outfit_responses(spark, data.dir))
    ]
    assert responses == ['{"top":[],"bottom":[],"recommend":[]}'] * len(
        slow.outfit_posts(data)
    )
