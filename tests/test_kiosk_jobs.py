"""Tests for end-to-end kiosk visits and detector evaluation."""

from collections import Counter, defaultdict

from tests.brute_force import annotations, recommender
from tests.support import DataSet, assert_rows, written_json
from tests.test_detections import overlap
from vitrine.operators.recommender import Recommender
from vitrine.operators.visits import recommend_for_visits
from vitrine.plans import get_check_queries
from vitrine.plans.inputs import load_recommender
from vitrine.plans.kiosk import jobs
from vitrine.vocabulary import GARMENT_CLASSES


def test_visit_recommendations_match_equivalent_form_request(
    spark, data_sets, tmp_path, out
):
    data, forms = data_sets("sf0.001"), {}
    for analysis in data.sql(get_check_queries()["kiosk_photo_analysis"]):
        for segment, gender in {"female": "{gender=여성}", "male": None}.items():
            form = forms.setdefault((analysis["post_id"], segment), {"gender": gender})
            if analysis["style"] and analysis["texture"] and analysis["detail"]:
                form[analysis["slot"]] = (
                    f"{{style={analysis['style']}, detail=, category=, texture={analysis['texture']}}}"
                )
    posts = [
        {"post_id": post_id, "route": "outfit", "form": form}
        for post_id, form in enumerate(forms.values())
    ]
    reference_tables = {
        name: data.stored(name) for name in ("garment_catalog", "garment_annotations")
    }
    form_data = DataSet.create(
        tmp_path / "typed", {"form_posts": posts, **reference_tables}
    )
    item_ids = defaultdict(list)
    for row in form_data.once(recommender.recommendations):
        item_ids[row["post_id"], row["side"]].append(row["item_id"])
    outfit_counts = Counter(row["post_id"] for row in recommender.outfits(form_data))
    expected = [
        dict(
            post_id=post_id,
            segment=segment,
            tops=item_ids[n, "top"],
            bottoms=item_ids[n, "bottom"],
            outfits=outfit_counts[n],
        )
        for n, (post_id, segment) in enumerate(forms)
    ]
    assert_rows(jobs.kiosk_visit_outfits(spark, data.dir, out), expected)
    assert (
        sum(len(response["outfits"]) for response in written_json(f"{out}/answers"))
        == outfit_counts.total()
        > 0
    )


def test_garment_queries_are_deduplicated_and_outfits_are_built_after_joins(
    spark, handmade, as_on_a_cluster, monkeypatch
):
    original_recommend = Recommender.recommend
    captured_queries = []
    monkeypatch.setattr(
        Recommender,
        "recommend",
        lambda self, queries, key: captured_queries.append(queries)
        or original_recommend(self, queries, key=key),
    )
    garment_expr = "named_struct('style', '모던', 'texture', '우븐', 'detail', if(id % {} = 0, '', '포켓')) AS {}"
    analyses_df = spark.range(60).selectExpr(
        "id AS post_id", garment_expr.format(2, "top"), garment_expr.format(3, "bottom")
    )
    annotations_df = spark.read.parquet(f"{handmade.dir}/garment_annotations.parquet")
    responses_df = recommend_for_visits(
        analyses_df, load_recommender(spark, handmade.dir), annotations_df
    )
    assert [queries.count() for queries in captured_queries] == [4]
    assert (
        "top_only"
        not in responses_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .partition("Join")[2]
    )
    rows = {
        (row.post_id, row.segment): (row.tops, row.bottoms, row.outfits)
        for row in responses_df.collect()
    }
    assert len(rows) == 120 and all(rows[1, "female"]) and not any(rows[0, "female"])
    assert all(
        response == rows[post_id % 6, segment]
        for (post_id, segment), response in rows.items()
    )


def expected_evaluation(data):
    detections = sorted(data.rows("detections"), key=lambda row: -row["score"])
    detected_ids = {row["image_id"] for row in detections}
    slots = dict(enumerate(GARMENT_CLASSES.values()))
    valid_docs = {
        row["file_id"]: doc
        for row, doc in annotations.documents(data)
        if doc is not None
    }
    for slot in annotations.SLOTS:
        ground_truth = {}
        for file_id in detected_ids & set(valid_docs):
            x, y, w, h = box = annotations.rectangle(valid_docs[file_id], slot)
            if (
                annotations.get_first_object(valid_docs[file_id], "라벨링", slot)
                and None not in box
                and min(w, h) > 0
            ):
                ground_truth[file_id] = {"x1": x, "y1": y, "x2": x + w, "y2": y + h}
        slot_detections = [
            row
            for row in detections
            if row["image_id"] in valid_docs and slots.get(row["class_id"]) == slot
        ]
        for threshold in (50, 80, 90):
            predictions = [
                row for row in slot_detections if row["score"] > threshold / 100
            ]
            hits = {}
            for rank, row in enumerate(predictions, 1):
                if (
                    row["image_id"] in ground_truth
                    and overlap(row, ground_truth[row["image_id"]]) >= 0.5
                ):
                    hits.setdefault(row["image_id"], (len(hits) + 1) / rank)
            yield {
                **dict(
                    slot=slot,
                    cut_percent=threshold,
                    truths=len(ground_truth),
                    detected=len(predictions),
                    hits=len(hits),
                ),
                "precision": len(hits) / len(predictions) if predictions else None,
                "recall": len(hits) / len(ground_truth) if ground_truth else None,
                "average_precision": (
                    sum(hits.values()) / len(ground_truth) if ground_truth else None
                ),
            }


def test_detector_evaluation(spark, data):
    assert_rows(jobs.detector_evaluation(spark, data.dir), expected_evaluation(data))


def test_detector_evaluation_on_generated_tables(spark, data_sets):
    test_detector_evaluation(spark, data_sets("sf0.01"))
