"""Metrics for evaluating detected bounding boxes against ground-truth annotations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, lit

from vitrine.functions.arrays import name_at_index
from vitrine.functions.geometry import Box
from vitrine.operators.layout import prepare_lookup
from vitrine.operators.ranking import number_rows
from vitrine.sources.annotations import (
    SLOT_KEYS,
    explode_garment_slots,
    parse_documents,
)
from vitrine.sources.tables import rows_to_dataframe
from vitrine.vocabulary import GARMENT_CLASSES


def evaluate_detector(
    detections: DataFrame,
    annotations: DataFrame,
    thresholds: Sequence[int] = (50, 80, 90),
    min_overlap: float = 0.5,
) -> DataFrame:
    """Compute precision, recall and average precision per slot and confidence threshold, for files with detections.

    The true positive for a ground-truth box is the highest-scoring detection in its slot that meets ``min_overlap``.
    Raising the threshold (a percentage) only truncates the ranking, so detections are ranked once for all thresholds.
    """
    matched_annotations = annotations.join(
        detections.selectExpr("image_id AS file_id").distinct(), "file_id", "left_semi"
    )
    corners_sql = "struct(x AS x1, y AS y1, x + w AS x2, y + h AS y2)"
    ground_truth_sql = f"if(labelled AND x + y IS NOT NULL AND w > 0 AND h > 0, {corners_sql}, NULL) AS truth"
    slots = (
        explode_garment_slots(parse_documents(matched_annotations))
        .filter("readable")
        .selectExpr("file_id AS image_id", "slot", ground_truth_sql)
    )
    slots = prepare_lookup(slots)

    confident = (
        detections.drop("outline", "mask")
        .filter(col("score") > min(thresholds) / 100)
        .distinct()
    )
    boxes = confident.withColumn(
        "slot", name_at_index(col("class_id"), list(GARMENT_CLASSES.values()))
    )
    is_match = col("truth").isNotNull() & (
        F.round(Box.of().overlap(Box.of(col("truth"))), 9) >= min_overlap
    )
    evaluated = (
        boxes.join(slots, ["image_id", "slot"]).withColumn("ok", is_match).drop("truth")
    )
    ranked = number_rows(evaluated, [desc("score"), "image_id", "det_idx"], by=["slot"])
    best_match_aggs = expr("min(position) + 1 AS place"), F.max("score").alias("score")
    true_positives = number_rows(
        ranked.filter("ok").groupBy("slot", "image_id").agg(*best_match_aggs),
        ["place"],
        by=["slot"],
    )

    def aggregate_by_threshold(df: DataFrame, *aggregates: str) -> DataFrame:
        above_threshold = df.withColumn(
            "cut_percent", explode(lit(list(thresholds)))
        ).filter("score > cut_percent / 100D")
        return above_threshold.groupBy("slot", "cut_percent").agg(
            *map(expr, aggregates)
        )

    precision_sums = aggregate_by_threshold(
        true_positives, "count(*) AS hits", "sum((position + 1) / place) AS precisions"
    )
    return (
        rows_to_dataframe(
            detections.sparkSession,
            product(SLOT_KEYS, thresholds),
            "slot string, cut_percent int",
        )
        .join(slots.groupBy("slot").agg(count("truth").alias("truths")), "slot", "left")
        .join(
            aggregate_by_threshold(ranked, "count(*) AS detected"),
            ["slot", "cut_percent"],
            "left",
        )
        .join(precision_sums, ["slot", "cut_percent"], "left")
        .fillna(0)
        .selectExpr(
            "* EXCEPT (precisions)",
            "try_divide(hits, detected) AS precision",
            "try_divide(hits, truths) AS recall",
            "try_divide(precisions, truths) AS average_precision",
        )
    )
