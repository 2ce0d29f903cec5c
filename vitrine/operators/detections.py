"""Post-processing of the garment detector's output."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    col,
    collect_list,
    count,
    exists,
    expr,
    get,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from vitrine.functions.arrays import let, name_at_index
from vitrine.functions.geometry import Box
from vitrine.operators.layout import prepare_lookup, widen
from vitrine.operators.ranking import top_per_group
from vitrine.vocabulary import GARMENT_CLASSES
from vitrine.workspace import materialize, materialize_with_metrics

_GROUP = ["image_id", "class_id"]
_FULL_CELL = 32


def first_detections(detections: DataFrame) -> DataFrame:
    """Return each image's first detection (``det_idx``, ``class_name``, ``score``) and detection count (``found``)."""
    first_per_image = (
        detections.select("image_id", "det_idx", "class_id", "score")
        .distinct()
        .groupBy("image_id")
        .agg(
            expr("min(det_idx) AS det_idx"),
            expr("min_by(class_id, det_idx) AS class_id"),
            expr("min_by(score, det_idx) AS score"),
            expr("int(count(*)) AS found"),
        )
    )
    return first_per_image.select(
        "image_id",
        "det_idx",
        name_at_index(col("class_id"), list(GARMENT_CLASSES)).alias("class_name"),
        "score",
        "found",
    )


def pick_centred(
    detections: DataFrame,
    min_score: float = 0.5,
    centre_x: int = 960,
    min_bottom_y: int = 600,
) -> DataFrame:
    """Select the top and bottom garments nearest each image's vertical centre line, with their centre coordinates.

    Everything but legwear counts as a top. A bottom must have its centre lower in the image than ``min_bottom_y``.
    """
    slots = [
        "bottom" if slot == "bottom" else "top" for slot in GARMENT_CLASSES.values()
    ]
    cx, cy = Box.of().truncated().centre
    return (
        detections.filter(col("score") > min_score)
        .select(
            "image_id",
            "det_idx",
            name_at_index(col("class_id"), slots).alias("slot"),
            cx.cast("int").alias("cx"),
            cy.cast("int").alias("cy"),
        )
        .filter(f"slot = 'top' OR (slot = 'bottom' AND cy > {min_bottom_y})")
        .groupBy("image_id", "slot")
        .agg(
            expr(
                f"min(struct(abs(cx - {centre_x}) AS distance, det_idx, cx, cy)) AS pick"
            )
        )
        .select("image_id", "slot", "pick.det_idx", "pick.cx", "pick.cy")
    )


def _exceeds_overlap(first: Column, second: Column, limit: float) -> Column:
    overlap = Box.of(first).overlap(Box.of(second))
    return (overlap > limit) & (F.round(overlap, 9) > limit)


def _greedy_nms(boxes: Column, limit: float) -> Column:
    """Run greedy NMS on a sorted array, returning the kept boxes and each suppressed box's 1-based suppressor index."""

    def process_box(acc: Column, box: Column) -> Column:
        kept = acc["kept"]
        suppressors = acc["suppressors"]

        def update_state(match_pos: Column) -> Column:
            return struct(
                when(match_pos == 0, array_append(kept, box))
                .otherwise(kept)
                .alias("kept"),
                when(match_pos > 0, array_append(suppressors, match_pos))
                .otherwise(suppressors)
                .alias("suppressors"),
            )

        return let(
            array_position(
                transform(kept, lambda other: _exceeds_overlap(other, box, limit)), True
            ),
            update_state,
        )

    initial_state = struct(
        F.slice(boxes, 1, 0).alias("kept"),
        array().cast("array<bigint>").alias("suppressors"),
    )
    return aggregate(boxes, initial_state, process_box)


def _assign_grid_cells(
    boxes: DataFrame, box_col: str, limit: float, probing: bool
) -> DataFrame:
    """Return one row per box and ``cell`` it intersects, using a grid whose cells are about the size of the box.

    Two boxes can overlap by more than ``limit`` only if the ratio of the smaller size to the larger exceeds it. With
    ``probing``, a box is assigned to every grid level in that range, so it shares a cell with every possible match.
    """
    if limit <= 0:
        return boxes.withColumn("cell", struct(*_GROUP))
    level_radius = math.ceil(-math.log2(min(limit, 1))) if probing else 0
    level_sql = f"ceil(log2(greatest({box_col}.x2 - {box_col}.x1, {box_col}.y2 - {box_col}.y1, 1e-6)))"
    cell_ranges = (
        expr(
            f"explode(sequence(floor({box_col}.{axis}1 / pow(2, grid)), floor({box_col}.{axis}2 / pow(2, grid))))"
        )
        for axis in "xy"
    )
    return (
        boxes.withColumn(
            "grid",
            expr(
                f"explode(sequence({level_sql} - {level_radius}, {level_sql} + {level_radius}))"
            ),
        )
        .withColumn("across", next(cell_ranges))
        .withColumn("down", next(cell_ranges))
        .select(*boxes.columns, struct(*_GROUP, "grid", "across", "down").alias("cell"))
    )


def _check_tails(waiting: DataFrame, kept: DataFrame, limit: float) -> DataFrame:
    """Return the boxes ranked after their group's ``last`` processed box, with the first suppressing ``keeper``, if any.

    A box is ``contested`` if it overlaps another remaining box, or probes a cell whose neighbour list may be truncated.
    """
    large_group_kept = kept.filter("last IS NOT NULL")
    cutoffs = prepare_lookup(large_group_kept.select(*_GROUP, "last").distinct())
    remaining = widen(
        waiting.join(cutoffs, _GROUP).filter("box > last").drop("last"), *_GROUP, "box"
    )
    kept_by_cell = prepare_lookup(
        _assign_grid_cells(large_group_kept, "keeper", limit, probing=False).select(
            "cell", "keeper"
        )
    )
    cell_boxes = top_per_group(
        _assign_grid_cells(remaining, "box", limit, probing=False),
        ["cell"],
        ["box"],
        _FULL_CELL,
    )
    neighbours = prepare_lookup(
        cell_boxes.groupBy("cell").agg(collect_list("box").alias("neighbours"))
    )
    box = col("box")
    has_overlap = exists(
        "neighbours",
        lambda other: (other["det_idx"] != box["det_idx"])
        & _exceeds_overlap(other, box, limit),
    )
    probes = _assign_grid_cells(remaining, "box", limit, probing=True).join(
        neighbours, "cell", "left"
    )
    probes = probes.select(
        *_GROUP,
        "box",
        col("cell").alias("probed"),
        has_overlap | (size("neighbours") == _FULL_CELL),
    )
    joined = probes.toDF(*_GROUP, "box", "probed", "contested").join(
        kept_by_cell,
        (col("probed") == col("cell")) & _exceeds_overlap(col("keeper"), box, limit),
        "left",
    )
    aggregates = F.min("keeper").alias("keeper"), expr(
        "count_if(contested) > 0 AS contested"
    )
    return materialize(joined.groupBy(*_GROUP, "box").agg(*aggregates))


def suppress_overlaps(
    detections: DataFrame,
    min_score: float = 0.7,
    max_overlap: float = 0.3,
    block: int = 1000,
) -> DataFrame:
    """Apply greedy non-maximum suppression (NMS) per image and class; ``suppressed`` counts removals per kept box.

    Each pass collects and processes the top ``block`` boxes of every group in one row, which covers all boxes of a
    typical image. In larger groups, the remaining boxes are checked against nearby kept boxes with a distributed join.
    Only unsuppressed boxes that may overlap each other enter the next pass. The result does not depend on ``block``.
    """
    confident = detections.filter(col("score") > min_score)
    pending = confident.selectExpr(
        *_GROUP, "struct(-score AS weakness, det_idx, x1, y1, x2, y2) AS box"
    ).distinct()
    nms_state = _greedy_nms(col("boxes"), max_overlap).alias("state")
    last_box = get("boxes", block - 1).alias("last")
    kept_boxes_sql = """inline(transform(state.kept, (keeper, at) -> named_struct(
        'keeper', keeper,
        'suppressed', size(state.suppressors) - size(array_remove(state.suppressors, at + 1L)))))"""
    partial_counts = []
    while True:
        top_boxes = top_per_group(
            pending, _GROUP, ["box.weakness", "box.det_idx"], block
        )
        blocks = top_boxes.groupBy(*_GROUP).agg(
            sort_array(collect_list("box")).alias("boxes")
        )
        processed, metrics = materialize_with_metrics(
            blocks.select(*_GROUP, nms_state, last_box), crowded=count("last")
        )
        kept = processed.selectExpr(*_GROUP, "last", kept_boxes_sql)
        partial_counts.append(kept.drop("last"))
        if not metrics["crowded"]:
            break
        checked = _check_tails(pending, kept, max_overlap)
        # A box with no overlaps, such as a zero-area box, can be kept without another pass.
        is_resolved = (
            col("keeper").isNotNull()
            | ~col("contested")
            | (Box.of(col("box")).area == 0)
        )
        result_exprs = (
            "coalesce(keeper, box) AS keeper",
            "int(keeper IS NOT NULL) AS suppressed",
        )
        partial_counts.append(
            checked.filter(is_resolved).selectExpr(*_GROUP, *result_exprs)
        )
        pending = checked.filter(~is_resolved).drop("keeper", "contested")

    totals = reduce(DataFrame.unionByName, partial_counts)
    if len(partial_counts) > 1:
        totals = totals.groupBy(*_GROUP, "keeper").agg(
            expr("int(sum(suppressed)) AS suppressed")
        )
    return totals.selectExpr(
        "image_id",
        "keeper.det_idx",
        "class_id",
        "-keeper.weakness AS score",
        "suppressed",
    )
