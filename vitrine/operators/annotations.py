"""Extract catalog rows and regions from parsed annotation documents, and audit and update those documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, struct, when

from vitrine.functions.arrays import name_at_index
from vitrine.functions.geometry import Box, polygon_area
from vitrine.operators.layout import prepare_lookup, once
from vitrine.operators.ranking import top_per_group
from vitrine.sources.annotations import (
    explode_garment_slots,
    parse_documents,
    revise_document,
)
from vitrine.vocabulary import GARMENT_CLASSES

GARMENT_COLUMNS = (
    "file_id",
    "slot",
    "style_folder",
    "style",
    "category",
    "materials",
    "detail",
    "created",
)
MIN_ASPECT, MIN_AREA = 0.45, 0.01

# Outerwear is shown as a top, and a one-piece as a bottom.
SIDE_OF_SLOT = "if(slot IN ('outer', 'top'), 'top', 'bottom')"


def extract_labelled_garments(parsed_df: DataFrame) -> DataFrame:
    """Return one row per labelled slot, plus one per malformed document with ``readable`` false and ``raw`` text."""
    return (
        explode_garment_slots(parsed_df)
        .filter("labelled OR NOT readable")
        .select(*GARMENT_COLUMNS, "readable", "raw")
    )


def _verdict_sql(min_aspect: float, min_area: float) -> str:
    """Return SQL that evaluates to 'usable' or a slot's rejection reason. Requires the polygon ``area`` column."""
    x, y, w, h = (f"try_cast({name} AS int)" for name in "xywh")
    return f"""CASE
        WHEN {x} IS NULL OR {y} IS NULL OR {w} IS NULL OR {h} IS NULL OR {h} <= 0 THEN 'no_rect'
        WHEN {w} / {h} < {min_aspect!r}D THEN 'narrow'
        WHEN NOT coalesce(image_height > 0 AND image_width > 0, false) THEN 'no_size'
        WHEN area / (double(image_height) * image_width) <= {min_area!r}D THEN 'small'
        ELSE 'usable' END"""


def measure_regions(
    parsed_df: DataFrame, min_aspect: float = MIN_ASPECT, min_area: float = MIN_AREA
) -> DataFrame:
    """Return the bounding box, polygon, area and cropping ``verdict`` of each garment with a label and a polygon.

    A region is usable if its width-to-height ratio is at least ``min_aspect`` and the fraction of the image covered
    by its polygon exceeds ``min_area``.
    """
    return (
        explode_garment_slots(parsed_df)
        .filter("labelled AND outlined")
        .selectExpr(
            "file_id",
            "slot",
            "image_height",
            "image_width",
            "points",
            *(f"try_cast({name} AS int) AS {name}" for name in "xywh"),
        )
        .withColumn("area", once(polygon_area(col("points"))))
        .selectExpr(
            "file_id",
            "slot",
            *"xywh",
            "points",
            "area",
            f"{_verdict_sql(min_aspect, min_area)} AS verdict",
        )
    )


def usable_regions(annotations: DataFrame, files: DataFrame) -> DataFrame:
    """Parse only the documents listed in ``files`` and return their usable regions with a ``side`` column."""
    matched_df = annotations.join(
        prepare_lookup(files.select("file_id").distinct()), "file_id", "left_semi"
    )
    regions = measure_regions(parse_documents(matched_df)).filter("verdict = 'usable'")
    return regions.selectExpr("* EXCEPT (area, verdict)", f"{SIDE_OF_SLOT} AS side")


def audit_polygons(catalog: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Count the items per segment whose image has a labelled polygon, and break down the rest by reason."""
    file_status = (
        explode_garment_slots(parsed_df)
        .groupBy("file_id", "readable")
        .agg(expr("bool_or(labelled AND outlined) AS has_polygon"))
    )
    # Pre-aggregate per file to avoid join skew when many items share an image.
    item_counts = (
        catalog.select("item_id", "segment", "file_id")
        .distinct()
        .groupBy("segment", "file_id")
        .agg(count("*").alias("n"))
    )
    return (
        item_counts.join(file_status, "file_id", "left")
        .groupBy("segment")
        .agg(
            expr("sum(n) AS items"),
            expr("sum(if(readable IS NULL, n, 0)) AS no_annotation"),
            expr("sum(if(NOT readable, n, 0)) AS unreadable"),
            expr("sum(if(readable AND NOT has_polygon, n, 0)) AS without_polygon"),
            expr("sum(if(has_polygon, n, 0)) AS with_polygon"),
            expr("count_if(readable AND NOT has_polygon) AS files_without_polygon"),
        )
    )


def first_files_per_folder(annotations: DataFrame, n: int = 100) -> DataFrame:
    """Return the ``n`` documents with the lowest IDs per style folder, adding ``position`` and ``folder_files``."""
    file_ids = annotations.select("file_id", "style_folder")
    folder_counts = file_ids.groupBy("style_folder").agg(
        count("*").alias("folder_files")
    )
    top_n = top_per_group(file_ids, ["style_folder"], ["file_id"], n).join(
        folder_counts, "style_folder"
    )
    return annotations.join(
        prepare_lookup(top_n.selectExpr("file_id", "rank AS position", "folder_files")),
        "file_id",
    )


def merge_detections(
    parsed_df: DataFrame,
    detections: DataFrame,
    min_score: float = 0.9,
    all_seen: bool = False,
) -> DataFrame:
    """Update each ``document`` processed by the detector, and count the ``applied`` detections per slot.

    A slot's last detection sets its polygon and, for top and bottom, its bounding box. Its first detection fills in
    a missing category. Documents without detections are left unchanged unless ``all_seen`` marks them as processed.
    """
    class_id = col("class_id")
    box = Box.of().truncated()
    slot = when(
        col("score") > min_score,
        name_at_index(class_id, list(GARMENT_CLASSES.values())),
    )
    rectangle = struct(
        box.x1.alias("x"),
        box.y1.alias("y"),
        box.width.alias("w"),
        box.height.alias("h"),
    )
    detection = struct(
        "det_idx",
        name_at_index(class_id, list(GARMENT_CLASSES)).alias("category"),
        "outline",
        when(col("slot").isin("top", "bottom"), rectangle).alias("rectangle"),
    )
    revisions = (
        detections.withColumn("slot", slot)
        .select(
            col("image_id").alias("file_id"),
            "slot",
            when(col("slot").isNotNull(), detection).alias("found"),
        )
        .distinct()
        .groupBy("file_id", "slot")
        .agg(expr("""named_struct(
                    'applied', int(count(*)),
                    'category', min(found).category,
                    'outline', max(found).outline,
                    'rectangle', max(found).rectangle) AS revision"""))
        .groupBy("file_id")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(slot, revision)) FILTER (WHERE slot IS NOT NULL)) AS revisions"
            )
        )
    )
    document = col("document")
    is_processed = col("revisions").isNotNull() | all_seen
    revised_document = when(
        col("readable") & is_processed, revise_document(document, col("revisions"))
    )
    return (
        parsed_df.join(revisions, "file_id", "left")
        .withColumns(
            {
                "document": coalesce(revised_document, document),
                "applied": expr(
                    "transform_values(revisions, (slot, revision) -> revision.applied)"
                ),
            }
        )
        .drop("revisions")
    )


def extract_merged_slots(merged_df: DataFrame) -> DataFrame:
    """Return all four slots of each readable merged document, with a ``verdict`` for those with a label and polygon."""
    return (
        explode_garment_slots(merged_df.filter("readable"))
        .withColumn("area", polygon_area(col("points")))
        .selectExpr(
            "file_id",
            "slot",
            "category",
            *"xywh",
            "nullif(points, array()) AS points",
            "coalesce(applied[slot], 0) AS applied",
            f"if(labelled AND outlined, {_verdict_sql(MIN_ASPECT, MIN_AREA)}, NULL) AS verdict",
        )
    )
