"""Garment annotation documents: one nested JSON object per image, with four garment slots.

Documents are parsed to VARIANT and their fields are cast to the schemas below. A type mismatch therefore
nulls only that value, not the whole document, and undeclared keys are preserved when a document is rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    lit,
    map_from_arrays,
    parse_json,
    size,
    split_part,
    to_variant_object,
    transform,
    try_variant_get,
    when,
)

from vitrine.functions.documents import (
    update_fields,
    json_path,
    member,
    parse_json_object,
    replace_first,
    with_fields,
)
from vitrine.functions.paths import file_stem
from vitrine.functions.text import parse_integer, strip_bom
from vitrine.functions.times import parse_utc
from vitrine.operators.layout import once, ensure_parallelism
from vitrine.sources.files import decode_file_content, filter_files_by_glob

# JSON keys of the annotation format.
SLOT_KEYS = {"outer": "아우터", "bottom": "하의", "onepiece": "원피스", "top": "상의"}
IMAGE_INFO = "이미지 정보"
IMAGE_HEIGHT = "이미지 높이"
IMAGE_WIDTH = "이미지 너비"
DATASET_INFO = "데이터셋 정보"
CREATED = "파일 생성일자"
DESCRIPTION = "데이터셋 상세설명"
LABELS = "라벨링"
RECTANGLES = "렉트좌표"
POLYGONS = "폴리곤좌표"
STYLE = "스타일"
CATEGORY = "카테고리"
MATERIAL = "소재"
DETAIL = "디테일"
POINTS = "좌표"
X = "X좌표"
Y = "Y좌표"
WIDTH = "가로"
HEIGHT = "세로"

LABEL_SCHEMA = (
    f"struct<`{CATEGORY}` string, `{MATERIAL}` array<string>, `{DETAIL}` array<string>>"
)
RECTANGLE_SCHEMA = (
    f"struct<`{X}` double, `{Y}` double, `{WIDTH}` double, `{HEIGHT}` double>"
)
IMAGE_SCHEMA = f"struct<`{IMAGE_HEIGHT}` bigint, `{IMAGE_WIDTH}` bigint>"


def read_annotation_files(files: DataFrame) -> DataFrame:
    """Read ``<style folder>/<file id>.json`` files into a DataFrame of annotation documents."""
    path = col("path")
    return filter_files_by_glob(files, "**/*.json").select(
        parse_integer(file_stem(path), "bigint").alias("file_id"),
        split_part(path, lit("/"), lit(-2)).alias("style_folder"),
        decode_file_content().alias("doc"),
    )


def parse_documents(annotations: DataFrame) -> DataFrame:
    """Parse ``doc`` into the VARIANT column ``document``. If ``readable`` is false, ``raw`` keeps the text."""
    document = parse_json_object(annotations.sparkSession, strip_bom(col("doc")))
    parsed_df = ensure_parallelism(annotations).withColumn("document", once(document))
    return parsed_df.selectExpr(
        "* EXCEPT (doc)",
        "document IS NOT NULL AS readable",
        "if(document IS NULL, doc, NULL) AS raw",
    )


def _variant_get_sql(variant_sql: str, data_type: str, *steps: str | int) -> str:
    """Build SQL that extracts a variant path as ``data_type``, or null if it is missing or cannot be cast."""
    return f"try_variant_get({variant_sql}, '{json_path(*steps)}', '{data_type}')"


def _first_polygon_sql(polygons: str) -> str:
    """Build SQL for the first polygon as ``x1, y1, x2, y2, ...`` from a point list, falling back to numbered keys."""
    point_list_sql = f"""flatten(transform({_variant_get_sql(polygons, "array<array<int>>", 0, POINTS)},
        point -> if(get(point, 0) IS NULL OR get(point, 1) IS NULL, array(), slice(point, 1, 2))))"""
    # Point n gets sort key 2n for x and 2n + 1 for y, so sorting interleaves the coordinates.
    axis_sql = (
        f"CASE WHEN entry.key LIKE '{X}%' THEN 0 WHEN entry.key LIKE '{Y}%' THEN 1 END"
    )
    sort_key_sql = f"if(entry.value IS NULL, NULL, 2L * try_cast(substr(entry.key, {len(X) + 1}) AS int) + {axis_sql})"
    coordinates_sql = f"""sort_array(transform(map_entries({_variant_get_sql(polygons, "map<string, int>", 0)}),
        entry -> struct({sort_key_sql} AS place, entry.value AS value)))"""
    numbered_keys_sql = f"""transform(array({coordinates_sql}), sorted -> filter(sorted, (own, at) ->
        get(sorted, if(own.place % 2 = 0, at + 1, at - 1)).place = own.place ^ 1).value)[0]"""
    return f"coalesce({point_list_sql}, {numbered_keys_sql})"


def explode_garment_slots(parsed_df: DataFrame) -> DataFrame:
    """Explode each readable document into four rows, one per ``slot``; unreadable ones get one row with a null slot.

    Only the first object of each list is used. Columns that the caller does not use are never extracted.
    """
    sections = {"labels": LABELS, "rectangles": RECTANGLES, "polygons": POLYGONS}
    slot_entries_sql = ", ".join(
        f"'{slot}', '{key}'" for slot, key in SLOT_KEYS.items()
    )
    passthrough_columns = [name for name in parsed_df.columns if name != "document"]
    exploded_df = parsed_df.selectExpr(
        *passthrough_columns,
        *(
            f"{_variant_get_sql('document', 'map<string, variant>', DATASET_INFO, DESCRIPTION, key)} AS {name}"
            for name, key in sections.items()
        ),
        f"{_variant_get_sql('document', 'string', DATASET_INFO, DESCRIPTION, LABELS, STYLE, 0, STYLE)} AS style",
        f"{_variant_get_sql('document', 'string', DATASET_INFO, CREATED)} AS created",
        f"{_variant_get_sql('document', IMAGE_SCHEMA, IMAGE_INFO)} AS image",
    ).selectExpr(
        "*",
        f"explode_outer(if(readable, map({slot_entries_sql}), NULL)) AS (slot, key)",
    )

    label = _variant_get_sql("labels[key]", LABEL_SCHEMA, 0)
    rectangle = _variant_get_sql("rectangles[key]", RECTANGLE_SCHEMA, 0)
    return exploded_df.selectExpr(
        *passthrough_columns,
        "slot",
        "style",
        "created",
        f"image.`{IMAGE_HEIGHT}` AS image_height",
        f"image.`{IMAGE_WIDTH}` AS image_width",
        f"coalesce(size({_variant_get_sql('labels[key]', 'map<string, variant>', 0)}) > 0, false) AS labelled",
        f"{label}.`{CATEGORY}` AS category",
        f"{label}.`{MATERIAL}` AS materials",
        f"get({label}.`{DETAIL}`, 0) AS detail",
        *(
            f"{rectangle}.`{key}` AS {name}"
            for name, key in {"x": X, "y": Y, "w": WIDTH, "h": HEIGHT}.items()
        ),
        f"coalesce(size({_variant_get_sql('polygons[key]', 'map<string, variant>', 0)}) > 0, false) AS outlined",
        f"{_first_polygon_sql('polygons[key]')} AS points",
    ).withColumn("created", parse_utc(col("created")))


def revise_document(document: Column, revisions: Column) -> Column:
    """Clear all of the document's polygons and apply ``revisions``, preserving every other field.

    ``revisions`` maps a slot to a struct of ``category`` (set only if missing), ``outline`` (an array of ``x``
    and ``y`` points) and ``rectangle`` (a struct of ``x``, ``y``, ``w`` and ``h``). Null fields are ignored.
    """
    # Wrap each revision in an array so that slots without one are still processed and their polygons cleared.
    revisions_by_key = map_from_arrays(
        lit(list(SLOT_KEYS.values())),
        transform(lit(list(SLOT_KEYS)), lambda slot: array(revisions[slot])),
    )

    def update_label(existing: Column, revision: Column) -> Column:
        category = revision[0]["category"]
        is_missing = try_variant_get(
            existing, json_path(0, CATEGORY), "string"
        ).isNull()
        return when(
            is_missing & category.isNotNull(),
            _with_first_members(existing, {CATEGORY: category}),
        )

    def update_rectangle(existing: Column, revision: Column) -> Column:
        new_rect = revision[0]["rectangle"]
        values = {
            X: new_rect["x"],
            Y: new_rect["y"],
            WIDTH: new_rect["w"],
            HEIGHT: new_rect["h"],
        }
        return when(new_rect.isNotNull(), _with_first_members(existing, values))

    def replace_polygon(_: Column, revision: Column) -> Column:
        outline = revision[0]["outline"]
        points = transform(outline, lambda point: array(point["x"], point["y"]))
        polygons = to_variant_object(array(create_map(lit(POINTS), points)))
        return when(size(outline) > 0, polygons).otherwise(parse_json(lit("[{}]")))

    sections = {
        key: update_fields(
            member(document, json_path(DATASET_INFO, DESCRIPTION, key)),
            revisions_by_key,
            update_fn,
        )
        for key, update_fn in {
            LABELS: update_label,
            RECTANGLES: update_rectangle,
            POLYGONS: replace_polygon,
        }.items()
    }
    description = with_fields(
        member(document, json_path(DATASET_INFO, DESCRIPTION)), sections
    )
    return with_fields(
        document,
        {
            DATASET_INFO: with_fields(
                member(document, json_path(DATASET_INFO)), {DESCRIPTION: description}
            )
        },
    )


def _with_first_members(objects: Column, values: dict[str, Column]) -> Column:
    updates = {key: value.cast("variant") for key, value in values.items()}
    return replace_first(objects, with_fields(member(objects, "$[0]"), updates))
