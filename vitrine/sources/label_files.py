"""Label files for object detection training: text and XML bounding boxes, and multi-item clothing annotations."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    format_string,
    from_xml,
    get,
    lit,
    map_entries,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_variant_get,
    when,
)

from vitrine.functions.documents import members, parse_json_object
from vitrine.functions.entities import expand_entities
from vitrine.functions.geometry import Box
from vitrine.functions.text import parse_integer, parse_number, strip_bom
from vitrine.operators.layout import once, ensure_parallelism
from vitrine.sources.files import decode_file_content, read_text_lines

CENTRE_BOX_COLUMNS = ("cx", "cy", "w", "h")
XML_CORNERS = ("xmin", "ymin", "xmax", "ymax")

# Numbers are read as strings, so that one invalid value does not mark the whole file as corrupt.
XML_SCHEMA = """
    size struct<width string, height string>,
    object array<struct<name string, bndbox struct<xmin string, ymin string, xmax string, ymax string>>>,
    _corrupt_record string"""
_XML_OPTIONS = {
    "excludeAttribute": "true",
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}
_XML_COMMENT_OR_PI = r"<\?.*?\?>|<!--.*?-->"
_XML_QUOTED = "\"[^\"]*\"|'[^']*'"
# The DOCTYPE and all its declarations are skipped. Any entities it declares have already been expanded.
_XML_DOCTYPE = rf"<!DOCTYPE(?>{_XML_QUOTED}|\[(?>{_XML_COMMENT_OR_PI}|{_XML_QUOTED}|[^\]])*+\]|[^>\[])*+>"
_XML_IGNORABLE = rf"(?>\s+|{_XML_COMMENT_OR_PI}|{_XML_DOCTYPE})*+"
_XML_DOCUMENT = (
    rf"(?s)\A{_XML_IGNORABLE}<([^\s/>]++)([^>]*?)(?:/>|>(.*)</\1\s*>){_XML_IGNORABLE}\z"
)


def read_box_labels(files: DataFrame) -> DataFrame:
    """Parse each ``class cx cy w h`` line into a row. Rows with an ``error`` have null values and the ``raw`` text."""
    fields = col("fields")
    parsed_df = (
        read_text_lines(files)
        .withColumn("fields", once(split("line", " ")))
        .withColumns(
            {
                "class_id": parse_integer(get(fields, 0)),
                **{
                    name: parse_number(get(fields, i))
                    for i, name in enumerate(CENTRE_BOX_COLUMNS, 1)
                },
            }
        )
    )
    error_sql = """CASE
        WHEN size(fields) != 5 OR class_id IS NULL OR cx IS NULL OR cy IS NULL OR w IS NULL OR h IS NULL THEN 'format'
        WHEN class_id < 0 OR least(cx, cy) < 0 OR least(w, h) <= 0 OR greatest(cx, cy, w, h) > 1 THEN 'range' END"""
    return parsed_df.withColumn("error", once(expr(error_sql))).selectExpr(
        "path",
        "line_no",
        "error",
        *(
            f"if(error IS NULL, {name}, NULL) AS {name}"
            for name in ("class_id", *CENTRE_BOX_COLUMNS)
        ),
        "if(error IS NULL, NULL, line) AS raw",
    )


def format_box_label_files(
    boxes: DataFrame, path: Column, order_by: Sequence[str]
) -> DataFrame:
    """Serialise the boxes of each ``path`` into label file ``content`` readable by :func:`read_box_labels`."""
    line = format_string(
        "%d %.6f %.6f %.6f %.6f\n", "class_id", *CENTRE_BOX_COLUMNS
    ).alias("line")
    lines = sort_array(collect_list(struct(*order_by, line)))["line"]
    return (
        boxes.groupBy(path.alias("file"))
        .agg(array_join(lines, "").cast("binary"))
        .toDF("path", "content")
    )


def read_xml_boxes(files: DataFrame) -> DataFrame:
    """Return one row per ``object`` element. An invalid file yields one ``malformed`` row with its ``raw`` text.

    Entities declared in a file are expanded. External entities and unbounded expansion make the file malformed.
    """
    # Spark stops parsing at the end of the root element, so the pattern checks that only comments follow it.
    # Renaming the outermost tags also makes two concatenated documents fail to parse.
    text = col("expanded")
    normalised_xml = when(
        text.rlike(_XML_DOCUMENT),
        regexp_replace(text, _XML_DOCUMENT, "<whole-file$2>$3</whole-file>"),
    )
    objects = (
        ensure_parallelism(files)
        .select("path", strip_bom(decode_file_content()).alias("text"))
        .withColumn("expanded", once(expand_entities(col("text"))))
        .withColumn("xml", once(from_xml(normalised_xml, XML_SCHEMA, _XML_OPTIONS)))
        .selectExpr("*", "xml IS NULL OR xml._corrupt_record IS NOT NULL AS malformed")
        .selectExpr(
            "path",
            "malformed",
            "if(malformed, text, NULL) AS raw",
            "xml.size",
            "if(malformed, NULL, xml.object) AS objects",
        )
        .selectExpr(
            "* EXCEPT (objects)", "posexplode_outer(objects) AS (index, object)"
        )
        .filter("malformed OR index IS NOT NULL")
    )
    source_fields = {
        **{name: f"object.bndbox.{name}" for name in XML_CORNERS},
        "width": "size.width",
        "height": "size.height",
    }
    parsed_df = objects.withColumns(
        {
            name: parse_number(trim(source, lit(" \t\r\n")))
            for name, source in source_fields.items()
        }
    )
    is_complete = expr(
        "xmin + ymin + xmax + ymax IS NOT NULL AND width > 0 AND height > 0"
    )
    normalised_box = Box(*map(col, XML_CORNERS)).centre_form(
        col("width"), col("height")
    )
    return parsed_df.select(
        "path",
        expr("index + 1 AS object_no"),
        "object.name",
        *XML_CORNERS,
        *(
            when(is_complete, value).alias(name)
            for name, value in normalised_box.items()
        ),
        "malformed",
        "raw",
    )


def read_clothing_annotations(
    files: DataFrame, categories: Collection[str]
) -> DataFrame:
    """Return one row per file with ``entries``: the ``key`` and ``category`` of each item in ``categories``.

    A file that is not a JSON object has null entries and keeps its content in ``raw``.
    """

    def parse_entry(item: Column) -> Column:
        return struct(
            item["key"].alias("key"),
            try_variant_get(item["value"], "$.category_name", "string").alias(
                "category"
            ),
        )

    entries = transform(
        map_entries(
            members(parse_json_object(files.sparkSession, decode_file_content()))
        ),
        parse_entry,
    )
    matching_entries = F.filter(
        entries,
        lambda item: item["key"].contains("item") & item["category"].isin(*categories),
    )
    parsed_df = ensure_parallelism(files).withColumn("entries", once(matching_entries))
    return parsed_df.selectExpr(
        "path", "entries", "if(entries IS NULL, content, NULL) AS raw"
    )
