"""Catalog file formats: space-delimited text with a header, and JSON Lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    struct,
    substr,
    transform,
    try_variant_get,
    when,
)

from vitrine.functions.arrays import let
from vitrine.functions.documents import parse_json_object
from vitrine.functions.text import (
    format_list_literal,
    parse_list_literal,
    strip_bom,
    null_if_placeholder,
)
from vitrine.operators.layout import once
from vitrine.sources.annotations import CATEGORY, DETAIL, MATERIAL, STYLE
from vitrine.sources.files import read_text_lines
from vitrine.sources.sinks import delimited

FLAT_FORMAT = delimited(" ")

# Output column names mapped to source field names and, for JSON Lines, their expected types.
FLAT_COLUMNS = {
    "file_path": "file_path",
    "style": STYLE,
    "category": CATEGORY,
    "materials": MATERIAL,
}
JSON_COLUMNS = {
    "item_id": ("id", "BIGINT"),
    "file_path": ("file_path", "STRING"),
    "style_folder": ("file_style_path", "STRING"),
    "style": (STYLE, "STRING"),
    "category": (CATEGORY, "STRING"),
    "material": (MATERIAL, "STRING"),
    "detail": (DETAIL, "STRING"),
}


def _split_fields(line: Column) -> Column:
    """Split a line on single spaces. Double-quoted fields may contain spaces."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.like('"%"'), unescaped).otherwise(field)

    return transform(
        regexp_extract_all(concat(line, lit(" ")), lit(r'("(?:[^"]++|"")*+"|[^ ]*+) ')),
        unquote,
    )


def read_flat_catalog(files: DataFrame) -> DataFrame:
    """Parse each data line into a row using its file's header. Lines with the wrong field count are flagged ``bad``."""

    def index_header(names: Column) -> Column:
        positions = (
            array_position(names, name).cast("int").alias(column)
            for column, name in FLAT_COLUMNS.items()
        )
        return struct(size(names).alias("width"), *positions)

    lines = read_text_lines(
        files, lambda header: let(_split_fields(strip_bom(header)), index_header)
    )
    fields_df = lines.withColumn("fields", once(_split_fields(col("line")))).withColumn(
        "bad", expr("size(fields) != header.width")
    )
    value_columns = (
        null_if_placeholder(
            expr(f"if(bad, NULL, get(fields, header.{name} - 1))")
        ).alias(name)
        for name in FLAT_COLUMNS
    )
    return fields_df.select(
        "path", "line_no", "bad", *value_columns, expr("if(bad, line, NULL) AS raw")
    ).withColumn("materials", parse_list_literal(col("materials")))


def append_flat_catalog(garments: DataFrame, path: str) -> None:
    """Append labelled garments to a flat catalog readable by :func:`read_flat_catalog`, skipping existing keys."""
    catalog_df = garments.select(
        col("file_id").alias("file_path"),
        "slot",
        col("style_folder").alias("file_style_path"),
        col("style").alias(STYLE),
        col("category").alias(CATEGORY),
        format_list_literal(col("materials")).alias(MATERIAL),
        col("detail").alias(DETAIL),
    )
    FLAT_FORMAT.append_new(catalog_df, path, ["file_path", "slot"])


def read_json_catalog(files: DataFrame) -> DataFrame:
    """Parse each JSON line into a row, flagged ``bad`` unless it is an object whose known keys match the schema."""
    fields_ddl = ", ".join(f"`{key}` variant" for key, _ in JSON_COLUMNS.values())
    lines = read_text_lines(files).withColumn(
        "record",
        once(
            try_variant_get(
                parse_json_object(files.sparkSession, col("line")),
                "$",
                f"struct<{fields_ddl}>",
            )
        ),
    )
    type_mismatches = (
        f"coalesce(schema_of_variant(record.`{key}`), 'VOID') NOT IN ('VOID', '{data_type}')"
        for key, data_type in JSON_COLUMNS.values()
    )

    def extract_field(key: str, data_type: str) -> Column:
        value = expr(f"if(bad, NULL, try_cast(record.`{key}` AS {data_type}))")
        return null_if_placeholder(value) if data_type == "STRING" else value

    return lines.withColumn(
        "bad", expr(" OR ".join(["record IS NULL", *type_mismatches]))
    ).select(
        "path",
        "line_no",
        "bad",
        *(
            extract_field(*field_spec).alias(name)
            for name, field_spec in JSON_COLUMNS.items()
        ),
        expr("if(bad, line, NULL) AS raw"),
    )
