"""Reader for wine measurement files, whose delimiter and column order vary by file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    expr,
    lit,
    lower,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from vitrine.functions.arrays import let
from vitrine.functions.text import parse_integer, parse_number, strip_bom
from vitrine.sources.files import read_text_lines
from vitrine.vocabulary import WINE_MEASUREMENTS

VALUE_COLUMNS = (*WINE_MEASUREMENTS, "quality")


def _read_header(header: Column) -> Column:
    """Parse a header into ``separator``, ``width`` (field count) and ``places`` (value column indexes, -1 if missing)."""
    separator = when(header.contains(";"), ";").otherwise(",")
    normalized_names = split(translate(lower(strip_bom(header)), " ", "_"), separator)

    def build_layout(names: Column) -> Column:
        indexes = transform(
            lit(list(VALUE_COLUMNS)),
            lambda name: array_position(names, name).cast("int") - 1,
        )
        return struct(
            separator.alias("separator"),
            size(names).alias("width"),
            indexes.alias("places"),
        )

    return let(
        transform(
            normalized_names, lambda name: regexp_replace(name, r'\A"(.*)"\z', "$1")
        ),
        build_layout,
    )


def read_measurement_files(files: DataFrame) -> DataFrame:
    """Parse each data line into a typed row. Rows with an ``error`` have null values and the original line in ``raw``."""
    split_df = (
        read_text_lines(files, _read_header)
        .selectExpr("*", "split(line, header.separator) AS fields")
        .selectExpr(
            "*",
            "transform(header.places, place -> nullif(get(fields, place), '')) AS texts",
        )
    )
    parsers = {
        **dict.fromkeys(WINE_MEASUREMENTS, parse_number),
        "quality": parse_integer,
    }
    typed_df = split_df.withColumns(
        {
            name: parsers[name](expr(f"texts[{i}]"))
            for i, name in enumerate(VALUE_COLUMNS)
        }
    )
    parse_failed = " OR ".join(
        f"(texts[{i}] IS NOT NULL AND {name} IS NULL)"
        for i, name in enumerate(VALUE_COLUMNS)
    )
    error = expr(
        f"CASE WHEN size(fields) != header.width THEN 'field_count' WHEN {parse_failed} THEN 'not_number' END"
    )
    return typed_df.withColumn("error", error).selectExpr(
        "path",
        "line_no",
        "error",
        *(f"if(error IS NULL, {name}, NULL) AS {name}" for name in VALUE_COLUMNS),
        "if(error IS NULL, NULL, line) AS raw",
    )
