"""Text file mirrors of the user table, in the legacy and current formats."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    map_from_arrays,
    nullif,
    size,
    split,
    trim,
    when,
)

from vitrine.functions.text import parse_integer
from vitrine.operators.layout import once
from vitrine.sources.files import read_text_lines
from vitrine.sources.sinks import delimited

NULL_TEXT = "None"


@dataclass(frozen=True)
class MirrorFormat:
    """One version of the mirror file format. ``header`` holds the column names in the header row, if there is one."""

    extension: str
    separator: str
    columns: tuple[str, ...]
    header: tuple[str, ...] | None = None

    def append_missing(self, users: DataFrame, path: str) -> None:
        """Append the ``users`` whose id is not yet in the mirror at ``path``."""
        mirror_df = users.select(*self.columns).toDF(*(self.header or self.columns))
        delimited(self.separator, NULL_TEXT, header=self.header is not None).append_new(
            mirror_df, path, ["id"]
        )


COMMA_MIRROR = MirrorFormat(".txt", ", ", ("id", "username", "age", "image_path"))
TAB_MIRROR = MirrorFormat(
    ".tsv",
    "\t",
    ("id", "user_code", "username", "age", "image_path"),
    header=("id", "user_id", "username", "age", "image_path"),
)


def normalize_picture_path(path: Column) -> Column:
    """Replace the registry's missing-picture placeholders (``None``, a blank string or a folder path) with null."""
    return when((path != NULL_TEXT) & (trim(path) != "") & ~path.endswith("/"), path)


def read_user_mirrors(files: DataFrame) -> DataFrame:
    """Parse files in either format into the current schema, one row per line. Malformed lines are flagged ``bad``."""
    path = col("path")

    def parse_line(mirror: MirrorFormat) -> Column:
        fields = split("line", mirror.separator)
        matches_format = path.endswith(mirror.extension) & (
            size(fields) == len(mirror.columns)
        )
        return when(matches_format, map_from_arrays(lit(list(mirror.columns)), fields))

    lines = read_text_lines(files).filter(
        ~(path.endswith(TAB_MIRROR.extension) & (col("line_no") == 1))
    )
    fields = col("fields")
    typed_df = lines.withColumn(
        "fields", once(coalesce(parse_line(COMMA_MIRROR), parse_line(TAB_MIRROR)))
    ).withColumns(
        {
            "id": parse_integer(fields["id"], "bigint"),
            "user_code": nullif(fields["user_code"], lit(NULL_TEXT)),
            "username": fields["username"],
            "age": parse_integer(fields["age"]),
            "image_path": normalize_picture_path(fields["image_path"]),
        }
    )
    return typed_df.withColumn("bad", expr("id IS NULL OR age IS NULL")).selectExpr(
        "path",
        "line_no",
        "bad",
        *(f"if(bad, NULL, {name}) AS {name}" for name in TAB_MIRROR.columns),
        "if(bad, line, NULL) AS raw",
    )
