"""Schema evolution for Parquet tables stored with one ``generation=<n>`` folder per schema version.

Spark's schema merging does not support renamed columns and fails on widened types. Instead, each generation is scanned
with its stored schema and then projected onto the current one, so predicate pushdown and pruning still apply.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType, DataType, DecimalType, StructField, StructType

from vitrine.sources.sinks import PARQUET
from vitrine.sources.tables import rows_to_dataframe
from vitrine.workspace import list_folder

# Maps each type to the types it can be widened to without loss.
_TYPE_WIDENINGS = {
    "tinyint": ("smallint", "int", "bigint", "float", "double"),
    "smallint": ("int", "bigint", "float", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
}

CHANGE_SCHEMA = "generation int, change string, stored_as string, stored_type string, name string, type string"


class ColumnChange(NamedTuple):
    """How a column of a generation differs from the current schema: added, dropped, renamed or widened."""

    generation: int
    change: str
    stored_as: str | None
    stored_type: str | None
    name: str | None
    type: str | None


def _is_type_compatible(stored: DataType, current: DataType) -> bool:
    """Return whether ``stored`` converts to ``current`` losslessly. Struct fields may be added or dropped."""
    if isinstance(stored, StructType) and isinstance(current, StructType):
        current_types = {field.name.lower(): field.dataType for field in current}
        return all(
            _is_type_compatible(
                field.dataType, current_types.get(field.name.lower(), field.dataType)
            )
            for field in stored
        )
    if isinstance(stored, ArrayType) and isinstance(current, ArrayType):
        return _is_type_compatible(stored.elementType, current.elementType)
    if isinstance(stored, DecimalType) and isinstance(current, DecimalType):
        return 0 <= current.scale - stored.scale <= current.precision - stored.precision
    return current.simpleString() in (
        stored.simpleString(),
        *_TYPE_WIDENINGS.get(stored.simpleString(), ()),
    )


def _resolve_column_name(
    name: str, schema: StructType, renames: Mapping[str, str]
) -> str | None:
    """Follow ``renames`` to a column in ``schema``, or return None. Matching is case-insensitive, as in Spark."""
    schema_names = {field.name.lower(): field.name for field in schema}
    name = name.lower()
    remaining_renames = {old.lower(): new.lower() for old, new in renames.items()}
    while name not in schema_names and name in remaining_renames:
        name = remaining_renames.pop(name)
    return schema_names.get(name)


@dataclass(frozen=True)
class SchemaVersion:
    """The data of one schema version, with a mapping from current column names to its stored fields."""

    number: int
    rows: DataFrame
    sources: Mapping[str, StructField]

    @classmethod
    def learn(
        cls,
        generation: int,
        df: DataFrame,
        schema: StructType,
        renames: Mapping[str, str],
    ) -> SchemaVersion:
        """Map the stored columns to ``schema``. Raise ``ValueError`` on a name collision or an incompatible type."""
        source_fields: dict[str, StructField] = {}
        for field in df.schema:
            if (name := _resolve_column_name(field.name, schema, renames)) is None:
                continue
            if name in source_fields:
                raise ValueError(
                    f"generation {generation} stores {name} as both {source_fields[name].name} and {field.name}"
                )
            if not _is_type_compatible(field.dataType, schema[name].dataType):
                stored = field.simpleString()
                current = schema[name].simpleString()
                raise ValueError(
                    f"{stored} of generation {generation} does not fit {current}"
                )
            source_fields[name] = field
        return cls(generation, df, source_fields)

    def conformed(self, schema: StructType) -> DataFrame:
        """Conform the rows to ``schema`` and add the ``generation`` column."""
        renamed_columns = (
            col(f"`{field.name.replace('`', '``')}`").alias(name)
            for name, field in self.sources.items()
        )
        return (
            self.rows.select(*renamed_columns)
            .to(schema)
            .withColumn("generation", lit(self.number))
        )

    def changes(self, schema: StructType) -> Iterator[ColumnChange]:
        """Yield the column changes from this version to ``schema``."""
        for field in self.rows.schema:
            if field not in self.sources.values():
                yield ColumnChange(
                    self.number,
                    "dropped",
                    field.name,
                    field.dataType.simpleString(),
                    None,
                    None,
                )
        for field in schema:
            source_field = self.sources.get(field.name)
            new_spec = (field.name, field.dataType.simpleString())
            if source_field is None:
                yield ColumnChange(self.number, "added", None, None, *new_spec)
                continue
            old_spec = (source_field.name, source_field.dataType.simpleString())
            for change, before, after in zip(
                ("renamed", "widened"), old_spec, new_spec, strict=True
            ):
                if before != after:
                    yield ColumnChange(self.number, change, *old_spec, *new_spec)


class EvolvedTable(NamedTuple):
    """The union of all generations in the current schema, with each generation's column changes."""

    rows: DataFrame
    changes: list[ColumnChange]


def read_generations(
    spark: SparkSession, folder: str, schema: str, renames: Mapping[str, str]
) -> EvolvedTable:
    """Read every ``generation=<n>`` under ``folder``, conform it to ``schema`` and add the ``generation`` column.

    ``renames`` maps each old column name to its next name. Columns missing from a generation are null, and columns not
    in ``schema`` are not read. Files within a generation may differ in their columns and column order, but not in
    column types. Generations with no files are skipped.
    """
    current_schema = StructType.fromDDL(schema)
    generations = []
    for name in list_folder(spark, folder):
        path = f"{folder}/{name}"
        if (match := re.fullmatch(r"generation=(\d+)", name)) and PARQUET.read(
            spark, path, current_schema
        ).inputFiles():
            stored_df = spark.read.option("mergeSchema", "true").parquet(path)
            generations.append(
                SchemaVersion.learn(int(match[1]), stored_df, current_schema, renames)
            )
    empty_df = rows_to_dataframe(spark, [], f"{schema}, generation int")
    return EvolvedTable(
        reduce(
            DataFrame.union,
            (generation.conformed(current_schema) for generation in generations),
            empty_df,
        ),
        [
            change
            for generation in generations
            for change in generation.changes(current_schema)
        ],
    )
