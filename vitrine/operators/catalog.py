"""Cleaning, profiling and encoding the garment catalog."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    nanvl,
    sort_array,
    struct,
)

from vitrine.functions.text import NULL_PLACEHOLDERS, build_tokens, null_if_placeholder
from vitrine.operators.layout import prepare_lookup
from vitrine.operators.ranking import number_rows

TEXT_COLUMNS = ("style_folder", "style", "category", "material", "detail")


def filter_complete_items(catalog: DataFrame) -> DataFrame:
    """Drop items with a missing image or attribute, and deduplicate the rest."""
    is_complete = col("file_id").isNotNull()
    for name in TEXT_COLUMNS:
        is_complete &= ~col(name).isin(*NULL_PLACEHOLDERS)
    return catalog.filter(is_complete).drop("detail").distinct()


def with_description_tokens(df: DataFrame) -> DataFrame:
    """Add a ``tokens`` column built from style, category and material. Applies to both items and queries."""
    return df.withColumn("tokens", build_tokens("style", "category", "material"))


def profile_columns(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Count total rows, distinct rows, nulls, placeholders and distinct values per group and column.

    Nulls and placeholders are counted over deduplicated rows.
    """
    dtypes = dict(df.dtypes)

    def build_value_struct(name: str) -> Column:
        value = (
            nanvl(name, lit(None)) if dtypes[name] in ("float", "double") else col(name)
        )
        is_placeholder = (
            value.isin(*NULL_PLACEHOLDERS) if dtypes[name] == "string" else lit(False)
        )
        return struct(
            lit(name).alias("column_name"),
            value.cast("string").alias("value"),
            is_placeholder.alias("blank"),
        )

    return (
        df.groupBy(*df.columns)
        .agg(count("*").alias("copies"))
        .select(by, "copies", inline(array(*map(build_value_struct, columns))))
        .groupBy(by, "column_name", "value", "blank")
        .agg(F.sum("copies").alias("copies"), count("*").alias("holders"))
        .groupBy(by, "column_name")
        .agg(
            expr("sum(copies) AS stored_rows"),
            expr("sum(holders) AS items"),
            expr("sum(if(value IS NULL, holders, 0)) AS null_values"),
            expr("sum(if(blank, holders, 0)) AS placeholders"),
            expr("count_if(value IS NOT NULL AND NOT blank) AS distinct_values"),
        )
    )


def value_counts(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Count the rows containing each value, ranked per name. ``values`` maps each name to an array column."""
    values_by_name = map_from_arrays(lit(list(values)), array(*values.values()))
    counts = (
        df.select(explode(values_by_name).alias("column_name", "held"))
        .selectExpr("column_name", "explode(array_distinct(held)) AS value")
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(count("*").alias("items"))
    )
    ranked = number_rows(counts, [desc("items"), "value"], by=["column_name"])
    return ranked.selectExpr(
        "column_name", "value", "items", "int(position + 1) AS rank"
    )


def _indicator_name(column: str) -> Column:
    return concat(lit(f"{column}_"), null_if_placeholder(col(column)))


def indicator_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a ``<column>_<value>`` indicator per distinct value, with its ``position`` and the vocabulary ``size``."""
    names = (
        df.select(explode(array(*map(_indicator_name, columns))).alias("name"))
        .dropna()
        .distinct()
    )
    return number_rows(names, ["name"]).selectExpr(
        "name", "int(position) AS position", "int(total) AS size"
    )


def one_hot_encode(
    df: DataFrame, key: str, columns: Sequence[str], vocabulary: DataFrame
) -> DataFrame:
    """Encode each row as a sparse vector: its ``size`` and the sorted ``names`` and ``positions`` set to 1."""
    indicator_lookup = prepare_lookup(
        vocabulary.select("name", struct("position", "name").alias("indicator"))
    )
    encoded = df.select(
        key, *(_indicator_name(column).alias(column) for column in columns)
    )
    for column in columns:
        encoded = encoded.join(
            indicator_lookup.toDF(column, f"{column}_indicator"), column, "left"
        )
    indicators = sort_array(
        array_compact(array(*(f"{column}_indicator" for column in columns)))
    )
    return encoded.select(
        key,
        indicators["name"].alias("names"),
        indicators["position"].alias("positions"),
        lit(vocabulary.count()).alias("size"),
    )
