"""Batch validation and cleaning of sign-up, wine and share form submissions."""

from __future__ import annotations

import string
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    nullif,
    transform,
    translate,
    trim,
    when,
)

from vitrine.functions.text import parse_integer, parse_number
from vitrine.functions.times import format_time, to_local_timestamp
from vitrine.operators.layout import once
from vitrine.sources.tables import get_form_posts

MAX_NAME_LENGTH = 20
# The characters that the sign-up form removes from names as they are typed.
NAME_STRIP_CHARS = f" {string.punctuation}┼"
KIOSK_ZONE = "+09:00"

_NOT_ALPHANUMERIC = r"[^\p{L}\p{N}]"


def _failed_rules(rules: Mapping[str, Column]) -> Column:
    return array_compact(
        array(*(when(is_violated, name) for name, is_violated in rules.items()))
    )


def _parse_age() -> Column:
    return when(col("age").rlike(r"\A[0-9]{1,9}\z"), col("age").try_cast("int"))


def validate_signups(posts: DataFrame) -> DataFrame:
    """Validate current sign-up form posts, returning a trimmed ``username``, a numeric ``age`` and any ``errors``."""
    name = trim("username")
    rules = {
        "name_missing": name.isNull() | (name == ""),
        "name_long": length(name) > MAX_NAME_LENGTH,
        "name_chars": name.rlike(_NOT_ALPHANUMERIC),
        "age": _parse_age().isNull(),
    }
    signups = get_form_posts(
        posts, "signup", "ts", "image_id", "form.username", "form.age"
    )
    return signups.withColumns(
        {"username": name, "age": _parse_age(), "errors": _failed_rules(rules)}
    )


def validate_legacy_signups(posts: DataFrame) -> DataFrame:
    """Validate legacy sign-ups and map them to the current schema. First and last names may be empty or any length."""
    rules = {
        name: col(name).isNull() | col(name).rlike(_NOT_ALPHANUMERIC)
        for name in ("firstname", "lastname")
    }
    signups = get_form_posts(
        posts,
        "signup_old",
        "ts",
        "image_id",
        "form.firstname",
        "form.lastname",
        "form.age",
    )
    return signups.withColumns(
        {
            "username": concat("firstname", lit(" "), "lastname"),
            "age": _parse_age(),
            "errors": _failed_rules({**rules, "age": _parse_age().isNull()}),
        }
    ).drop("firstname", "lastname")


def clean_name(name: Column) -> Column:
    """Remove spaces and punctuation from a name, returning null if the result is empty."""
    return nullif(translate(name, NAME_STRIP_CHARS, ""), lit(""))


def clean_age(age: Column) -> Column:
    """Parse an age and clamp it to a minimum of 1, returning null if it is not an integer."""
    parsed_age = parse_integer(trim(age))
    return when(parsed_age < 1, 1).otherwise(parsed_age)


def clean_signups(posts: DataFrame) -> DataFrame:
    """Return ``name`` and ``age`` from both sign-up forms, cleaning invalid values instead of rejecting the post."""
    username, first_name, last_name = (
        clean_name(col("form")[field])
        for field in ("username", "firstname", "lastname")
    )
    name = when(col("route") == "signup", username).otherwise(
        nullif(concat_ws(" ", first_name, last_name), lit(""))
    )
    signups = posts.filter(col("route").isin("signup", "signup_old"))
    return signups.select(
        "post_id", name.alias("name"), clean_age(col("form.age")).alias("age")
    ).distinct()


def validate_measurements(
    posts: DataFrame,
    features: Mapping[str, Sequence[str]],
    modelled_kinds: Collection[str],
) -> DataFrame:
    """Validate wine form posts, returning their ``kind``, numeric measurements and first validation ``error``."""
    fields = list(dict.fromkeys(name for names in features.values() for name in names))
    kind = col("kind")
    required_values = col("needed")
    error = (
        when(required_values.isNull(), "kind")
        .when(expr("exists(needed, text -> text IS NULL OR text = '')"), "missing")
        .when(expr("exists(needed, text -> startswith(text, '.'))"), "leading_dot")
        .when(expr("exists(numbers, number -> number IS NULL)"), "not_number")
        .when(
            expr(
                "array_min(numbers) < 0 OR (kind = 'white' AND array_min(numbers) = 0)"
            ),
            "range",
        )
        .when(~kind.isin(*modelled_kinds), "no_model")
    )
    return (
        get_form_posts(posts, "wine", "form.wine", *(f"form.{name}" for name in fields))
        .withColumnRenamed("wine", "kind")
        .withColumn(
            "needed",
            coalesce(
                *(
                    when(kind == wine_kind, array(*names))
                    for wine_kind, names in features.items()
                )
            ),
        )
        .withColumn(
            "numbers",
            once(transform(required_values, lambda text: parse_number(trim(text)))),
        )
        .select(
            "post_id",
            "kind",
            error.alias("error"),
            *(parse_number(trim(name)).alias(name) for name in fields),
        )
    )


def share_log_entries(posts: DataFrame, time_zone: str = KIOSK_ZONE) -> DataFrame:
    """Return the local ``day`` and formatted log ``line`` for each share post that has a recipient."""
    shares = get_form_posts(posts, "share", "ts", "form.email").filter("email != ''")
    timestamp = format_time(col("ts"), "yyyy-MM-dd HH:mm:ss.SSSSSS", time_zone)
    return shares.select(
        "post_id",
        to_local_timestamp(col("ts"), time_zone).cast("date").alias("day"),
        concat(timestamp, lit(" : "), "email").alias("line"),
    )
