"""Timestamp conversions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    convert_timezone,
    expr,
    greatest,
    lit,
    struct,
    timestamp_add,
    to_csv,
    unix_micros,
    when,
)


def parse_utc(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp, returning null for other formats and invalid dates."""
    is_well_formed = text.rlike(
        r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
    )
    return when(is_well_formed, concat(text, lit("Z")).try_cast("timestamp"))


def to_local_timestamp(timestamp: Column, time_zone: str) -> Column:
    """Convert a timestamp to wall-clock time in ``time_zone``, returned as ``TIMESTAMP_NTZ``."""
    utc_ntz = timestamp_add(
        "MICROSECOND",
        unix_micros(timestamp),
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )
    return convert_timezone(lit("UTC"), lit(time_zone), utc_ntz)


def format_time(timestamp: Column, pattern: str, time_zone: str) -> Column:
    """Format a timestamp as wall-clock time in ``time_zone``.

    ``date_format`` converts through the session time zone and shifts times that fall into its daylight-saving
    gap. The CSV formatter leaves the wall-clock time unchanged.
    """
    return to_csv(
        struct(to_local_timestamp(timestamp, time_zone)),
        {"timestampNTZFormat": pattern, "sep": "\t"},
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def format_elapsed(micros: Column) -> Column:
    """Format a duration as whole minutes and seconds, e.g. ``75m 3s``. Negative durations are clamped to zero."""
    seconds = call_function("div", greatest(micros, lit(0)), lit(1_000_000))
    minutes = call_function("div", seconds, lit(60))
    return concat(
        minutes.cast("string"), lit("m "), (seconds % 60).cast("string"), lit("s")
    )
