"""Estimate each tracked person's age and gender from per-frame votes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from vitrine.functions.faces import class_age, class_gender
from vitrine.operators.layout import prepare_lookup
from vitrine.operators.ranking import number_rows

TRACK_KEY = ("camera_id", "track_id")
ESTIMATE_COLUMNS = (
    "frame_id",
    "track_pos",
    *TRACK_KEY,
    "vote_no",
    "gender",
    "age",
    "emp",
)
VOTES_PER_CYCLE = 5


def matches_to_votes(matches: DataFrame) -> DataFrame:
    """Convert each face-to-track match into a vote for an ``age`` and a ``gender``."""
    face_class = col("face_class")
    votes = matches.withColumns(
        {"age": class_age(face_class), "gender": class_gender(face_class)}
    )
    return votes.drop("face_pos", "face_class")


def sessionize_votes(
    votes: DataFrame, pause: timedelta, clock: str = "ts"
) -> DataFrame:
    """Add ``stay``, a per-track session index that increments after each inactivity gap longer than ``pause``.

    Votes are grouped into time buckets of length ``pause``. No such gap fits inside a bucket, so only each bucket's
    first and last votes are compared, and a high-volume track is never sorted in one task. ``votes`` is read twice.
    """
    gap_us = pause // timedelta(microseconds=1)
    time_us = f"unix_micros({clock})"
    track_window = f"OVER (PARTITION BY {', '.join(TRACK_KEY)} ORDER BY _span)"
    bucketed_votes = votes.withColumn(
        "_span", F.expr(f"{time_us} - pmod({time_us}, {gap_us})")
    )
    bucket_sessions = (
        bucketed_votes.groupBy(*TRACK_KEY, "_span")
        .agg(
            F.expr(f"min({time_us}) AS first_us"), F.expr(f"max({time_us}) AS last_us")
        )
        .selectExpr(
            "*", f"first_us - lag(last_us) {track_window} > {gap_us} AS returned"
        )
        .selectExpr(*TRACK_KEY, "_span", f"count_if(returned) {track_window} AS stay")
    )
    return bucketed_votes.join(
        prepare_lookup(bucket_sessions), [*TRACK_KEY, "_span"]
    ).drop("_span")


def _damped_age_sql(age: str, centre: str) -> str:
    """Build SQL that down-weights an age by its distance from ``centre``."""
    return f"({age} * (1D - abs({centre} - {age}) / 100D))"


def _get_recent_columns(name: str) -> list[str]:
    """Return the column names for the current vote's value and its lags within the cycle, latest first."""
    return [name, *(f"{name}_{offset}" for offset in range(1, VOTES_PER_CYCLE))]


def _first_with_count_sql(name: str, count_sql: str) -> str:
    """Build SQL that selects the earliest value occurring ``count_sql`` times in the cycle so far."""
    cases = " ".join(
        f"WHEN {column}_tally = {count_sql} THEN {column}"
        for column in reversed(_get_recent_columns(name))
    )
    return f"CASE {cases} END"


def _with_vote_counts(votes: DataFrame, name: str) -> DataFrame:
    """Add each value's count in the cycle so far, the maximum count, and the mode (earliest on ties)."""
    columns = _get_recent_columns(name)
    count_exprs = {
        f"{column}_tally": " + ".join(
            f"if({column} = {other}, 1, 0)" for other in columns
        )
        for column in columns
    }
    return (
        votes.selectExpr(
            "*", *(f"{expr} AS {alias}" for alias, expr in count_exprs.items())
        )
        .selectExpr("*", f"greatest({', '.join(count_exprs)}) AS top_{name}_tally")
        .withColumn(
            f"commonest_{name}",
            F.expr(_first_with_count_sql(name, f"top_{name}_tally")),
        )
    )


def _assign_vote_cycles(
    votes: DataFrame, clock: str, partition_by: Sequence[str]
) -> DataFrame:
    """Add ``vote_no`` and lagged age and gender columns, which are null where the cycle has no such earlier vote."""
    cycle_window = f"PARTITION BY {', '.join(partition_by)}, cycle"
    lag_exprs = [
        f"lag({name}, {offset}) OVER ({cycle_window} ORDER BY vote_no) AS {name}_{offset}"
        for name in ("age", "gender")
        for offset in range(1, VOTES_PER_CYCLE)
    ]
    return (
        number_rows(votes, [clock, "frame_id", "track_pos"], partition_by)
        .selectExpr(
            "*",
            f"position DIV {VOTES_PER_CYCLE} AS cycle",
            f"int(position % {VOTES_PER_CYCLE}) + 1 AS vote_no",
        )
        .selectExpr("*", *lag_exprs)
    )


def estimate_in_cycles(
    votes: DataFrame, clock: str = "ts", partition_by: Sequence[str] = TRACK_KEY
) -> DataFrame:
    """Split each track's votes into cycles of five and compute running age and gender estimates within each cycle.

    Adds ``vote_no``, ``estimated_gender`` and ``estimated_age``. The age is the mode, except at the third and fifth
    votes, where it is a mean damped around a centre: the mode, the median if all ages differ, or the midpoint of two
    pairs. Cycles are numbered independently for each ``partition_by`` group. ``votes`` is read twice.
    """
    age_columns = _get_recent_columns("age")
    paired_vote_count = " + ".join(f"int({age}_tally = 2)" for age in age_columns)
    damped_sum = " + ".join(
        f"coalesce({_damped_age_sql(age, 'centre')}, 0D)" for age in age_columns
    )
    centre = f"""CASE
        WHEN two_pairs THEN ({" + ".join(age_columns)} - odd_one) / 4
        WHEN top_age_tally = 1 THEN sort_array(array({", ".join(age_columns)}), false)[int(vote_no DIV 2)]
        ELSE commonest_age END"""
    estimated_age = f"""CASE
        WHEN two_pairs THEN ({_damped_age_sql("odd_one", "centre")} + 2 * centre) / 3
        WHEN vote_no IN (3, {VOTES_PER_CYCLE}) THEN ({damped_sum}) / vote_no
        ELSE commonest_age END"""
    return (
        _assign_vote_cycles(votes, clock, partition_by)
        .transform(_with_vote_counts, "age")
        .transform(_with_vote_counts, "gender")
        .withColumn("odd_one", F.expr(_first_with_count_sql("age", "1")))
        .withColumn(
            "two_pairs",
            F.expr(f"vote_no = {VOTES_PER_CYCLE} AND {paired_vote_count} = 4"),
        )
        .withColumn("centre", F.expr(centre))
        .withColumns(
            {
                "estimated_gender": col("commonest_gender"),
                "estimated_age": F.expr(estimated_age),
            }
        )
        .select(*votes.columns, "vote_no", "estimated_gender", "estimated_age")
    )


def format_estimates(estimates: DataFrame) -> DataFrame:
    """Project the result of :func:`estimate_in_cycles` onto the published output schema."""
    renamed = estimates.withColumns(
        {"gender": col("estimated_gender"), "age": col("estimated_age")}
    )
    return renamed.select(*ESTIMATE_COLUMNS)


def compute_majority_vote(votes: DataFrame) -> DataFrame:
    """Return the most frequent gender and age per track, breaking ties by first occurrence.

    Votes are pre-aggregated by track and class, so each track collects at most 14 entries, one per class.
    """

    def build_mode_sql(name: str) -> str:
        return f"""array_min(transform(tallies, own -> struct(
            -aggregate(tallies, 0L, (total, other) -> total + if(other.{name} = own.{name}, other.votes, 0)) AS rarity,
            own.first_seen AS first_seen,
            own.{name} AS value))).value AS {name}"""

    weighted_age = f"aggregate(tallies, 0D, (total, tally) -> total + tally.votes * {_damped_age_sql('tally.age', 'age')}) / votes"
    return (
        votes.groupBy(*TRACK_KEY, "age", "gender")
        .agg(
            F.expr("count(*) AS votes"),
            F.expr("min(struct(ts, frame_id, track_pos)) AS first_seen"),
            F.expr("max(ts) AS last_ts"),
        )
        .groupBy(*TRACK_KEY)
        .agg(
            F.expr("collect_list(struct(age, gender, votes, first_seen)) AS tallies"),
            F.expr("sum(votes) AS votes"),
            F.expr("min(first_seen.ts) AS first_ts"),
            F.expr("max(last_ts) AS last_ts"),
        )
        .selectExpr("*", build_mode_sql("gender"), build_mode_sql("age"))
        .selectExpr(
            *TRACK_KEY,
            "votes",
            "gender",
            "age",
            f"{weighted_age} AS weighted_age",
            "first_ts",
            "last_ts",
        )
    )
