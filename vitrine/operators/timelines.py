"""As-of join by key and event time.

A window per key would sort the busiest camera's entire history in one task, and a window per minute would be similarly
skewed by a backlog. Instead, the join sorts within range partitions balanced by sampling, and carries the latest
snapshot forward from each partition to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, last, struct

from vitrine.operators.ranking import partition_by_range


def asof_join(
    events: DataFrame,
    snapshots: DataFrame,
    by: str,
    time_column: str,
    event_id: str,
    snapshot_id: str,
) -> DataFrame:
    """Join each distinct event to its key's latest snapshot at or before the event time, as the struct ``snapshot``.

    Timestamp ties are broken by the highest snapshot id. Events before their key's first snapshot are dropped.
    """
    payload_columns = [
        name for name in snapshots.columns if name not in (by, time_column, snapshot_id)
    ]
    snapshot = struct(time_column, snapshot_id, *payload_columns).alias("snapshot")
    snapshot_rows = snapshots.select(
        by, time_column, col(snapshot_id).alias("_order"), snapshot
    )
    order = [time_column, event_id, "_order"]
    partitioned = partition_by_range(
        events.unionByName(snapshot_rows, allowMissingColumns=True), order, [by]
    )
    latest_snapshot = last("snapshot", ignorenulls=True)

    preceding_ranges = (
        Window.partitionBy(by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_end_snapshots = partitioned.groupBy(by, "_range").agg(
        F.max("snapshot").alias("snapshot")
    )
    range_start_snapshots = range_end_snapshots.withColumn(
        "snapshot", latest_snapshot.over(preceding_ranges)
    )

    range_window = Window.partitionBy(by, "_range").orderBy("_serial")
    return (
        partitioned.unionByName(range_start_snapshots, allowMissingColumns=True)
        .withColumns(
            {
                "snapshot": latest_snapshot.over(
                    range_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "_previous": lag(event_id).over(range_window),
            }
        )
        .filter(
            f"{event_id} IS NOT NULL AND snapshot IS NOT NULL AND NOT {event_id} <=> _previous"
        )
        .select(*events.columns, "snapshot")
    )
