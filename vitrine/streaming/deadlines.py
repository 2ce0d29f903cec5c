"""Track attribute classifier replies against request deadlines.

Each garment picked from a kiosk picture is a request. A watermarked outer join matches it with its on-time replies.
Once both streams have advanced past its deadline, the request is published and evicted from the state store. Only
the deadline is retained, in a table used to detect late replies.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_set,
    desc,
    expr,
    first,
    inline,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from vitrine.operators.kiosk import first_reply
from vitrine.operators.layout import prepare_lookup
from vitrine.operators.ranking import running_total
from vitrine.sources.messages import REPLY_TOPICS, extract_classifier_replies
from vitrine.sources.sinks import PARQUET
from vitrine.streaming.sinks import BatchSink, for_each_batch
from vitrine.workspace import exists, materialize_with_metrics, run_concurrently

STATUSES = BatchSink(
    "statuses",
    "post_id bigint, slot string, image_id bigint, deadline timestamp, status string, "
    "style string, texture string, detail string, wait_us bigint",
)
LATE_REPLIES = BatchSink(
    "late_replies",
    "msg_id bigint, image_id bigint, slot string, topic string, received timestamp, payload string",
)

_GARMENT_KEY = ["image_id", "slot"]
_MICROSECOND = timedelta(microseconds=1)
# The initial watermark is the Unix epoch and drops anything older, so event times are offset to count from year 1.
_EVENT_TIME_OFFSET_US = (datetime(1970, 1, 1) - datetime.min) // _MICROSECOND
# Deadlines are bucketed by image id range, so a batch reads only the few partitions that its replies refer to.
_BUCKET_EXPR = "int(pmod(image_id DIV 65536, 256))"


def _with_watermark(
    stream: DataFrame,
    time_col: str,
    watermark_col: str,
    disorder: timedelta,
    *columns: str,
) -> DataFrame:
    """Select ``columns`` plus a watermarked event time column named ``watermark_col``.

    The ``inline`` generator blocks predicate pushdown, so rows filtered out later still advance the watermark.
    """
    shifted_df = stream.selectExpr(
        f"timestamp_micros(unix_micros({time_col}) + {_EVENT_TIME_OFFSET_US}) AS {watermark_col}",
        *columns,
    )
    # Add 1 ms because watermarks have millisecond precision and also drop rows exactly at the watermark.
    delay = f"{disorder // timedelta(milliseconds=1) + 1} milliseconds"
    return shifted_df.withWatermark(watermark_col, delay).select(
        watermark_col, inline(array(struct(*columns)))
    )


def _build_status_stream(
    requests: DataFrame, replies: DataFrame, wait_us: int
) -> DataFrame:
    """Return a stream with one ``status`` per request.

    The join key includes the time period to reduce skew from frequently posted pictures.
    """
    period_template = "(unix_micros({}) DIV " + f"{wait_us + 1})"
    binned_requests = requests.selectExpr(
        "*",
        "explode(array({0}, {0} + 1)) AS period".format(
            period_template.format("asked")
        ),
    )
    binned_replies = replies.withColumn("period", expr(period_template.format("heard")))
    keys_match = " AND ".join(
        f"request.{name} = reply.{name}" for name in (*_GARMENT_KEY, "period")
    )
    join_condition = expr(
        f"{keys_match} AND heard >= asked AND heard <= asked + INTERVAL {wait_us} MICROSECONDS"
    )
    reply_count = " + ".join(f"int({topic} IS NOT NULL)" for topic in REPLY_TOPICS)
    last_received = (
        f"greatest({', '.join(f'{topic}.received' for topic in REPLY_TOPICS)})"
    )
    return (
        binned_requests.alias("request")
        .join(binned_replies.alias("reply"), join_condition, "left")
        .select("request.*", "topic", "received", "msg_id", "payload")
        .groupBy("asked", "post_id", *_GARMENT_KEY, "ts", "deadline")
        .agg(*map(first_reply, REPLY_TOPICS))
        .selectExpr(
            "post_id",
            *_GARMENT_KEY,
            "deadline",
            f"CASE {reply_count} WHEN 0 THEN 'unanswered' WHEN 3 THEN 'complete' ELSE 'partial' END AS status",
            *(f"{topic}.payload AS {topic}" for topic in REPLY_TOPICS),
            f"if({reply_count} = 3, unix_micros({last_received}) - unix_micros(ts), NULL) AS wait_us",
        )
        .selectExpr("struct(*) AS status")
    )


def _record_late_replies(
    requests: DataFrame,
    replies: DataFrame,
    buckets: list[int],
    folder: str,
    batch_id: int,
) -> None:
    """Append new deadlines and publish the replies received after their garment's earliest deadline.

    Safe to retry, since duplicate deadlines do not affect the result.
    """
    spark = requests.sparkSession
    deadlines_path = f"{folder}/deadlines"
    min_deadline = F.min("deadline").alias("deadline")
    new_df = requests.groupBy(*_GARMENT_KEY).agg(min_deadline)
    PARQUET.write(
        new_df.withColumn("drawer", expr(_BUCKET_EXPR)).hint("rebalance", "drawer"),
        deadlines_path,
        ["drawer"],
        "append",
    )
    if paths := [
        path
        for bucket in buckets
        if exists(spark, path := f"{deadlines_path}/drawer={bucket}")
    ]:
        stored_df = PARQUET.read(spark, paths, new_df.schema).join(
            replies.select(*_GARMENT_KEY).distinct(), _GARMENT_KEY, "left_semi"
        )
        late_replies = replies.join(
            prepare_lookup(stored_df.groupBy(*_GARMENT_KEY).agg(min_deadline)),
            _GARMENT_KEY,
        ).filter("received > deadline")
        LATE_REPLIES.publish(late_replies, folder, batch_id)


def deadline_writer(
    posts: DataFrame,
    messages: DataFrame,
    picks: DataFrame,
    folder: str,
    wait: timedelta = timedelta(seconds=2),
    disorder: timedelta = timedelta(0),
) -> DataStreamWriter:
    """Publish each request's status at its deadline to :data:`STATUSES`, and late replies to :data:`LATE_REPLIES`.

    Args:
        posts: form posts ordered by ``ts``. Posts to any route advance the watermark.
        messages: broker messages ordered by ``received``. Heartbeats also advance the watermark.
        picks: a static table with one row per ``image_id`` and ``slot`` sent to the classifiers.
        folder: base path for the outputs and the checkpoint.
        wait: time from a post to the deadline of its requests.
        disorder: allowed lateness relative to the latest row of the same stream. Spark drops rows that exceed it and
            reports them in the query progress as ``numRowsDroppedByWatermark``.
    """
    if min(wait, disorder) < timedelta(0):
        raise ValueError("wait and disorder cannot be negative")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        df, metrics = materialize_with_metrics(
            batch_df, drawers=collect_set("reply.drawer")
        )
        status_df, request_df, reply_df = (
            df.filter(f"{name} IS NOT NULL").select(f"{name}.*") for name in df.columns
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: STATUSES.publish(status_df, folder, batch_id),
            lambda: _record_late_replies(
                request_df, reply_df, metrics["drawers"], folder, batch_id
            ),
        )

    requests = (
        _with_watermark(
            posts, "ts", "asked", disorder, "post_id", "ts", "route", "image_id"
        )
        .filter("route = 'photo'")
        .join(prepare_lookup(picks.select(*_GARMENT_KEY)), "image_id")
        .withColumn(
            "deadline", timestamp_micros(unix_micros("ts") + wait // _MICROSECOND)
        )
    )
    reply_cols = ["msg_id", *_GARMENT_KEY, "topic", "received", "payload"]
    replies = extract_classifier_replies(
        _with_watermark(messages, "received", "heard", disorder, *reply_cols)
    )
    # This aggregation deduplicates replies and emits each only after every post it could be late for has been seen.
    finalized_replies = replies.groupBy("heard", "msg_id").agg(
        first(struct(*reply_cols, expr(_BUCKET_EXPR).alias("drawer"))).alias("reply")
    )
    events = (
        _build_status_stream(requests, replies, wait // _MICROSECOND)
        .unionByName(
            requests.select(struct(*_GARMENT_KEY, "deadline").alias("request")),
            allowMissingColumns=True,
        )
        .unionByName(finalized_replies.select("reply"), allowMissingColumns=True)
    )
    return for_each_batch(events, folder, process_batch)


def count_late_replies(statuses: DataFrame, late_replies: DataFrame) -> DataFrame:
    """Add a ``late_replies`` column counting the replies for each request's garment received after its deadline.

    Uses a running total to avoid joining requests to replies.
    """
    requests = statuses.selectExpr(
        *_GARMENT_KEY, "deadline AS time", "0L AS replies", "struct(*) AS request"
    )
    events = requests.unionByName(
        late_replies.selectExpr(*_GARMENT_KEY, "received AS time", "1L AS replies"),
        True,
    )
    totals_df = running_total(
        events, "replies", [desc("time"), "replies"], by=_GARMENT_KEY
    )
    return totals_df.filter("replies = 0").selectExpr(
        "request.*", "before AS late_replies"
    )
