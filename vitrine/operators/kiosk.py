"""Decoding of kiosk image uploads and aggregation of their classifier replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, nullif, struct, when

from vitrine.functions.binary import decode_base64, image_format, without_line_breaks
from vitrine.operators.layout import prepare_lookup, once
from vitrine.sources.annotations import SLOT_KEYS
from vitrine.sources.messages import REPLY_TOPICS


def decode_uploads(posts: DataFrame) -> DataFrame:
    """Decode the base64 ``image`` into ``content`` with a ``status``: png, jpeg, not_image, invalid or missing."""
    text, content = col("text"), col("content")
    status = (
        when(text.isNull(), "missing")
        .when(content.isNull(), "invalid")
        .otherwise(coalesce(image_format(content), lit("not_image")))
    )
    return (
        posts.withColumn("text", nullif(without_line_breaks(col("image")), lit("")))
        .withColumn("content", once(decode_base64(text)))
        .select(
            "post_id",
            status.alias("status"),
            "content",
            when(content.isNull(), col("image")).alias("raw"),
        )
    )


def first_reply(topic: str) -> Column:
    """Build an aggregate, aliased to the topic, that selects its earliest reply as a struct ending in ``payload``."""
    return F.min(
        when(col("topic") == topic, struct("received", "msg_id", "payload"))
    ).alias(topic)


def gather_replies(replies: DataFrame) -> DataFrame:
    """Return each classifier's earliest reply per image and slot."""
    return replies.groupBy("image_id", "slot").agg(*map(first_reply, REPLY_TOPICS))


def complete_answers(first_replies: DataFrame) -> DataFrame:
    """Return garments with replies from all classifiers, with the completion time and first-to-last reply delay."""
    received_sql = ", ".join(f"{topic}.received" for topic in REPLY_TOPICS)
    return first_replies.dropna(subset=REPLY_TOPICS).selectExpr(
        "image_id",
        "slot",
        *(f"{topic}.payload AS {topic}" for topic in REPLY_TOPICS),
        f"greatest({received_sql}) AS completed",
        f"unix_micros(greatest({received_sql})) - unix_micros(least({received_sql})) AS wait_us",
    )


def analyse_photos(
    posts: DataFrame, picks: DataFrame, first_replies: DataFrame
) -> DataFrame:
    """Return one row per post with ``top`` and ``bottom`` structs. Slots missing from ``picks`` get empty defaults."""
    enriched_picks = picks.join(first_replies, ["image_id", "slot"], "left")

    def aggregate_slot(slot: str) -> Column:
        payloads = ", ".join(f"{topic}.payload AS {topic}" for topic in REPLY_TOPICS)
        fields = f"det_idx, '{SLOT_KEYS[slot]}' AS category, concat('(', cx, ', ', cy, ')') AS coordinate, {payloads}"
        return expr(
            f"any_value(if(slot = '{slot}', struct({fields}), NULL), true) AS {slot}"
        )

    empty_payloads = ", ".join(f"'' AS {topic}" for topic in REPLY_TOPICS)
    default_sql = f"struct(int(NULL) AS det_idx, '' AS category, '(0,0)' AS coordinate, {empty_payloads})"
    per_image = prepare_lookup(
        enriched_picks.groupBy("image_id").agg(
            aggregate_slot("top"), aggregate_slot("bottom")
        )
    )
    return posts.join(per_image, "image_id", "left").selectExpr(
        "post_id",
        f"coalesce(top, {default_sql}) AS top",
        f"coalesce(bottom, {default_sql}) AS bottom",
    )
