"""Extract track lists and classifier replies from broker messages, in batch or streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json

from vitrine.operators.layout import once

TRACK_TOPIC = "face_inquiry"
REPLY_TOPICS = ("style", "texture", "detail")

TRACK_LIST_SCHEMA = "array<struct<id bigint, bndbox array<int>>>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "problem",
}


def filter_track_messages(messages: DataFrame) -> DataFrame:
    """Return the messages on the track topic."""
    return messages.filter(col("topic") == TRACK_TOPIC).select(
        "msg_id", "camera_id", "ts", "received", "payload"
    )


def decode_track_lists(messages: DataFrame) -> DataFrame:
    """Parse ``payload`` into ``tracks``. If any entry is invalid, ``tracks`` is null and ``raw`` holds the payload."""
    # Wrapping the payload in an envelope stops a single object from being coerced to an array and detects trailing text.
    envelope = expr(
        """concat('{"tracks":', payload, ',"size":', octet_length(payload), '}')"""
    )
    parsed = from_json(
        envelope,
        f"tracks {TRACK_LIST_SCHEMA}, size int, problem string",
        _STRICT_JSON_OPTIONS,
    )
    is_valid = """parsed.problem IS NULL AND parsed.size = octet_length(payload) AND forall(parsed.tracks, track ->
        track.id IS NOT NULL AND size(track.bndbox) = 4 AND forall(track.bndbox, corner -> corner IS NOT NULL))"""
    return (
        messages.withColumn("parsed", once(parsed))
        .withColumn("tracks", once(expr(f"if({is_valid}, parsed.tracks, NULL)")))
        .selectExpr(
            "* EXCEPT (payload, parsed)", "if(tracks IS NULL, payload, NULL) AS raw"
        )
    )


def extract_classifier_replies(messages: DataFrame) -> DataFrame:
    """Return the attribute classifier replies that have an ``image_id``, a ``slot`` and a non-empty payload."""
    is_valid = expr("image_id IS NOT NULL AND slot IS NOT NULL AND payload != ''")
    return messages.filter(col("topic").isin(*REPLY_TOPICS) & is_valid)
