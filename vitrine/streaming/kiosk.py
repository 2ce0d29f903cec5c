"""Kiosk streaming jobs that aggregate classifier replies and answer outfit requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, greatest, when
from pyspark.sql.streaming import DataStreamWriter

from vitrine.operators.kiosk import complete_answers, first_reply
from vitrine.operators.outfits import ranked_items
from vitrine.operators.recommender import Recommender
from vitrine.operators.requests import parse_fields, gender_to_segment, to_queries
from vitrine.sources.messages import REPLY_TOPICS, extract_classifier_replies
from vitrine.sources.sinks import JSON_LINES
from vitrine.streaming.sinks import BatchSink, for_each_batch
from vitrine.workspace import materialize

ATTRIBUTES = BatchSink(
    "attributes",
    "image_id bigint, slot string, style string, texture string, detail string, completed timestamp, wait_us bigint",
)
ANSWERS = BatchSink(
    "answers",
    "post_id bigint, segment string, tops array<bigint>, bottoms array<bigint>",
    JSON_LINES,
)


def attribute_writer(messages: DataFrame, folder: str) -> DataStreamWriter:
    """Publish a garment's style, texture and detail to :data:`ATTRIBUTES` as soon as all three have arrived.

    State is a streaming aggregation, so replies for a hot key are partially aggregated before the shuffle. It records
    the first batch in which each topic appeared, using the batch timestamp, which is stable across retries. A garment
    is published in the last of those three batches. Subsequent replies cannot change this, whatever their arrival time.
    """
    first_seen = (
        F.min(when(col("topic") == topic, col("batch"))) for topic in REPLY_TOPICS
    )
    aggregated_df = (
        extract_classifier_replies(messages)
        .withColumn("batch", current_timestamp())
        .groupBy("image_id", "slot")
        .agg(
            *map(first_reply, REPLY_TOPICS),
            greatest(*first_seen).alias("published"),
            F.max("batch").alias("now"),
        )
    )
    publishable_df = aggregated_df.filter("published = now")
    writer = for_each_batch(
        complete_answers(publishable_df),
        folder,
        lambda batch_df, batch_id: ATTRIBUTES.publish(batch_df, folder, batch_id),
    )
    return writer.outputMode("update")


def recommendation_writer(
    posts: DataFrame, recommender: Recommender, folder: str
) -> DataStreamWriter:
    """Publish one answer per outfit post to :data:`ANSWERS`, however late the post or its duplicates arrive."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        requests = materialize(batch_df)
        answers = (
            recommender.recommend(to_queries(parse_fields(requests)))
            .unionByName(
                requests.select(
                    "post_id", gender_to_segment(col("gender")).alias("segment")
                ),
                allowMissingColumns=True,
            )
            .groupBy("post_id")
            .agg(F.max("segment").alias("segment"), *ranked_items())
        )
        ANSWERS.publish(answers, folder, batch_id)

    outfit_posts = posts.filter("route = 'outfit'").select(
        "post_id", "form.gender", "form.top", "form.bottom"
    )
    return for_each_batch(
        outfit_posts.dropDuplicates(["post_id"]), folder, process_batch
    )
