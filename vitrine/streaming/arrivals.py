"""Align streams by arrival time and deduplicate broker redeliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros, when

from vitrine.streaming.sinks import BatchState
from vitrine.workspace import materialize_with_metrics


def deduplicate_stream(stream: DataFrame, *key_cols: str) -> DataFrame:
    """Deduplicate a stream on ``key_cols``, however late rows arrive. Keys are never evicted from the state store."""
    return stream.dropDuplicates(list(key_cols))


def align_stream_batch(
    batch_df: DataFrame, is_first_stream: Column, folder: str, batch_id: int
) -> DataFrame:
    """Return the rows of a two-stream batch that precede the latest arrival of both streams, and buffer the rest.

    ``is_first_stream`` identifies each row's stream. The latest row of each stream always stays in the buffer, which
    lets later batches track that stream's progress.
    """
    buffer_state = BatchState(
        "waiting", ", ".join(f"{name} {dtype}" for name, dtype in batch_df.dtypes)
    )
    arrival_us = unix_micros("received")
    combined_df, max_arrivals = materialize_with_metrics(
        batch_df.unionByName(
            buffer_state.take_over(batch_df.sparkSession, folder, batch_id)
        ),
        first=F.max(when(is_first_stream, arrival_us)),
        second=F.max(when(~is_first_stream, arrival_us)),
    )
    is_ready = (
        lit(False)
        if None in max_arrivals.values()
        else arrival_us < min(max_arrivals.values())
    )
    buffer_state.hand_over(combined_df.filter(~is_ready), folder, batch_id)
    return combined_df.filter(is_ready)
