"""Idempotent ``foreachBatch`` sinks that give exactly-once output when Spark retries a failed batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from vitrine.session import temporary_settings
from vitrine.sources.sinks import PARQUET, FileFormat
from vitrine.sources.tables import conform_schema, rows_to_dataframe
from vitrine.workspace import mark_output_folder, exists


@dataclass(frozen=True)
class BatchSink:
    """A sink partitioned by batch id, so that a retried batch overwrites only its own rows."""

    name: str
    schema: str
    file_format: FileFormat = PARQUET

    def publish(self, df: DataFrame, folder: str, batch_id: int) -> None:
        """Write ``df`` to the partition for ``batch_id``."""
        self.file_format.write(
            conform_schema(df, self.schema), f"{folder}/{self.name}/batch={batch_id}"
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read all rows published so far."""
        if not exists(spark, f"{folder}/{self.name}"):
            return rows_to_dataframe(spark, [], self.schema)
        return self.file_format.read(spark, f"{folder}/{self.name}", self.schema).drop(
            "batch"
        )

    def before(self, spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
        """Read the rows published before ``batch_id``, including the ``batch`` partition column."""
        schema = f"{self.schema}, batch bigint"
        if batch_id == 0:
            return rows_to_dataframe(spark, [], schema)
        return self.file_format.read(spark, f"{folder}/{self.name}", schema).filter(
            f"batch < {batch_id}"
        )


@dataclass(frozen=True)
class BatchState:
    """State passed between micro-batches, stored as a table so that joins with a batch run across all tasks.

    Spark retries only the latest batch, so two alternating folders are enough: a batch never overwrites its input.
    """

    name: str
    schema: str

    def hand_over(self, df: DataFrame, folder: str, batch_id: int) -> None:
        """Save ``df`` as the state for the batch after ``batch_id``."""
        PARQUET.write(
            conform_schema(df, self.schema), f"{folder}/{self.name}/{batch_id % 2}"
        )

    def take_over(self, spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
        """Load the state saved by the batch before ``batch_id``."""
        if batch_id == 0:
            return rows_to_dataframe(spark, [], self.schema)
        return PARQUET.read(
            spark, f"{folder}/{self.name}/{(batch_id - 1) % 2}", self.schema
        )


def for_each_batch(
    stream: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` on each micro-batch and checkpoints under ``folder``."""
    mark_output_folder(stream.sparkSession, folder)
    # A stateful query disables adaptive query execution in its session, but batch processing needs it to handle skew.
    aqe_settings = {
        "spark.sql.adaptive.enabled": stream.sparkSession.conf.get(
            "spark.sql.adaptive.enabled"
        )
    }

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_settings(batch_df.sparkSession, aqe_settings):
            process_batch(batch_df, batch_id)

    return stream.writeStream.option(
        "checkpointLocation", f"{folder}/checkpoint"
    ).foreachBatch(run_batch)
