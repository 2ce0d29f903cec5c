"""Lookup tables that are built once and joined with many batches. For a small batch, only its keys are read."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64
from pyspark.sql.types import StructType

from vitrine.operators import layout
from vitrine.operators.layout import broadcast_if_small, row_size_sql
from vitrine.sources.sinks import PARQUET
from vitrine.workspace import materialize_with_metrics, run_concurrently

SHARD_BYTES = 1024 * 1024
_MAX_SHARDS = 4096
# A batch with more distinct keys than this skips pruning and joins with the full table.
_MOST_LISTED_KEYS = 4096


@dataclass(frozen=True)
class KeyedTable:
    """A lookup table with join key ``key`` and a size estimate.

    A saved table is partitioned by ``shard`` and sorted within each shard by ``address``, both derived from a hash
    of the key. A lookup therefore prunes partitions, and Parquet statistics skip most of the remaining data.
    """

    rows: DataFrame
    key: Sequence[str]
    size: int
    """Estimated in-memory size of the rows, in bytes."""
    shard_sizes: Sequence[int] = ()
    """Estimated in-memory size of each shard, in bytes. Empty unless the table was loaded from storage."""
    added: KeyedTable | None = None

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], row_size_expr: str | None = None
    ) -> KeyedTable:
        """Checkpoint ``df`` and estimate its size. Pass SQL as ``row_size_expr`` to avoid measuring every value."""
        sized_df = df.withColumn(
            "_bytes", expr(row_size_expr or row_size_sql(df.schema))
        )
        materialized_df, metrics = materialize_with_metrics(
            sized_df, size=F.sum("_bytes")
        )
        return cls(materialized_df, tuple(key), metrics["size"] or 0)

    def save(self, path: str) -> dict[str, Any]:
        """Write the table and return the JSON-serialisable metadata that :meth:`load` requires."""
        num_shards = min(math.ceil((self.size + 1) / SHARD_BYTES), _MAX_SHARDS)
        sharded_df = self.rows.withColumn("address", xxhash64(*self.key)).withColumn(
            "shard", expr(f"int(pmod(address, {num_shards}))")
        )
        sorted_df = sharded_df.hint("rebalance", "shard").sortWithinPartitions(
            "shard", "address"
        )
        size_by_shard, _ = run_concurrently(
            sharded_df.sparkSession,
            lambda: dict(sharded_df.groupBy("shard").sum("_bytes").collect()),
            lambda: PARQUET.write(sorted_df, path, ["shard"]),
        )
        shard_sizes = [size_by_shard.get(shard, 0) for shard in range(num_shards)]
        return {
            "schema": sharded_df.schema.jsonValue(),
            "key": self.key,
            "shard_sizes": shard_sizes,
        }

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, saved: Mapping[str, Any]
    ) -> KeyedTable:
        """Load a saved table lazily: its files are listed but not yet read."""
        df = PARQUET.read(spark, path, StructType.fromJson(saved["schema"]))
        return cls(df, saved["key"], sum(saved["shard_sizes"]), saved["shard_sizes"])

    def plus(self, other: KeyedTable) -> KeyedTable:
        """Return a copy of this table that includes the rows of ``other`` in every lookup."""
        return replace(self, added=other)

    @property
    def is_broadcast_whole(self) -> bool:
        """Whether every lookup broadcasts the full table, regardless of the requested keys."""
        return (
            not self.shard_sizes
            and self.size + (self.added.size if self.added else 0)
            <= layout.BROADCAST_BYTES
        )

    def _narrowed(self, keys_df: DataFrame | None) -> tuple[DataFrame, int]:
        if keys_df is None or not self.shard_sizes:
            return self.rows, self.size
        hash_expr = xxhash64(
            *(col(name).cast(self.rows.schema[name].dataType) for name in self.key)
        )
        key_hashes = [
            row[0]
            for row in keys_df.select(hash_expr).distinct().take(_MOST_LISTED_KEYS + 1)
        ]
        if len(key_hashes) > _MOST_LISTED_KEYS:
            return self.rows, self.size
        shards = {key_hash % len(self.shard_sizes) for key_hash in key_hashes}
        predicate = f"shard IN ({', '.join(map(str, shards))}) AND address IN ({', '.join(f'{key_hash}L' for key_hash in key_hashes)})"
        return self.rows.filter(predicate if key_hashes else "false"), sum(
            self.shard_sizes[shard] for shard in shards
        )

    def lookup(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return a join input covering at least the keys in ``keys_df`` (all keys by default), broadcast if small."""
        df, size = self._narrowed(keys_df)
        df = df.drop("address", "shard")
        if self.added is not None:
            df = df.unionByName(self.added.rows)
            size = size + self.added.size
        return broadcast_if_small(df.drop("_bytes"), size)
