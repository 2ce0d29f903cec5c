"""Broadcast model weights so that executors do not need access to the model file."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from vitrine.workspace import read_file

MAX_BROADCAST_BYTES = 512 * 1024 * 1024


class BroadcastFile:
    """A file that is read once on the driver and broadcast. Only the broadcast handle is serialised with tasks.

    ``path`` is resolved like any other job path, so ``file:`` refers to the driver's local disk. Later changes to the
    file do not affect a running job, and replacement executors receive the same bytes.
    """

    def __init__(
        self, spark: SparkSession, path: str, most_bytes: int = MAX_BROADCAST_BYTES
    ) -> None:
        self._held = spark.sparkContext.broadcast(
            {"content": read_file(spark, path, most_bytes)}
        )

    def opened(self, loader: Callable[[bytes], Any]) -> Any:
        """Return ``loader(content)``, cached in the broadcast value so that each Python worker loads it only once."""
        cache = self._held.value
        if "model" not in cache:
            cache["model"] = loader(cache["content"])
        return cache["model"]
