"""Size-limited sampling for classifier training."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, pmod, xxhash64

from vitrine.llm.frames import checkpoint_with_metrics

_HASH_RANGE = 1 << 40


def sample_by_hash(
    df: DataFrame, key: str, max_rows: int, total_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` of the ``total_rows`` rows in ``df``, selected and ordered by a hash of ``key``."""
    key_hash = pmod(xxhash64(key), lit(_HASH_RANGE))
    # Pre-filter so that each task does not send ``max_rows`` rows to the single task that applies the limit.
    fraction = (1.1 * max_rows + 100) / max(total_rows, 1)
    return (
        df.filter(key_hash < fraction * _HASH_RANGE)
        .orderBy(key_hash, *df.columns)
        .limit(max_rows)
    )


def collect_sample(df: DataFrame, key: str, max_rows: int) -> pa.Table:
    """Collect at most ``max_rows`` rows. The sample is deterministic and independent of partitioning."""
    checkpointed, metrics = checkpoint_with_metrics(df, total=count("*"))
    return sample_by_hash(checkpointed, key, max_rows, metrics["total"]).toArrow()
