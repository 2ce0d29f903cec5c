"""Deterministic, hash-based random values.

Each value is a hash of a seed, a salt naming its purpose and the row key. Unlike ``rand``, it does not depend on
partitioning or row order, so task retries and reruns produce the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def random_key(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a pseudorandom 64-bit sort key. Different salts produce independent values."""
    return xxhash64(lit(f"{seed}:{salt}"), *key_cols)


def to_uniform(hash_value: Column, low: float = 0.0, high: float = 1.0) -> Column:
    """Map a 64-bit hash to a number in ``[low, high)``."""
    return shiftrightunsigned(hash_value, 11) * ((high - low) / 2.0**53) + low


def uniform(
    seed: int, salt: str, *key_cols: Column | str, low: float = 0.0, high: float = 1.0
) -> Column:
    """Return a deterministic uniform sample from ``[low, high)``."""
    return to_uniform(random_key(seed, salt, *key_cols), low, high)
