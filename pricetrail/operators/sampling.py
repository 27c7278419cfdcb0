"""Deterministic random sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64


def sampling_hash(key: str, seed: int) -> Column:
    """Return a uniform 64-bit hash of the key and seed, independent of partitioning."""
    return xxhash64(lit(seed).cast("bigint"), key)


def sample_n(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, or all rows if there are fewer.

    Takes the lowest hashes, so each task emits at most ``n`` rows and no full sort is needed.
    """
    return df.orderBy(sampling_hash(key, seed), key).limit(n)
