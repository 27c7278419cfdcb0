"""Size and skew estimates for choosing between equivalent query plans."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    octet_length,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

BROADCAST_BYTES_SETTING = "spark.pricetrail.broadcastBytes"
HOT_KEY_ROWS_SETTING = "spark.pricetrail.hotKeyRows"

_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_MIN_HOT_KEY_ROWS = 50_000
_BYTES_PER_FIELD = 16
_SAMPLED_ROWS_PER_HOT_KEY = 50


def fits_broadcast(
    spark: SparkSession, num_values: int, variable_bytes: int = 0
) -> bool:
    """Return whether ``num_values`` values plus ``variable_bytes`` fit the broadcast threshold."""
    threshold = int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    return num_values * _BYTES_PER_FIELD + variable_bytes <= threshold


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` fits the broadcast threshold. It should be pinned or cheap to scan."""
    lengths = [coalesce(_variable_bytes(field), lit(0)) for field in df.schema]
    row_count, variable_bytes = df.agg(count("*"), F.sum(sum(lengths, lit(0)))).first()
    return fits_broadcast(
        df.sparkSession, row_count * len(df.columns), variable_bytes or 0
    )


def _variable_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return octet_length(field.name)
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return octet_length(to_json(field.name))
    return lit(0)


def broadcast_if(can_broadcast: bool, df: DataFrame) -> DataFrame:
    """Mark ``df`` for broadcast, or leave it to a shuffle join with adaptive skew handling."""
    return broadcast(df) if can_broadcast else df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark ``df`` for broadcast if it passes :func:`is_broadcastable`."""
    return broadcast_if(is_broadcastable(df), df)


def hint_hash_join(table: DataFrame) -> DataFrame:
    """Hint the smaller side as the hash join build side, so the other is streamed, not sorted.

    ``table`` should be stored and have one row per key. It is broadcast if it fits the threshold;
    otherwise each task holds only its own shuffle partition of it.
    """
    return table.hint("broadcast" if is_broadcastable(table) else "shuffle_hash")


class HotKeys(NamedTuple):
    """The keys that have too many rows for one task."""

    holds: Column
    """Predicate matching rows with a hot key."""
    number: int
    """Number of hot keys."""
    tasks: float
    """Estimated number of tasks needed for their rows."""


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Detect skewed keys from a small sample of the key columns.

    Unless a threshold is configured, a key is hot if it has more rows than the average shuffle
    partition and enough to be worth splitting. The result only routes rows between two exact plans,
    so estimation errors affect performance, not correctness. Capping the result at the partition
    count drops no hot keys, since fewer keys than that can exceed the average partition size.
    """
    configured_threshold = df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, None)
    threshold = int(configured_threshold or _MIN_HOT_KEY_ROWS)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    fingerprint = xxhash64(*keys) if keys else lit(0)
    candidates = (
        df.select(fingerprint.alias("fingerprint"))
        .sample(fraction, seed=0)
        .rollup("fingerprint")
        .agg((count("*") / fraction).alias("size"))
        .filter(col("size") > threshold)
    )
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sizes = dict(
        candidates.collect()
        if configured_threshold
        else candidates.orderBy(desc("size")).take(num_partitions)
    )
    total_rows = sizes.pop(None, 0)
    if not configured_threshold:
        threshold = max(threshold, total_rows / num_partitions)
    hot_keys = {key: size for key, size in sizes.items() if size > threshold}
    return (
        HotKeys(
            fingerprint.isin(*hot_keys),
            len(hot_keys),
            sum(hot_keys.values()) / threshold,
        )
        if hot_keys
        else None
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small DataFrame across all cores before a step that multiplies its rows."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)
