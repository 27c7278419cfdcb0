"""Exact per-group aggregations that avoid shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p, signum, struct

from pricetrail.operators.joins import lookup_join
from pricetrail.operators.sizing import is_broadcastable
from pricetrail.operators.timeline import Timeline, preceding_sum
from pricetrail.sources.scratch import reliable_checkpoint

_BINS_PER_LOG_UNIT = 256


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str] = (),
) -> DataFrame:
    """Return ``order`` and ``values`` from each key's first row in sort order."""
    first = F.min(struct(*order, *values)).alias("first")
    return rows.groupBy(*keys).agg(first).select(*keys, "first.*")


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str] = (),
) -> DataFrame:
    """Return ``order`` and ``values`` from each key's last row in sort order. Nulls sort first."""
    last = F.max(struct(*order, *values)).alias("last")
    return rows.groupBy(*keys).agg(last).select(*keys, "last.*")


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with their row number as ``place``.

    Spark applies the limit before and after the shuffle, so even a hot key shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def lower_median(
    rows: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact lower median of a non-null ``value_col`` for each non-null key.

    A logarithmic histogram locates the narrow bin containing the median, so only that bin's
    distinct values are sorted. ``rows`` is scanned twice.
    """
    signed_log = log1p(F.abs(col(value_col).cast("double"))) * signum(value_col)
    binned = rows.select(
        *keys, value_col, floor(signed_log * _BINS_PER_LOG_UNIT).alias("bin")
    )
    key_window = Window.partitionBy(*keys)
    median_rank = floor((F.sum("count").over(key_window) + 1) / 2)
    preceding_count = F.sum("count").over(key_window.orderBy("bin")) - col("count")
    median_bins = reliable_checkpoint(
        binned.groupBy(*keys, "bin")
        .count()
        .withColumn("rank", median_rank - preceding_count)
        .filter(col("rank").between(1, col("count")))
        .drop("count")
    )
    candidates = reliable_checkpoint(
        lookup_join(
            binned, median_bins, [*keys, "bin"], small=is_broadcastable(median_bins)
        )
        .groupBy(*keys, "rank", value_col)
        .count()
    )
    ordered = (
        Timeline(candidates, keys, [value_col])
        .look(lower=preceding_sum(col("count")))
        .rows
    )
    is_median = (col("rank") - col("lower")).between(1, col("count"))
    return ordered.filter(is_median).select(*keys, col(value_col).alias(output_col))
