"""Many-to-one joins that stay parallel when join keys are skewed.

Adaptive execution splits a skewed join only if both sides come straight from a shuffle and nothing
downstream relies on their partitioning. :func:`lookup_join` has neither restriction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from pricetrail.operators.sizing import (
    broadcast_if_small,
    find_hot_keys,
    is_broadcastable,
)
from pricetrail.sources.scratch import reliable_checkpoint


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    small: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has one row per key; ``how`` is inner or a left join.

    Rows with a hot key are not shuffled: their few matching lookup rows are broadcast. Without hot
    keys this is a plain join. ``rows`` is sampled first, so it should be stored or pinned. Join
    keys must have the same types on both sides. Set ``small`` to broadcast all of ``lookup_df``.
    """
    keys = list(keys)
    if small:
        return rows.join(broadcast(lookup_df), keys, how)
    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        return rows.join(lookup_df, keys, how)
    hot_lookup_df = broadcast_if_small(
        reliable_checkpoint(lookup_df.filter(hot_keys.holds))
    )
    non_skewed = rows.filter(~hot_keys.holds).join(lookup_df, keys, how)
    return non_skewed.unionByName(
        rows.filter(hot_keys.holds).join(hot_lookup_df, keys, how)
    )


def auto_broadcast_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run :func:`lookup_join`, broadcasting the stored or pinned ``lookup_df`` if it fits."""
    return lookup_join(rows, lookup_df, keys, how, is_broadcastable(lookup_df))


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to rows with non-null keys, like a window for groups of any size."""
    rows = reliable_checkpoint(rows)
    return lookup_join(rows, rows.groupBy(*keys).agg(*aggregates), keys, "left")


def split_by_key_match(
    rows: DataFrame, keys_df: DataFrame, small: bool
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (unmatched, matched) against the distinct keys in ``keys_df``."""
    unmatched = lookup_join(rows, keys_df, keys_df.columns, "left_anti", small)
    matched = lookup_join(rows, keys_df, keys_df.columns, "left_semi", small)
    return unmatched.select(*rows.columns), matched.select(*rows.columns)
