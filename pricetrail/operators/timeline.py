"""Ordered window functions that stay parallel when partition keys are skewed.

A plain window sends all rows of a key to one task. :class:`Timeline` does that for non-skewed keys,
so without hot keys it is exactly a plain window. Rows with hot keys are instead range-partitioned
into consecutive slices. Each slice is windowed independently and reduced to one summary row; a
window over those summaries then gives each slice the result for the slices before or after it.

    timeline = Timeline(history, ["car_sk"], ["effective_from", "sk"])
    timeline.look(before=lag_struct("price_rub"), peak=preceding_max(F.col("price_rub"))).rows
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    first,
    flatten,
    greatest,
    lag,
    lead,
    least,
    lit,
    reverse,
    spark_partition_id,
    struct,
    when,
)

from pricetrail.operators.sizing import (
    broadcast_if,
    find_hot_keys,
    fits_broadcast,
    get_shuffle_partitions,
)
from pricetrail.sources.scratch import reliable_checkpoint

_SLICE = "_slice"
_IS_FIRST = "_is_first"
_IS_LAST = "_is_last"
_BEYOND = "_beyond"

# Slices are hash-partitioned across tasks; several per task reduce skew from collisions.
_SLICES_PER_TASK = 4


class _Windows(NamedTuple):
    ascending: WindowSpec
    earlier: WindowSpec
    later: WindowSpec

    @classmethod
    def over(cls, keys: Sequence[str], order: Sequence[str]) -> _Windows:
        ascending = Window.partitionBy(*keys).orderBy(*order)
        descending = Window.partitionBy(*keys).orderBy(*map(desc, order))
        # Unbounded following frames are quadratic in Spark, so reverse the sort order instead.
        preceding = (Window.unboundedPreceding, -1)
        return cls(
            ascending,
            ascending.rowsBetween(*preceding),
            descending.rowsBetween(*preceding),
        )


@dataclass(frozen=True)
class WindowFeature:
    """A window calculation over preceding rows, or following rows if ``ahead``.

    The current row is always excluded. ``gather`` aggregates ``value`` over the frame. ``merge``
    combines two partial results, taking the one nearer the current row first.
    """

    value: Column
    gather: Callable[[Column, _Windows], Column]
    merge: Callable[[Column, Column], Column]
    ahead: bool = False


def lag_struct(*columns: Column | str) -> WindowFeature:
    """Return a struct of ``columns`` from the previous row; null on the first row."""
    return WindowFeature(
        struct(*columns), lambda v, w: lag(v).over(w.ascending), coalesce
    )


def lead_struct(*columns: Column | str) -> WindowFeature:
    """Return a struct of ``columns`` from the next row; null on the last row."""
    return WindowFeature(
        struct(*columns), lambda v, w: lead(v).over(w.ascending), coalesce, True
    )


def preceding_max(value: Column) -> WindowFeature:
    """Return the maximum non-null ``value`` over all preceding rows."""
    return WindowFeature(value, lambda v, w: F.max(v).over(w.earlier), greatest)


def following_min(value: Column) -> WindowFeature:
    """Return the minimum non-null ``value`` over all following rows."""
    return WindowFeature(value, lambda v, w: F.min(v).over(w.later), least, True)


def preceding_sum(value: Column) -> WindowFeature:
    """Sum a non-null integer ``value`` over all preceding rows; 0 on the first row."""
    return WindowFeature(
        value.cast("bigint"),
        lambda v, w: coalesce(F.sum(v).over(w.earlier), lit(0)),
        lambda near, far: near + far,
    )


def adjacent_values(value: Column, count: int, ahead: bool = False) -> WindowFeature:
    """Collect up to ``count`` preceding values (following if ``ahead``), nearest first."""

    def collect_values(arrays: Column, windows: _Windows) -> Column:
        frame = (1, count) if ahead else (-count, -1)
        collected = collect_list(arrays).over(windows.ascending.rowsBetween(*frame))
        return F.slice(flatten(collected if ahead else reverse(collected)), 1, count)

    def merge(near: Column, far: Column) -> Column:
        return F.slice(concat(near, far), 1, count)

    return WindowFeature(array(value), collect_values, merge, ahead)


class Timeline:
    """A skew-aware window over each key's rows in ascending ``order``, which must have no ties.

    With no keys the whole table is one sequence, sliced once it is too large for one task.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self._keys, self._order = list(keys), list(order)
        self._whole = rows
        self._sliced: DataFrame | None = None
        self._most_summaries = 0
        if hot_keys := find_hot_keys(rows, keys):
            num_tasks = min(hot_keys.tasks, get_shuffle_partitions(rows.sparkSession))
            num_slices = math.ceil(_SLICES_PER_TASK * num_tasks)
            self._most_summaries = num_slices + hot_keys.number
            self._whole = rows.filter(~hot_keys.holds)
            # Range bounds are sampled, so checkpoint to keep them stable for downstream stages.
            self._sliced = reliable_checkpoint(
                rows.filter(hot_keys.holds)
                .repartitionByRange(num_slices, *keys, *order)
                .withColumn(_SLICE, struct(spark_partition_id().alias(_SLICE), *keys))
            )

    @property
    def rows(self) -> DataFrame:
        """All rows, with the columns added so far."""
        if self._sliced is None:
            return self._whole
        return self._whole.unionByName(self._sliced.drop(_SLICE))

    def aggregate(
        self, group_cols: Sequence[Column | str], *aggregates: Column
    ) -> DataFrame:
        """Aggregate by the keys and ``group_cols``. Non-skewed keys need no additional shuffle."""
        dfs = [df for df in (self._whole, self._sliced) if df is not None]
        aggregated = (
            df.groupBy(*self._keys, *group_cols).agg(*aggregates) for df in dfs
        )
        return reduce(DataFrame.union, aggregated)

    def look(self, **features: WindowFeature) -> Timeline:
        """Add one column per window feature. Later calls may reference the added columns."""
        result = copy.copy(self)
        result._whole = _with_window_features(
            self._whole, features, _Windows.over(self._keys, self._order)
        )
        if self._sliced is not None:
            result._sliced = self._look_across_slices(features)
        return result

    def _look_across_slices(self, features: dict[str, WindowFeature]) -> DataFrame:
        slice_windows = _Windows.over([_SLICE], self._order)
        boundary_flags = {
            _IS_FIRST: lag(lit(1)).over(slice_windows.ascending).isNull(),
            _IS_LAST: lead(lit(1)).over(slice_windows.ascending).isNull(),
        }
        partial_df = reliable_checkpoint(
            _with_window_features(self._sliced, features, slice_windows).withColumns(
                boundary_flags
            )
        )

        def summarise_slice(name: str, feature: WindowFeature) -> Column:
            covers_slice = col(_IS_FIRST if feature.ahead else _IS_LAST)
            total = when(covers_slice, feature.merge(feature.value, col(name)))
            return first(total, ignorenulls=True).alias(name)

        summaries = (
            partial_df.filter(col(_IS_FIRST) | col(_IS_LAST))
            .groupBy(*self._keys, _SLICE)
            .agg(
                *(summarise_slice(name, feature) for name, feature in features.items())
            )
        )
        summary_windows = _Windows.over(self._keys, [_SLICE])
        cross_slice_df = summaries.withColumns(
            {
                name: feature.gather(col(name), summary_windows)
                for name, feature in features.items()
            }
        ).select(_SLICE, struct(*features).alias(_BEYOND))
        can_broadcast = fits_broadcast(
            partial_df.sparkSession, self._most_summaries * len(partial_df.columns)
        )
        cross_slice_values = col(_BEYOND)
        merged = {
            name: feature.merge(col(name), cross_slice_values[name])
            for name, feature in features.items()
        }
        return (
            partial_df.join(broadcast_if(can_broadcast, cross_slice_df), _SLICE)
            .withColumns(merged)
            .drop(_IS_FIRST, _IS_LAST, _BEYOND)
        )


def _with_window_features(
    rows: DataFrame, features: dict[str, WindowFeature], windows: _Windows
) -> DataFrame:
    feature_cols = {
        name: feature.gather(feature.value, windows)
        for name, feature in features.items()
    }
    return rows.withColumns(feature_cols)


def calendar_window(*order: Column | str) -> WindowSpec:
    """Return an unpartitioned window for one row per date or daily file, which fits in one task."""
    return Window.orderBy(*order)
