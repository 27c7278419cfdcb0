"""SCD Type 2 history from full snapshots, where a missing key is treated as a delete.

Only current versions take part in a merge, so its cost does not grow with the closed history.
A key may have several current versions; each is evaluated independently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from pricetrail.operators.joins import lookup_join
from pricetrail.operators.sizing import find_hot_keys


def current_versions(history: DataFrame) -> DataFrame:
    """Return the versions flagged as current, regardless of ``effective_to``."""
    return history.filter(col("is_current"))


def in_force(at: Column) -> Column:
    """Check whether a version's effective interval contains ``at``, ignoring ``is_current``."""
    return (col("effective_from") <= at) & (
        col("effective_to").isNull() | (col("effective_to") > at)
    )


def is_empty_interval() -> Column:
    """Check whether a version ends at or before its start."""
    return col("effective_to").isNotNull() & (
        col("effective_to") <= col("effective_from")
    )


def close_versions(versions: DataFrame, at: Column) -> DataFrame:
    """Close each version at ``at``, leaving it unchanged where ``at`` is null."""
    return versions.withColumns(
        {
            "effective_to": coalesce(at, "effective_to"),
            "is_current": col("is_current") & at.isNull(),
        }
    )


def open_versions(df: DataFrame, at: Column) -> DataFrame:
    """Convert rows to current, open-ended versions with ``at`` as their start and load time."""
    return df.withColumns(
        {
            "effective_from": at,
            "effective_to": lit(None).cast("timestamp_ntz"),
            "is_current": lit(True),
            "load_ts": at,
        }
    )


@dataclass(frozen=True)
class Scd2Table:
    """An SCD2 table in which ``key`` gets a new version whenever a ``tracked`` column changes."""

    key: str
    tracked: tuple[str, ...]

    def _values(self) -> Column:
        """Return the tracked columns as a struct, which makes comparing them null-safe."""
        return struct(*self.tracked)

    def compare(self, current: DataFrame, snapshot: DataFrame) -> DataFrame:
        """Add a ``differs`` flag to each current version; null if the snapshot lacks its key."""
        snapshot_values = snapshot.select(self.key, self._values().alias("_seen"))
        joined = lookup_join(current, snapshot_values, [self.key], "left")
        differs = self._values() != col("_seen")
        return joined.select(*current.columns, differs.alias("differs"))

    def changed(self, current: DataFrame, snapshot: DataFrame) -> DataFrame:
        """Return the current versions whose tracked values differ in the snapshot."""
        return self.compare(current, snapshot).filter(col("differs")).drop("differs")

    def missing(self, current: DataFrame, snapshot: DataFrame) -> DataFrame:
        """Return the current versions whose key is missing from the snapshot."""
        return lookup_join(current, snapshot, [self.key], "left_anti").select(
            *current.columns
        )

    def new_or_changed(self, snapshot: DataFrame, current: DataFrame) -> DataFrame:
        """Return the snapshot rows that match no current version on key and tracked values."""
        current_values = current.select(
            self.key, self._values().alias("_values")
        ).distinct()
        return (
            snapshot.withColumn("_values", self._values())
            .join(current_values, [self.key, "_values"], "left_anti")
            .select(*snapshot.columns)
        )

    def merge(self, current: DataFrame, snapshot: DataFrame, at: Column) -> DataFrame:
        """Merge a snapshot with one row per key. Old versions end where new ones start.

        Returns the previously current versions, closed or not, and the new versions. Columns
        missing from the snapshot, such as a surrogate key, are null in the new versions.
        """
        incoming = _align_to_schema(current, open_versions(snapshot, at))
        if find_hot_keys(current, [self.key]):
            # A skewed full outer join cannot be split, but a left join and an anti join can.
            should_close = coalesce("differs", lit(True))
            existing = close_versions(
                self.compare(current, snapshot), when(should_close, at)
            )
            return existing.drop("differs").union(
                self.new_or_changed(incoming, current)
            )

        def pack_columns(versions: DataFrame, struct_col: str) -> DataFrame:
            untracked = struct(*current.drop(self.key, *self.tracked).columns)
            return versions.select(
                self.key, self._values().alias("_values"), untracked.alias(struct_col)
            )

        joined = (
            pack_columns(current, "_stored")
            .join(pack_columns(incoming, "_offered"), [self.key, "_values"], "full")
            .withColumn("_rest", coalesce("_stored", "_offered"))
            .select(self.key, "_values.*", "_rest.*", "_offered")
        )
        ends_at = when(col("_offered").isNull(), at)
        return close_versions(joined, ends_at).select(*current.columns)

    def runs(self, snapshots: DataFrame, is_presence_only: Column) -> DataFrame:
        """Collapse multiple snapshots into runs of unchanged values, with one shuffle and one sort.

        ``snapshots`` has at most one row per key and ``load_no``, the 1-based snapshot number,
        so no key has more rows than there are snapshots. A row where ``is_presence_only`` is
        true confirms that its key still exists, but its values are ignored.

        Each run is represented by its first row, with ``from_load`` and an exclusive ``to_load``.
        ``is_debut`` marks each key's first run. ``meets_stored`` marks the row to compare with
        previously stored versions; if that row represents a delete, its ``is_run`` is false.
        """
        load_no = col("load_no")
        key_window = Window.partitionBy(self.key).orderBy(load_no)

        # The missed-load count increases after a gap, so a key that reappears starts a new run.
        with_gaps = snapshots.withColumns(
            {
                "_loads_missed": load_no - row_number().over(key_window),
                "_leaves": ~lead(load_no).over(key_window).eqNullSafe(load_no + 1),
            }
        )
        state = when(~is_presence_only, struct("_loads_missed", *self.tracked))
        preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
        change_points = (
            with_gaps.withColumn(
                "_prior", last(state, ignorenulls=True).over(preceding_window)
            )
            .withColumn("is_run", ~is_presence_only & ~state.eqNullSafe(col("_prior")))
            .filter(col("is_run") | col("_leaves"))
            .withColumn(
                "from_load", when(col("is_run"), load_no).otherwise(load_no + 1)
            )
        )
        next_change_load = lead("from_load").over(key_window)
        is_first_change = row_number().over(key_window) == 1
        return change_points.select(
            *snapshots.drop("load_no").columns,
            "is_run",
            "from_load",
            when(col("_leaves"), load_no + 1)
            .otherwise(next_change_load)
            .alias("to_load"),
            (col("is_run") & col("_prior").isNull()).alias("is_debut"),
            (is_first_change & (col("_loads_missed") == 0)).alias("meets_stored"),
        ).filter(col("is_run") | col("meets_stored"))

    def new_runs(self, current: DataFrame, runs: DataFrame) -> DataFrame:
        """Return the pinned :meth:`runs` that open a version rather than continue a current one."""
        boundary_runs = runs.filter(col("meets_stored") & col("is_run"))
        return self.new_or_changed(boundary_runs, current).unionByName(
            runs.filter(~col("meets_stored"))
        )

    def merge_runs(
        self,
        current: DataFrame,
        runs: DataFrame,
        loads: DataFrame,
        new_runs: DataFrame | None = None,
    ) -> DataFrame:
        """Merge pinned :meth:`runs`; equivalent to calling :meth:`merge` once per snapshot.

        ``loads`` maps each ``load_no`` to its ``loaded_at`` time. New versions keep ``from_load``.
        To give them more columns, such as a surrogate key, pass :meth:`new_runs` with those added.
        """

        def with_load_time(df: DataFrame, load_col: str, time_col: str) -> DataFrame:
            load_times = loads.select(
                col("load_no").alias(load_col), col("loaded_at").alias(time_col)
            )
            return df.join(load_times, load_col, "left")

        boundary_runs = runs.filter(col("meets_stored"))
        boundary_values = boundary_runs.select(
            self.key,
            when(col("is_run"), self._values()).alias("_seen"),
            "from_load",
            "to_load",
        )
        closing_load = when(self._values() == col("_seen"), col("to_load")).otherwise(
            coalesce("from_load", lit(1))
        )
        existing = lookup_join(current, boundary_values, [self.key], "left").select(
            *current.columns,
            lit(None).cast("int").alias("from_load"),
            closing_load.alias("to_load"),
        )

        if new_runs is None:
            new_runs = self.new_runs(current, runs)
        new_versions = open_versions(
            with_load_time(new_runs, "from_load", "_start"), col("_start")
        )
        versions = with_load_time(
            existing.union(_align_to_schema(existing, new_versions)), "to_load", "_end"
        )
        return close_versions(versions, col("_end")).select(
            *current.columns, "from_load"
        )


def _align_to_schema(reference_df: DataFrame, df: DataFrame) -> DataFrame:
    """Project ``df`` to the columns of ``reference_df``, filling missing columns with nulls."""
    return (
        reference_df.limit(0)
        .unionByName(df, allowMissingColumns=True)
        .select(*reference_df.columns)
    )
