"""Backfill late-arriving snapshots into the SCD2 history.

A late snapshot is valid from its collection time until the next newer snapshot takes effect. Its
rows replace the stored history for that period; prices outside the period are unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from pricetrail.functions.dates import coalesce_open_end, timestamp_ntz_literal
from pricetrail.jobs.merging import (
    PRICE_SCD2,
    to_dimension_rows,
    rename_to_warehouse_columns,
)
from pricetrail.jobs.outcome import JobResult
from pricetrail.jobs.rate_archive import open_rate_book
from pricetrail.operators.aggregates import first_per_key
from pricetrail.operators.joins import lookup_join
from pricetrail.operators.keys import with_new_keys
from pricetrail.operators.scd2 import close_versions, is_empty_interval, open_versions
from pricetrail.operators.sizing import fits_broadcast
from pricetrail.operators.timeline import Timeline, preceding_sum, lag_struct
from pricetrail.plans.pricing import ExchangeRateLookup
from pricetrail.plans.snapshots import is_stale, profile_files
from pricetrail.schemas import CAR_ATTRIBUTES, HISTORY, INT, TEXT, TIMESTAMP, columns
from pricetrail.sources.bucket import Bucket
from pricetrail.sources.literal import literal_array, literal_dataframe
from pricetrail.sources.scratch import reliable_checkpoint
from pricetrail.sources.warehouse import Warehouse

_PERIOD_SCHEMA = columns(period_no=INT, file_name=TEXT, start=TIMESTAMP, end=TIMESTAMP)


class _Period(NamedTuple):
    """A time interval starting at the load of ``file_name``. A bound of None is open-ended."""

    period_no: int
    file_name: str | None
    start: datetime | None
    end: datetime | None


def splice_late_snapshots(
    spark: SparkSession, snapshots: str, rates: str, warehouse: str
) -> JobResult:
    """Backfill every valid snapshot that was never loaded and predates the latest loaded one."""
    bucket = Bucket(spark, snapshots)
    target = Warehouse.existing(spark, warehouse)
    late_files_df = reliable_checkpoint(find_late_files(bucket.files(), target))
    return backfill_late_snapshots(
        target, late_files_df, bucket.read(late_files_df), open_rate_book(spark, rates)
    )


def find_late_files(files_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return files that were never loaded and that a regular load would reject as stale."""
    loaded_names = [(name,) for name in warehouse.loads]
    loaded_df = literal_dataframe(
        warehouse.spark, columns(file_name=TEXT), loaded_names
    )
    stale_df = files_df.filter(is_stale(col("file_name"), lit(warehouse.last_file)))
    return stale_df.join(loaded_df, "file_name", "left_anti")


def backfill_late_snapshots(
    warehouse: Warehouse,
    files_df: DataFrame,
    snapshot_df: DataFrame,
    rate_lookup: ExchangeRateLookup,
) -> JobResult:
    """Validate the late files, backfill their rows from ``snapshot_df`` and publish the result.

    ``files_df`` must already be checkpointed. When a stored version is split, its first remaining
    segment keeps the surrogate key.
    """
    file_names = [file.file_name for file in files_df.collect()]
    priced_df = reliable_checkpoint(
        rate_lookup.price(snapshot_df.filter(col("source_filename").isin(file_names)))
    )
    profiles = profile_files(files_df, priced_df).collect()
    valid_file_times = {
        file.file_name: file.collected_at for file in profiles if not file.fault
    }
    late_periods, stored_periods = _build_periods(valid_file_times, warehouse.loads)
    accepted_files = [period.file_name for period in late_periods]
    if late_periods:
        accepted_df = priced_df.filter(col("source_filename").isin(accepted_files))
        since = late_periods[0].start
        history_df = _backfill_history(
            warehouse,
            warehouse.history(since),
            accepted_df,
            late_periods,
            stored_periods,
        )
        warehouse.replace_dimension(
            _backdate_dimension(warehouse, accepted_df, late_periods)
        )
        warehouse.replace_history(history_df, since)
        warehouse.loads |= {name: valid_file_times[name] for name in accepted_files}
        warehouse.publish()
    rejected_files = {
        f.file_name: f.fault or "out_of_order"
        for f in profiles
        if f.file_name not in accepted_files
    }
    return JobResult(accepted_files, rejected_files).reported("splice")


def _backdate_dimension(
    warehouse: Warehouse, snapshot_df: DataFrame, late_periods: Sequence[_Period]
) -> DataFrame:
    """Rebuild the dimension from the earliest record of each car, including the late files.

    A car inserted by an older file keeps its attributes. If that file was loaded after the late
    one was collected, the car is still backdated so a rollback cannot orphan backfilled versions.
    """
    load_times = warehouse.loads
    periods_until_newer_load = [
        period._replace(end=_first_newer_load_time(period.file_name, load_times))
        for period in late_periods
    ]
    late_df = _with_period(snapshot_df, periods_until_newer_load)
    first_seen_df = first_per_key(
        late_df, [PRICE_SCD2.key], ["period_no"], ["start", "end", *CAR_ATTRIBUTES]
    )
    existing_df = warehouse.dimension().select(
        PRICE_SCD2.key, struct("*").alias("known")
    )
    keep_existing = (col("known.last_modified") < coalesce_open_end("end")).eqNullSafe(
        True
    )
    cars_df = first_seen_df.withColumn("engine_volume", col("engine_volume").cast(TEXT))
    cars_df = cars_df.join(existing_df, PRICE_SCD2.key, "full")
    for name in CAR_ATTRIBUTES:
        cars_df = cars_df.withColumn(
            name, when(keep_existing, col("known")[name]).otherwise(col(name))
        )
    return to_dimension_rows(cars_df, least("known.last_modified", "start"))


def _first_newer_load_time(
    file_name: str, load_times: Mapping[str, datetime]
) -> datetime:
    return min(
        (ts for name, ts in load_times.items() if name > file_name),
        default=datetime.min,
    )


def _with_period(snapshot_df: DataFrame, periods: Sequence[_Period]) -> DataFrame:
    """Rename snapshot columns to the warehouse schema and join each row to its file's period."""
    spark = snapshot_df.sparkSession
    periods_df = literal_dataframe(spark, _PERIOD_SCHEMA, periods).withColumnRenamed(
        "file_name", "source_filename"
    )
    can_broadcast = fits_broadcast(spark, len(periods) * len(_PERIOD_SCHEMA))
    return lookup_join(
        rename_to_warehouse_columns(snapshot_df),
        periods_df,
        ["source_filename"],
        small=can_broadcast,
    )


def _build_periods(
    late_file_times: Mapping[str, datetime], load_times: Mapping[str, datetime]
) -> tuple[list[_Period], list[_Period]]:
    """Split the timeline into periods covered by late files and periods that stay as stored.

    A late file is valid until a file whose name sorts after it takes effect, regardless of when
    older files were loaded. A late file collected at or after that point gets no period.
    """
    eligible_file_times = {
        name: ts
        for name, ts in late_file_times.items()
        if ts < _first_newer_load_time(name, load_times)
    }
    periods = [_Period(0, None, None, None)]
    for ts, name in sorted(
        (ts, name) for name, ts in {**eligible_file_times, **load_times}.items()
    ):
        active_file = periods[-1].file_name
        if (
            name > active_file
            if active_file in late_file_times
            else name in late_file_times
        ):
            periods[-1] = periods[-1]._replace(end=ts)
            periods.append(_Period(len(periods), name, ts, None))
    non_empty_periods = [
        period
        for period in periods
        if period.start is None or period.start != period.end
    ]
    return (
        [period for period in non_empty_periods if period.file_name in late_file_times],
        [
            period
            for period in non_empty_periods
            if period.file_name not in late_file_times
        ],
    )


def _backfill_history(
    warehouse: Warehouse,
    history_df: DataFrame,
    priced_df: DataFrame,
    late_periods: Sequence[_Period],
    stored_periods: Sequence[_Period],
) -> DataFrame:
    start = col("effective_from")
    end = coalesce_open_end("effective_to")
    intersects_late_period = exists(
        literal_array(_PERIOD_SCHEMA, late_periods),
        lambda p: (start <= p.end) & (end >= p.start),
    )
    # A cheap range check lets most versions skip the scan over the periods.
    is_in_range = (start <= timestamp_ntz_literal(late_periods[-1].end)) & (
        end >= timestamp_ntz_literal(late_periods[0].start)
    )
    is_affected = is_in_range & intersects_late_period & ~is_empty_interval()
    clipped_df = _clip_stored_versions(history_df.filter(is_affected), stored_periods)
    segments_df = reliable_checkpoint(
        clipped_df.unionByName(_build_late_versions(priced_df, late_periods))
    )

    order_cols = ["period_no", "origin"]
    keyed_df, warehouse.last_key = with_new_keys(
        _merge_adjacent_versions(segments_df), "sk", warehouse.last_key, order_cols
    )
    return history_df.filter(~is_affected).unionByName(keyed_df.select(*HISTORY.names))


def _clip_stored_versions(
    versions_df: DataFrame, periods: Sequence[_Period]
) -> DataFrame:
    """Clip versions to ``periods``, producing one segment per overlapping period.

    A segment whose start has moved is attributed to that period's load. ``period_no`` and
    ``origin`` form a unique key across both stored and late segments.
    """

    def clip_bounds(period: Column) -> tuple[Column, Column]:
        return greatest("effective_from", period.start), least(
            "effective_to", period.end
        )

    def overlaps(period: Column) -> Column:
        start, end = clip_bounds(period)
        return start < coalesce_open_end(end)

    overlapping_periods = F.filter(literal_array(_PERIOD_SCHEMA, periods), overlaps)
    period = col("period")
    start, end = clip_bounds(period)
    is_start_clipped = start > col("effective_from")
    return versions_df.select(
        "*", posexplode(overlapping_periods).alias("piece", "period")
    ).select(
        when(col("piece") == 0, col("sk")).alias("sk"),
        PRICE_SCD2.key,
        *PRICE_SCD2.tracked,
        start.alias("effective_from"),
        end.alias("effective_to"),
        (col("is_current") & end.eqNullSafe(col("effective_to"))).alias("is_current"),
        coalesce(when(is_start_clipped, period.file_name), "source_filename").alias(
            "source_filename"
        ),
        coalesce(when(is_start_clipped, start), "load_ts").alias("load_ts"),
        "period.period_no",
        col("sk").alias("origin"),
    )


def _build_late_versions(priced_df: DataFrame, periods: Sequence[_Period]) -> DataFrame:
    """Convert each late row to an SCD2 version that spans its file's period."""
    late_df = _with_period(priced_df, periods)
    versions_df = close_versions(open_versions(late_df, col("start")), col("end"))
    return versions_df.withColumn("sk", lit(None)).select(
        *HISTORY.names, "period_no", col(PRICE_SCD2.key).alias("origin")
    )


def _merge_adjacent_versions(segments_df: DataFrame) -> DataFrame:
    """Merge equal-valued segments that meet at a period boundary, matching a regular load."""
    tracked_values = struct(*PRICE_SCD2.tracked)
    previous = col("before")
    is_continuation = (
        (previous["values"] == tracked_values)
        & (previous.effective_to == col("effective_from"))
        & (previous.period_no != col("period_no"))
    )
    run_start_flag = when(is_continuation, 0).otherwise(1)
    timeline = (
        Timeline(segments_df, [PRICE_SCD2.key], ["effective_from", "origin"])
        .look(
            before=lag_struct(
                tracked_values.alias("values"), "effective_to", "period_no"
            )
        )
        .look(begun=preceding_sum(run_start_flag))
    )
    start_fields = struct(
        "effective_from", "source_filename", "load_ts", "period_no", "origin"
    )
    merged_df = timeline.aggregate(
        [(col("begun") + run_start_flag).alias("run"), *PRICE_SCD2.tracked],
        F.min("sk").alias("sk"),
        F.min(start_fields).alias("head"),
        max_by(struct("effective_to", "is_current"), "effective_from").alias("tail"),
    )
    return merged_df.select(
        "sk", PRICE_SCD2.key, *PRICE_SCD2.tracked, "head.*", "tail.*"
    )
