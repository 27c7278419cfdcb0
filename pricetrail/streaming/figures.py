"""Streaming jobs that update reports incrementally.

Each job stores partial aggregates (counts, sums, minimums and maximums) that can be merged in any
order, so results do not depend on arrival order or batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from pricetrail.functions.dates import (
    EPOCH,
    timestamp_ntz_literal,
    month_label,
    week_start,
)
from pricetrail.functions.nulls import all_not_null
from pricetrail.operators.aggregates import first_per_key
from pricetrail.plans import dynamics
from pricetrail.sources.cars import partition_for_id
from pricetrail.sources.scratch import reliable_checkpoint
from pricetrail.sources.store import VersionedStore, collect_partition_names
from pricetrail.sources.tables import open_table, stream_table
from pricetrail.streaming.sink import start_idempotent_sink

WEEKLY_TOTALS = "weekly_model_totals"
MONTHLY_TOTALS = "monthly_car_totals"
ASKING_PRICES = "asking_prices"
PRICE_ALERTS = "price_alerts"

_WEEK_KEYS = ("week_start", "mark", "model", "currency")
_MONTH_KEYS = (*dynamics.CAR_MONTH_KEYS, *dynamics.CAR_LABEL_COLUMNS)


def _upsert_totals(
    store: VersionedStore,
    table: str,
    totals: DataFrame,
    keys: Sequence[str],
    partition_by: Column,
) -> None:
    def merge_totals(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            existing.unionByName(updates)
            .groupBy(*keys)
            .agg(*dynamics.merge_price_aggregates())
        )

    store.merge(table, totals, partition_by, merge_totals)


def watch_weekly_stats(
    spark: SparkSession,
    rows: str,
    target: str,
    progress: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Maintain weekly offer counts and asking price statistics per model and currency."""

    def aggregate(offers: DataFrame) -> DataFrame:
        complete = offers.filter(
            all_not_null("collected_at", "mark", "model", "currency", "price")
        )
        weekly = complete.withColumn("week_start", week_start("collected_at"))
        return weekly.groupBy(*_WEEK_KEYS).agg(
            *dynamics.partial_price_aggregates("price")
        )

    def upsert_batch(batch: DataFrame) -> None:
        _upsert_totals(
            store, WEEKLY_TOTALS, aggregate(batch), _WEEK_KEYS, col("week_start")
        )

    store = VersionedStore(spark, target)
    stream = stream_table(spark, rows, "snapshot_rows", files_per_batch)
    store.create(WEEKLY_TOTALS, aggregate(stream).schema)
    return start_idempotent_sink(stream, store, upsert_batch, progress, every)


def read_weekly_stats(store: VersionedStore) -> DataFrame:
    """Read the statistics maintained by :func:`watch_weekly_stats`."""
    n_rows = col("n_prices").alias("n_rows")
    return store.read(WEEKLY_TOTALS).select(
        *_WEEK_KEYS, n_rows, *dynamics.price_stat_columns()
    )


def watch_monthly_report(
    spark: SparkSession,
    versions: str,
    dimension: str,
    target: str,
    progress: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Update the monthly price report as versions are appended to a history table."""

    def aggregate(history: DataFrame) -> DataFrame:
        cars = open_table(spark, dimension, "dim_cars")
        return dynamics.join_car_attributes(
            dynamics.aggregate_monthly_prices(history), cars, dynamics.CAR_LABEL_COLUMNS
        )

    def upsert_batch(batch: DataFrame) -> None:
        _upsert_totals(
            store, MONTHLY_TOTALS, aggregate(batch), _MONTH_KEYS, month_label("month")
        )

    store = VersionedStore(spark, target)
    stream = stream_table(spark, versions, "fact_cars", files_per_batch)
    store.create(MONTHLY_TOTALS, aggregate(stream).schema)
    return start_idempotent_sink(stream, store, upsert_batch, progress, every)


def read_monthly_report(store: VersionedStore) -> DataFrame:
    """Read the report maintained by :func:`watch_monthly_report`."""
    return store.read(MONTHLY_TOTALS).select(*dynamics.report_columns())


def watch_price_alerts(
    spark: SparkSession,
    rows: str,
    target: str,
    progress: str,
    share_of_peak: Decimal = Decimal("0.9"),
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Maintain ``price_alerts``: cars whose latest price is at most ``share_of_peak`` of the peak.

    Prices are comparable only within a currency, so the state is one row per car and currency.
    Each batch recomputes only its own cars and rewrites only the id partitions that contain them.
    """

    def to_state_rows(offers: DataFrame) -> DataFrame:
        valid = offers.filter(all_not_null("id", "currency", "collected_at")).filter(
            col("price") > 0
        )
        peak = col("price").alias("peak_price")
        return valid.select("id", "currency", "price", peak, "collected_at")

    def update_alerts(batch: DataFrame) -> None:
        offers = reliable_checkpoint(_aggregate_by_currency(to_state_rows(batch)))
        partitions = collect_partition_names(offers, partition_for_id())
        car_ids = offers.select("id")
        existing = store.read(ASKING_PRICES, partitions).join(
            car_ids, "id", "left_semi"
        )
        prices = reliable_checkpoint(
            _aggregate_by_currency(existing.unionByName(offers))
        )
        is_price_drop = col("price") <= col("peak_price") * share_of_peak
        updates = {
            ASKING_PRICES: prices,
            PRICE_ALERTS: _latest_per_car(prices).filter(is_price_drop),
        }
        for table, df in updates.items():
            unchanged = store.read(table, partitions).join(car_ids, "id", "left_anti")
            store.clear(table, partitions)
            store.append(
                table,
                unchanged.union(df.select(*unchanged.columns)),
                partition_for_id(),
            )

    store = VersionedStore(spark, target)
    stream = stream_table(spark, rows, "snapshot_rows", files_per_batch)
    store.create(ASKING_PRICES, to_state_rows(stream).schema)
    store.create(PRICE_ALERTS, to_state_rows(stream).schema)
    return start_idempotent_sink(stream, store, update_alerts, progress, every)


def _aggregate_by_currency(prices: DataFrame) -> DataFrame:
    """Return the peak and latest price per car and currency, breaking time ties by lowest price."""
    distinct_prices = prices.groupBy("id", "currency", "price").agg(
        F.max("peak_price").alias("peak_price"),
        F.max("collected_at").alias("collected_at"),
    )
    return distinct_prices.groupBy("id", "currency").agg(
        max_by("price", struct("collected_at", -col("price"))).alias("price"),
        F.max("peak_price").alias("peak_price"),
        F.max("collected_at").alias("collected_at"),
    )


def _latest_per_car(prices: DataFrame) -> DataFrame:
    """Return the latest row per car, breaking ties by price and then currency, both ascending."""
    with_age = prices.withColumn(
        "age", timestamp_ntz_literal(EPOCH) - col("collected_at")
    )
    return first_per_key(
        with_age, ["id"], ["age", "price", "currency"], ["peak_price", "collected_at"]
    )
