"""Dry runs of the streaming jobs: each processes a landed table and returns the job's output."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from pricetrail.jobs.car_table import CarTable
from pricetrail.jobs.dry_run import create_temp_car_table
from pricetrail.sources.scratch import create_scratch_folder
from pricetrail.sources.store import VersionedStore
from pricetrail.sources.tables import table_path
from pricetrail.streaming import feeds, figures


def _create_target_and_checkpoint_dirs(spark: SparkSession) -> tuple[str, str]:
    return create_scratch_folder(spark, "target"), create_scratch_folder(
        spark, "progress"
    )


def stream_last_good_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fallback rates after processing all rate documents."""
    target, checkpoint = _create_target_and_checkpoint_dirs(spark)
    documents_path = table_path(folder, "rate_documents")
    feeds.watch_rate_documents(
        spark, documents_path, target, checkpoint
    ).awaitTermination()
    return VersionedStore(spark, target).read(feeds.FALLBACK_RATES).drop("fetched_at")


def stream_price_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct snapshot row with its rouble price and output route."""
    target, checkpoint = _create_target_and_checkpoint_dirs(spark)
    rows_path = table_path(folder, "snapshot_rows")
    rates_path = table_path(folder, "rate_documents")
    feeds.convert_arriving_rows(
        spark, rows_path, rates_path, target, checkpoint
    ).awaitTermination()
    store = VersionedStore(spark, target)
    return store.read(feeds.PRICED_ROWS).unionByName(store.read(feeds.DIVERTED_ROWS))


def stream_car_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the operational table after applying the change feed."""
    target = create_temp_car_table(spark, folder)
    checkpoint = create_scratch_folder(spark, "progress")
    changes_path = table_path(folder, "car_changes")
    feeds.watch_car_changes(spark, changes_path, target, checkpoint).awaitTermination()
    return CarTable(VersionedStore(spark, target)).cars()


def stream_weekly_model_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly offer counts and asking price statistics per model and currency."""
    target, checkpoint = _create_target_and_checkpoint_dirs(spark)
    rows_path = table_path(folder, "snapshot_rows")
    figures.watch_weekly_stats(spark, rows_path, target, checkpoint).awaitTermination()
    return figures.read_weekly_stats(VersionedStore(spark, target))


def stream_price_alerts(
    spark: SparkSession, folder: str, share_of_peak: Decimal = Decimal("0.9")
) -> DataFrame:
    """Return the cars whose latest price is at most ``share_of_peak`` of their peak price."""
    target, checkpoint = _create_target_and_checkpoint_dirs(spark)
    rows_path = table_path(folder, "snapshot_rows")
    figures.watch_price_alerts(
        spark, rows_path, target, checkpoint, share_of_peak
    ).awaitTermination()
    return VersionedStore(spark, target).read(figures.PRICE_ALERTS)


def stream_price_dynamics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly report after processing all versions."""
    target, checkpoint = _create_target_and_checkpoint_dirs(spark)
    fact_path = table_path(folder, "fact_cars")
    dim_path = table_path(folder, "dim_cars")
    figures.watch_monthly_report(
        spark, fact_path, dim_path, target, checkpoint
    ).awaitTermination()
    return figures.read_monthly_report(VersionedStore(spark, target))
