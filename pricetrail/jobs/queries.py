"""Dry runs of the jobs: each reads a folder of landed tables and returns the job's output.

Output is written to scratch space, so the landed tables are never modified.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.jobs import car_table, loading, reloading, report, splice
from pricetrail.jobs.car_table import CarTable
from pricetrail.jobs.dry_run import create_temp_car_table, create_temp_warehouse
from pricetrail.jobs.snapshot_archive import SnapshotArchive
from pricetrail.plans.pricing import ExchangeRateLookup
from pricetrail.sources.bucket import Bucket
from pricetrail.sources.jdbc import Database
from pricetrail.sources.scratch import reliable_checkpoint, create_scratch_folder
from pricetrail.sources.store import VersionedStore
from pricetrail.sources.tables import read_table, read_tables, table_path
from pricetrail.sources.warehouse import Warehouse, with_mark_and_model

EXPORT_TIME = datetime(2024, 6, 10, 23, 0, 0, 123456)
PRICE_LIST_DATE = date(2024, 6, 1)


def snapshot_export(
    spark: SparkSession, folder: str, at: datetime = EXPORT_TIME
) -> DataFrame:
    """Export the cars as a CSV snapshot and read it back."""
    bucket = Bucket(spark, create_scratch_folder(spark, "snapshots"))
    loading.export_snapshot(spark, table_path(folder, "cars"), bucket.root.uri, at)
    rows = bucket.read(bucket.files(), once=True)
    return rows.withColumnRenamed("source_filename", "snapshot_name")


def nightly_export_load_report(
    spark: SparkSession, folder: str, at: datetime = EXPORT_TIME
) -> DataFrame:
    """Run the nightly pipeline end to end and return the monthly report."""
    report_path = create_scratch_folder(spark, "report")
    loading.run_night(
        spark,
        source=table_path(folder, "cars"),
        snapshots=create_scratch_folder(spark, "snapshots"),
        rates=table_path(folder, "rate_documents"),
        warehouse=create_temp_warehouse(spark, folder),
        report=report_path,
        at=at,
    )
    return (
        VersionedStore(spark, report_path)
        .read(report.REPORT_TABLE)
        .drop("refresh_kind")
    )


def full_refresh_load(
    spark: SparkSession, folder: str, run_date: date = PRICE_LIST_DATE
) -> DataFrame:
    """Convert the dollar price list at a single exchange rate and overwrite the target table."""
    target_path = create_scratch_folder(spark, "price-list")
    input_paths = table_path(folder, "price_list_lines"), table_path(
        folder, "rate_documents"
    )
    reloading.reload_price_list(spark, *input_paths, target_path, run_date)
    store = VersionedStore(spark, target_path)
    store.create(reloading.PRICES_TABLE, reloading.CONVERTED_LIST_SCHEMA)
    return store.read(reloading.PRICES_TABLE)


def cars_apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the pending changes to the operational table."""
    cars_path = create_temp_car_table(spark, folder)
    car_table.apply_changes(spark, table_path(folder, "car_changes"), cars_path)
    return CarTable(VersionedStore(spark, cars_path)).cars()


def table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the pending inserts to the operational table, ignoring all other changes."""
    table = CarTable(VersionedStore(spark, create_temp_car_table(spark, folder)))
    inserts = car_table.filter_valid_changes(
        read_table(spark, folder, "car_changes"), car_table.INSERT
    )
    table.insert(inserts.distinct())
    table.store.publish()
    return table.cars()


def snapshot_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all snapshot rows by date and return the archive's control totals."""
    archive = SnapshotArchive(spark, create_scratch_folder(spark, "snapshot-archive"))
    archive.add(read_table(spark, folder, "snapshot_rows"))
    return archive.control_totals()


def late_snapshot_splice(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill late-arriving snapshots into the history using archived exchange rates."""
    warehouse_path = create_temp_warehouse(spark, folder)
    warehouse = Warehouse(spark, warehouse_path)
    files, rows = read_tables(spark, folder, "snapshot_files", "snapshot_rows")
    rate_lookup = ExchangeRateLookup(read_table(spark, folder, "rate_archive"))
    splice.backfill_late_snapshots(
        warehouse,
        reliable_checkpoint(splice.find_late_files(files, warehouse)),
        rows,
        rate_lookup,
    )
    return Warehouse(spark, warehouse_path).named_history()


def price_dynamics_refresh(
    spark: SparkSession, folder: str, since: datetime = datetime(2024, 2, 15)
) -> DataFrame:
    """Build the report from versions loaded before ``since``, then refresh it incrementally."""
    warehouse_path = create_temp_warehouse(spark, folder)
    report_path = create_scratch_folder(spark, "report")
    report.build_report(spark, warehouse_path, report_path, loaded_before=since)
    report.refresh_report(spark, warehouse_path, report_path, since)
    return VersionedStore(spark, report_path).read(report.REPORT_TABLE)
