"""Export, nightly load and backfill jobs that move operational data into the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from pricetrail.functions.dates import business_date, timestamp_ntz_literal
from pricetrail.functions.names import snapshot_name
from pricetrail.jobs.maintenance import create_warehouse
from pricetrail.jobs.merging import SnapshotLoad, merge_snapshots
from pricetrail.jobs.outcome import JobResult
from pricetrail.jobs.rate_archive import (
    archive_documents,
    archive_rates,
    open_rate_book,
)
from pricetrail.jobs.report import refresh_report
from pricetrail.operators.sizing import hint_hash_join
from pricetrail.plans.history import high_water_mark
from pricetrail.plans.snapshots import ACCEPTED, admit_files, profile_files
from pricetrail.schemas import DATE, KEY, columns
from pricetrail.sources.bucket import Bucket, get_latest_file
from pricetrail.sources.rate_documents import read_fetches
from pricetrail.sources.scratch import reliable_checkpoint
from pricetrail.sources.tables import open_table
from pricetrail.sources.warehouse import CURRENT, Warehouse

UNPRICED = "unpriced_currencies"
RATE_DATES = "rate_dates"

_log = logging.getLogger("pricetrail")


def with_collected_at(cars: DataFrame, at: datetime) -> DataFrame:
    """Add the snapshot timestamp ``at`` as the ``collected_at`` column."""
    return cars.withColumn("collected_at", timestamp_ntz_literal(at))


def export_snapshot(
    spark: SparkSession, source: str, snapshots: str, at: datetime
) -> JobResult:
    """Export the full car table as a CSV snapshot with timestamp ``at``."""
    name = snapshot_name(at)
    Bucket(spark, snapshots).put(
        name, with_collected_at(open_table(spark, source, "cars"), at)
    )
    return JobResult([name]).reported("export")


def load_snapshot(
    spark: SparkSession,
    snapshots: str,
    rates: str,
    warehouse: str,
    name: str | None = None,
    rate_date: date | None = None,
) -> JobResult:
    """Convert the named or last-arrived snapshot to roubles and merge it into the warehouse.

    An empty, stale or invalid file is rejected without being merged, and there is no fallback to
    an older file. Rows use the rates for their collection date unless ``rate_date`` overrides it.
    All currencies without a rate are listed in the warehouse's ``unpriced_currencies`` table.
    """
    bucket = Bucket(spark, snapshots)
    files = bucket.files()
    selected_file = reliable_checkpoint(
        get_latest_file(files)
        if name is None
        else files.filter(col("file_name") == name)
    )
    if selected_file.isEmpty():
        return JobResult(refused={name or snapshots: "no_snapshot"}).reported("load")
    priced_rows = open_rate_book(spark, rates).price(
        bucket.read(selected_file), rate_date
    )
    target = Warehouse(spark, warehouse)
    result = _load_snapshot_file(target, selected_file, priced_rows)
    target.publish()
    return result.reported("load")


def load_with_fallback(
    spark: SparkSession, snapshots: str, documents: str, archive: str, warehouse: str
) -> JobResult:
    """Archive the bank's rates for the latest snapshot's date, then load it using archived rates.

    Without a valid response, fall back to the latest archived rates regardless of age. Valid rates
    are archived even if the snapshot is rejected. The warehouse's ``rate_dates`` table records the
    rate date used for each version this job opens. The job is safe to rerun after a failure.
    """
    bucket = Bucket(spark, snapshots)
    target = Warehouse(spark, warehouse)
    latest_file = reliable_checkpoint(get_latest_file(bucket.files()))
    if latest_file.isEmpty():
        return JobResult(refused={snapshots: "no_snapshot"}).reported("load")
    rows = bucket.read(latest_file)
    (requested_date,) = rows.agg(business_date(F.max("collected_at"))).first()
    responses = read_fetches(spark, documents).filter(
        col("requested_date") == lit(requested_date)
    )
    metrics = archive_documents(responses, archive)

    rate_lookup = open_rate_book(spark, archive)
    if requested_date and (effective_date := rate_lookup.date_in_force(requested_date)):
        metrics["age of the rates in days"] = (requested_date - effective_date).days
        if effective_date < requested_date:
            _log.warning(
                "there are no rates for %s; falling back on those of %s",
                requested_date,
                effective_date,
            )
    priced_rows = rate_lookup.price(rows)
    previous_last_key = target.last_key
    result = _load_snapshot_file(target, latest_file, priced_rows)
    if target.last_key > previous_last_key:
        new_versions = target.tier(CURRENT).filter(col("sk") > previous_last_key)
        rate_dates = new_versions.join(priced_rows, col("car_sk") == col("id")).select(
            "sk", "rate_date"
        )
        target.store.append(RATE_DATES, rate_dates)
    target.publish()
    return JobResult(result.taken, result.refused, metrics | result.figures).reported(
        "load"
    )


def with_rate_dates(warehouse: Warehouse) -> DataFrame:
    """Left-join the named history to the ``rate_date`` recorded by :func:`load_with_fallback`."""
    warehouse.store.create(RATE_DATES, columns(sk=KEY, rate_date=DATE))
    return warehouse.named_history().join(
        hint_hash_join(warehouse.store.read(RATE_DATES)), "sk", "left"
    )


def validate_files(
    files: DataFrame, priced_rows: DataFrame, last_file: str | None
) -> list[Row]:
    """Return per-file validation results in arrival order. Names before ``last_file`` are stale."""
    classified_files = admit_files(profile_files(files, priced_rows), lit(last_file))
    return sorted(classified_files.collect(), key=lambda file: file.arrival_no)


def backfill(
    spark: SparkSession, snapshots: str, rates: str, warehouse: str
) -> JobResult:
    """Rebuild the warehouse from all valid snapshots, including late ones, in event-time order."""
    bucket = Bucket(spark, snapshots)
    target = Warehouse(spark, warehouse)
    files = reliable_checkpoint(bucket.files())
    if files.isEmpty():
        return JobResult(refused={snapshots: "no_snapshot"}).reported("backfill")
    priced_rows = open_rate_book(spark, rates).price(bucket.read(files))
    validation_status = coalesce("fault", lit(ACCEPTED))
    classified_files = profile_files(files, priced_rows).withColumn(
        "verdict", validation_status
    )
    validation_results = sorted(
        classified_files.collect(),
        key=lambda f: (f.collected_at or datetime.min, f.file_name),
    )
    target.start_over()
    result = merge_accepted(target, priced_rows, validation_results)
    if result.taken:
        target.publish()
    return result.reported("backfill")


def run_night(
    spark: SparkSession,
    source: str,
    snapshots: str,
    rates: str,
    warehouse: str,
    report: str,
    at: datetime,
    archive: str | None = None,
) -> JobResult:
    """Export the car table, load the resulting snapshot and refresh the stored monthly report.

    Valid documents in ``rates`` are added to ``archive`` (inside the warehouse by default), which
    supplies the rates for the load. A run without a valid document uses the latest archived rates.
    Every stage is idempotent, so the whole job can be rerun after a failure.
    """
    archive = archive or f"{warehouse}/rates"
    create_warehouse(spark, warehouse)
    (name,) = export_snapshot(spark, source, snapshots, at).taken
    archive_rates(spark, rates, archive)
    result = load_snapshot(spark, snapshots, archive, warehouse, name)
    refresh_report(spark, warehouse, report)
    return result


def _load_snapshot_file(
    warehouse: Warehouse, file: DataFrame, priced_rows: DataFrame
) -> JobResult:
    # Only files that opened a version advance the high-water mark for staleness. The last name in
    # the load log is an upper bound on that mark, which usually avoids scanning the history.
    last_file = warehouse.last_file
    if last_file and file.first().file_name < last_file:
        (last_file,) = high_water_mark(warehouse.history()).first()
    result = merge_accepted(
        warehouse, priced_rows, validate_files(file, priced_rows, last_file)
    )
    if "no_rate" in result.refused.values():
        unpriced_groups = priced_rows.filter(col("rub").isNull()).groupBy(
            "source_filename", "currency"
        )
        warehouse.store.replace(
            UNPRICED, unpriced_groups.agg(count("*").alias("n_rows"))
        )
        result.figures[UNPRICED] = warehouse.store.read(UNPRICED).count()
    return result


def merge_accepted(
    warehouse: Warehouse, priced_rows: DataFrame, validation_results: Sequence[Row]
) -> JobResult:
    """Merge the accepted files in ``validation_results`` order. The caller must publish."""
    accepted_files = (file for file in validation_results if file.verdict == ACCEPTED)
    loads = [SnapshotLoad(file.file_name, file.collected_at) for file in accepted_files]
    merge_snapshots(warehouse, priced_rows, loads)
    return JobResult(
        taken=[load.file_name for load in loads],
        refused={
            file.file_name: file.verdict
            for file in validation_results
            if file.verdict != ACCEPTED
        },
    )
