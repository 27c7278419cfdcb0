"""Load all pending snapshots, quarantining invalid rows instead of rejecting the whole file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from pricetrail.functions.dates import month_label
from pricetrail.functions.names import parse_export_date
from pricetrail.functions.nulls import any_null, all_not_null
from pricetrail.jobs.merging import SnapshotLoad, merge_snapshots
from pricetrail.jobs.outcome import JobResult
from pricetrail.jobs.rate_archive import open_rate_book
from pricetrail.operators.bitmaps import split_duplicate_candidates
from pricetrail.operators.joins import with_group_aggregates
from pricetrail.schemas import SNAPSHOT, SNAPSHOT_ROWS
from pricetrail.sources.bucket import Bucket
from pricetrail.sources.scratch import reliable_checkpoint
from pricetrail.sources.store import VersionedStore
from pricetrail.sources.warehouse import Warehouse

QUARANTINE_TABLE = "quarantined_rows"

_SNAPSHOT_ROW_KEY = ["source_filename", "id"]


def catch_up(
    spark: SparkSession, snapshots: str, rates: str, warehouse: str, quarantine: str
) -> JobResult:
    """Merge all snapshots newer than the last one loaded, in file name order.

    A car with a quarantined row is not treated as delisted: that file leaves its versions as is.
    """
    bucket = Bucket(spark, snapshots)
    target = Warehouse(spark, warehouse)
    is_pending = coalesce(col("file_name") > lit(target.last_file), lit(True))
    pending_files = reliable_checkpoint(bucket.files().filter(is_pending))
    valid_rows, invalid_rows = split_valid_rows(
        open_rate_book(spark, rates).price(bucket.read(pending_files))
    )

    # Upsert quarantined rows by file first, so a retry rewrites them instead of skipping them.
    quarantine_store = VersionedStore(spark, quarantine)
    month_partition = coalesce(
        month_label(parse_export_date("source_filename")), lit("undated")
    )
    quarantine_store.upsert(
        QUARANTINE_TABLE, invalid_rows, month_partition, ["source_filename"]
    )
    quarantine_store.publish()

    file_timestamps = valid_rows.groupBy("source_filename").agg(F.max("collected_at"))
    loads = sorted(SnapshotLoad(*file) for file in file_timestamps.collect())
    quarantined_keys = invalid_rows.select(*_SNAPSHOT_ROW_KEY).dropna().distinct()
    rows = valid_rows.unionByName(quarantined_keys, allowMissingColumns=True)
    merge_snapshots(target, rows, loads, hold_unpriced=True)
    if loads:
        target.publish()

    loaded_files = [load.file_name for load in loads]
    skipped_files = {file.file_name for file in pending_files.collect()}.difference(
        loaded_files
    )
    rejections = dict.fromkeys(sorted(skipped_files), "no_sound_row")
    return JobResult(
        loaded_files, rejections, {QUARANTINE_TABLE: invalid_rows.count()}
    ).reported("catch-up")


def split_valid_rows(priced_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate priced rows and split them into valid rows and invalid rows with a ``reason``.

    Only rows whose id repeats within a file are compared in full; the rest are not shuffled.
    """
    unique_rows, duplicate_candidates = split_duplicate_candidates(
        priced_rows, ["source_filename"], "id"
    )
    variants = with_group_aggregates(
        duplicate_candidates.distinct(), _SNAPSHOT_ROW_KEY, count("*").alias("variants")
    )
    rejection_reason = (
        when(col("variants") > 1, "conflicting_id")
        .when(any_null(*SNAPSHOT.names), "null_value")
        .when(col("rub").isNull(), "no_rate")
    )
    deduplicated_rows = unique_rows.unionByName(
        reliable_checkpoint(variants), allowMissingColumns=True
    )
    classified_rows = deduplicated_rows.withColumn("reason", rejection_reason)
    invalid_rows = classified_rows.filter(all_not_null("reason")).select(
        *SNAPSHOT_ROWS.names, "reason"
    )
    return classified_rows.filter(col("reason").isNull()), reliable_checkpoint(
        invalid_rows
    )
