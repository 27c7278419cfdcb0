"""Archive all snapshots in one typed table, partitioned for efficient single-day reads."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, md5, to_date

from pricetrail.functions.dates import timestamp_ntz_literal
from pricetrail.jobs.outcome import JobResult
from pricetrail.operators.bitmaps import split_duplicate_candidates
from pricetrail.operators.joins import auto_broadcast_lookup_join
from pricetrail.plans.snapshots import aggregate_by_file
from pricetrail.schemas import DATE, PRICE_TOTAL, SNAPSHOT_ROWS, columns
from pricetrail.sources.bucket import Bucket
from pricetrail.sources.scratch import reliable_checkpoint
from pricetrail.sources.store import VersionedStore, collect_partition_names

_TABLE = "snapshot_rows"


class SnapshotArchive:
    """Archive at ``location`` with one partition per file, named by date and file name hash."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._store = VersionedStore(spark, location)
        self._store.create(_TABLE, columns(SNAPSHOT_ROWS, snapshot_date=DATE))

    def add(self, snapshot_df: DataFrame) -> None:
        """Deduplicate and store the rows of complete files, overwriting files already archived."""
        snapshot_date = to_date(F.max("collected_at"))
        filename_hash = md5("source_filename")
        partition_name = concat_ws(
            "_", coalesce(snapshot_date.cast("string"), lit("undated")), filename_hash
        )
        by_file = snapshot_df.groupBy("source_filename")
        files_df = reliable_checkpoint(
            by_file.agg(
                snapshot_date.alias("snapshot_date"), partition_name.alias("part_name")
            )
        )
        incoming_hashes = set(collect_partition_names(files_df, filename_hash))
        existing_partitions = self._store.parts(_TABLE)
        self._store.clear(
            _TABLE,
            [
                name
                for name in existing_partitions
                if name.split("_")[1] in incoming_hashes
            ],
        )

        # Input is already clustered by file. Shuffle only duplicate candidates, then rebalance them.
        unique_df, candidates_df = split_duplicate_candidates(
            snapshot_df, ["source_filename"], "id"
        )
        deduplicated_df = unique_df.union(
            candidates_df.distinct().hint("rebalance", "source_filename")
        )
        dated_df = auto_broadcast_lookup_join(
            deduplicated_df, files_df, ["source_filename"]
        )
        self._store.append(_TABLE, dated_df, col("part_name"), gather=False)
        self._store.publish()

    def read(self, day: date | None = None) -> DataFrame:
        """Read the archive, pruning to the partitions for ``day`` if given."""
        prefix = day.isoformat() if day else ""
        partitions = [
            name for name in self._store.parts(_TABLE) if name.startswith(prefix)
        ]
        return self._store.read(_TABLE, partitions)

    def control_totals(self) -> DataFrame:
        """Return the row count, car count and price sum for each archived file."""
        totals_df = aggregate_by_file(
            self.read(),
            snapshot_date=(F.max, "snapshot_date"),
            price_sum=(F.sum, "price"),
        )
        price_sum = col("price_sum").cast(PRICE_TOTAL)
        return totals_df.select(
            "source_filename", "snapshot_date", "n_rows", "n_cars", price_sum
        )


def archive_snapshots(
    spark: SparkSession,
    snapshots: str,
    archive: str,
    arrived_since: datetime | None = None,
) -> JobResult:
    """Archive CSV snapshots, optionally only those modified at or after ``arrived_since`` (UTC)."""
    bucket = Bucket(spark, snapshots)
    since = timestamp_ntz_literal(arrived_since or datetime.min)
    files_df = reliable_checkpoint(bucket.files().filter(col("last_modified") >= since))
    SnapshotArchive(spark, archive).add(bucket.read(files_df))
    return JobResult(sorted(file.file_name for file in files_df.collect())).reported(
        "snapshot archive"
    )
