"""Streaming jobs that maintain the base tables: warehouse, car table, rates and priced rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from pricetrail.functions.nulls import any_null
from pricetrail.jobs.car_table import INITIAL_LOAD_ORIGIN, CarTable
from pricetrail.jobs.loading import validate_files, merge_accepted
from pricetrail.jobs.rate_archive import BAD_DOCUMENTS, open_rate_book
from pricetrail.operators.bitmaps import split_duplicate_candidates
from pricetrail.operators.joins import split_by_key_match
from pricetrail.operators.sizing import is_broadcastable
from pricetrail.schemas import (
    DATE,
    KEY,
    RATE,
    ROUBLES,
    SNAPSHOT_ROWS,
    TEXT,
    TIMESTAMP,
    columns,
)
from pricetrail.sources import rate_documents
from pricetrail.sources.bucket import BUCKET_ENTRY_SCHEMA, Bucket
from pricetrail.sources.literal import literal_dataframe
from pricetrail.sources.scratch import reliable_checkpoint
from pricetrail.sources.store import VersionedStore, collect_partition_names
from pricetrail.sources.tables import stream_table
from pricetrail.sources.warehouse import Warehouse
from pricetrail.streaming.sink import start_idempotent_sink

FALLBACK_RATES = "fallback_rates"
PRICED_ROWS = "priced_rows"
DIVERTED_ROWS = "diverted_rows"
ARRIVALS_TABLE = "arrivals"

_FILE_PARTITIONS_TABLE = "file_parts"
_ARRIVAL_SCHEMA = columns(BUCKET_ENTRY_SCHEMA, verdict=TEXT)
_FALLBACK_RATE_SCHEMA = columns(
    currency=TEXT, unit_rate=RATE, rate_date=DATE, fetch_id=KEY, fetched_at=TIMESTAMP
)
_ROUTED_ROW_SCHEMA = columns(SNAPSHOT_ROWS, ex_rate=RATE, rub=ROUBLES, route=TEXT)
_DOCUMENT_ORDER = ("rate_date", "fetched_at", "fetch_id")


def watch_snapshots(
    spark: SparkSession,
    snapshots: str,
    rates: str,
    warehouse: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each new snapshot into the warehouse exactly once, in arrival order.

    Each file and its validation result are recorded in the warehouse's ``arrivals`` table. Rejected
    files are logged and skipped, since failing on one would also fail every restart; re-uploads are
    validated again. Rates are reloaded for each batch, whose files are merged in one pass.
    """
    bucket = Bucket(spark, snapshots)
    target = Warehouse(spark, warehouse)
    target.store.create(ARRIVALS_TABLE, _ARRIVAL_SCHEMA)

    def merge_batch(batch: DataFrame) -> bool:
        files = reliable_checkpoint(
            bucket.unjudged(batch, target.store.read(ARRIVALS_TABLE))
        )
        if files.isEmpty():
            return False
        priced = open_rate_book(spark, rates).price(bucket.read(files))
        validation_results = validate_files(files, priced, target.last_file)
        merge_accepted(target, priced, validation_results).reported("snapshot stream")
        log_rows = [
            [file[name] for name in _ARRIVAL_SCHEMA.names]
            for file in validation_results
        ]
        target.store.append(
            ARRIVALS_TABLE, literal_dataframe(spark, _ARRIVAL_SCHEMA, log_rows)
        )
        return True

    return start_idempotent_sink(
        bucket.arrivals(), target.store, merge_batch, progress, every
    )


def watch_car_changes(
    spark: SparkSession,
    changes: str,
    table: str,
    progress: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    fold_every: int = 100,
) -> StreamingQuery:
    """Apply a change feed to the operational table, tolerating duplicate and late changes.

    Only cars from the initial load can be modified. The ids of inserted cars depend on arrival
    order, so a change that referenced one would make the result depend on arrival order too.
    Each batch only appends its changes; the table is compacted every ``fold_every`` batches.
    """
    cars = CarTable(VersionedStore(spark, table))

    def apply_changes(batch: DataFrame) -> None:
        cars.apply(batch, editable=col("origin") == INITIAL_LOAD_ORIGIN)
        if cars.pending_batches >= fold_every:
            cars.fold()

    stream = stream_table(spark, changes, "car_changes", files_per_batch)
    return start_idempotent_sink(stream, cars.store, apply_changes, progress, every)


def watch_rate_documents(
    spark: SparkSession,
    documents: str,
    target: str,
    progress: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Sync ``fallback_rates`` with the latest valid document and record invalid ones separately."""
    store = VersionedStore(spark, target)
    store.create(FALLBACK_RATES, _FALLBACK_RATE_SCHEMA)

    def update_fallback_rates(batch: DataFrame) -> None:
        validated = reliable_checkpoint(rate_documents.validate_documents(batch))
        valid_documents = validated.filter(col("verdict") == rate_documents.GOOD)
        latest = valid_documents.orderBy(*map(desc, _DOCUMENT_ORDER)).limit(1)
        new_rates = (
            rate_documents.extract_rates(latest)
            .join(latest, "rate_date")
            .select(*_FALLBACK_RATE_SCHEMA.names)
        )
        rates = store.read(FALLBACK_RATES).unionByName(new_rates).distinct()
        sort_key = struct(*_DOCUMENT_ORDER)
        store.replace(
            FALLBACK_RATES,
            rates.filter(sort_key == rates.agg(F.max(sort_key)).scalar()),
        )
        store.append(BAD_DOCUMENTS, rate_documents.bad_documents(validated))

    stream = stream_table(spark, documents, "rate_documents", files_per_batch)
    return start_idempotent_sink(stream, store, update_fallback_rates, progress, every)


def convert_arriving_rows(
    spark: SparkSession,
    rows: str,
    rates: str,
    target: str,
    progress: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Deduplicate and price snapshot rows, routing each to ``priced_rows`` or ``diverted_rows``.

    Duplicates always share a source file. An index table maps each file to the batches that held
    it, so stored rows are scanned only when a file reappears, and then only for those batches.
    Rates are reloaded for each batch.
    """
    store = VersionedStore(spark, target)
    store.create(PRICED_ROWS, _ROUTED_ROW_SCHEMA)
    store.create(DIVERTED_ROWS, _ROUTED_ROW_SCHEMA)
    store.create(_FILE_PARTITIONS_TABLE, columns(source_filename=TEXT, part_name=TEXT))
    route = (
        when(any_null("id", "currency", "price", "collected_at"), "incomplete")
        .when(col("rub").isNull(), "no_rate")
        .otherwise("priced")
    )

    def append_new_rows(batch: DataFrame) -> None:
        unique, duplicate_candidates = split_duplicate_candidates(
            batch, ["source_filename"], "id"
        )
        new_rows = unique.union(reliable_checkpoint(duplicate_candidates.distinct()))
        files = reliable_checkpoint(batch.select("source_filename").distinct())
        seen_files = reliable_checkpoint(
            store.read(_FILE_PARTITIONS_TABLE).join(
                files, "source_filename", "left_semi"
            )
        )
        if not seen_files.isEmpty():
            new_rows = reliable_checkpoint(
                _drop_existing_rows(new_rows, store, seen_files)
            )
        routed = open_rate_book(spark, rates).price(new_rows).withColumn("route", route)
        partition = f"batch-{store.release}"
        store.append(PRICED_ROWS, routed.filter(col("route") == "priced"), partition)
        store.append(DIVERTED_ROWS, routed.filter(col("route") != "priced"), partition)
        store.append(
            _FILE_PARTITIONS_TABLE, files.withColumn("part_name", lit(partition))
        )

    stream = stream_table(spark, rows, "snapshot_rows", files_per_batch)
    return start_idempotent_sink(stream, store, append_new_rows, progress, every)


def _drop_existing_rows(
    df: DataFrame, store: VersionedStore, file_index: DataFrame
) -> DataFrame:
    """Drop rows already stored in the partitions that ``file_index`` lists for their files."""
    partitions = collect_partition_names(file_index, col("part_name"))
    stored = store.read(PRICED_ROWS, partitions).unionByName(
        store.read(DIVERTED_ROWS, partitions)
    )
    files = file_index.select("source_filename").distinct()
    can_broadcast = is_broadcastable(file_index)
    unmatched, candidates = split_by_key_match(df, files, can_broadcast)
    _, existing = split_by_key_match(stored, files, can_broadcast)
    row_struct = struct(*SNAPSHOT_ROWS.names).alias("row")
    new_rows = candidates.select(row_struct).join(
        existing.select(row_struct), "row", "left_anti"
    )
    return unmatched.union(new_rows.select("row.*"))
