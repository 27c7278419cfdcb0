"""Profiling, pre-load validation and change reports for snapshot files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    row_number,
    sequence,
    shiftleft,
    struct,
    to_date,
    when,
)

from pricetrail.functions.dates import (
    FRIDAY,
    MONDAY,
    SATURDAY,
    business_date,
    is_on_weekdays,
    format_rate_request_date,
)
from pricetrail.functions.names import parse_export_date
from pricetrail.functions.nulls import any_null, all_not_null
from pricetrail.operators.bitmaps import (
    Measure,
    bit_mask,
    count_distinct_ids,
    split_duplicate_candidates,
)
from pricetrail.operators.constraints import find_duplicate_keys
from pricetrail.operators.joins import auto_broadcast_lookup_join
from pricetrail.operators.keys import with_row_number
from pricetrail.operators.scd2 import current_versions
from pricetrail.operators.timeline import calendar_window
from pricetrail.plans.pricing import ExchangeRateLookup
from pricetrail.schemas import SNAPSHOT
from pricetrail.sources.bucket import get_latest_file

ACCEPTED = "accepted"
EXPORT_DAYS = range(MONDAY, FRIDAY + 1)
LOAD_DAYS = range(MONDAY, SATURDAY + 1)

# Number of files per bitmap word. Bit 0 duplicates the last file of the previous word.
_FILES_PER_WORD = 62


def aggregate_by_file(rows: DataFrame, **measures: Measure) -> DataFrame:
    """Compute ``n_rows``, ``n_cars``, max ``collected_at`` and any extra ``measures`` per file."""
    base_measures = {"n_rows": (F.sum, lit(1)), "collected_at": (F.max, "collected_at")}
    return count_distinct_ids(
        rows, ["source_filename"], "id", "n_cars", base_measures | measures
    )


def _join_file_stats(files: DataFrame, file_stats: DataFrame) -> DataFrame:
    renamed_stats = file_stats.withColumnRenamed("source_filename", "file_name")
    count_columns = [name for name in renamed_stats.columns if name.startswith("n_")]
    return files.join(renamed_stats, "file_name", "left").fillna(0, count_columns)


def file_listing(files: DataFrame, rows: DataFrame) -> DataFrame:
    """List files with their row and car counts, flagging the one the next load would read."""
    is_newest = col("file_name") == get_latest_file(files).select("file_name").scalar()
    listing = _join_file_stats(files, aggregate_by_file(rows)).select(
        "file_name", "last_modified", "n_rows", "n_cars", "collected_at"
    )
    return listing.withColumn("is_newest", is_newest)


def run_calendar(files: DataFrame) -> DataFrame:
    """Compare files with the export and load schedule to report missing and late snapshots."""
    run_date = col("run_date")
    dated_files = files.withColumn("run_date", parse_export_date("file_name"))
    export_counts = dated_files.groupBy(run_date).agg(
        count("*").alias("n_files"),
        count_if(to_date("last_modified") > run_date).alias("n_late"),
    )
    calendar = dated_files.select(
        explode(sequence(F.min(run_date), F.max(run_date))).alias("run_date")
    )
    export_due = is_on_weekdays(run_date, EXPORT_DAYS)
    return (
        calendar.filter(is_on_weekdays(run_date, LOAD_DAYS))
        .join(export_counts, "run_date", "left")
        .fillna(0)
        .select(
            run_date,
            export_due.alias("export_due"),
            format_rate_request_date(business_date(run_date)).alias("rate_request"),
            "n_files",
            "n_late",
            (export_due & (col("n_files") == 0)).alias("export_missing"),
        )
    )


def profile_files(files: DataFrame, priced_rows: DataFrame) -> DataFrame:
    """Compute the statistics needed to load ``files`` in a single pass over their priced rows.

    ``fault`` holds a file's first content validation error, or null if the content is valid.
    """
    file_stats = aggregate_by_file(
        priced_rows,
        n_null_rows=(F.sum, any_null(*SNAPSHOT.names).cast("int")),
        n_unpriced=(F.sum, col("rub").isNull().cast("int")),
    )
    validation_error = (
        when(col("n_rows") == 0, "empty")
        .when(col("n_null_rows") > 0, "null_value")
        .when(col("n_rows") > col("n_cars"), "repeated_id")
        .when(col("n_unpriced") > 0, "no_rate")
    )
    return _join_file_stats(files, file_stats).withColumn("fault", validation_error)


def is_stale(file_name: Column, last_loaded: Column) -> Column:
    """Check whether a file predates the last loaded file. Reloading the same name is allowed."""
    return coalesce(file_name < last_loaded, lit(False))


def admit_files(profiles: DataFrame, last_loaded: Column) -> DataFrame:
    """Validate :func:`profile_files` rows in arrival order, adding ``arrival_no`` and ``verdict``.

    A stale file cannot advance the high-water mark, so the mark is a running maximum over the
    names of earlier files with valid content and needs no per-file loop.
    """
    arrival_window = calendar_window("last_modified", "file_name")
    preceding_window = arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    file_name = col("file_name")
    error = col("fault")
    high_water_mark = greatest(
        last_loaded, F.max(when(error.isNull(), file_name)).over(preceding_window)
    )
    stale_status = when(
        (col("n_rows") > 0) & is_stale(file_name, high_water_mark), "stale"
    )
    return profiles.withColumns(
        {
            "arrival_no": row_number().over(arrival_window),
            "verdict": coalesce(stale_status, error, lit(ACCEPTED)),
        }
    )


def file_validation_report(
    files: DataFrame,
    rows: DataFrame,
    rate_lookup: ExchangeRateLookup,
    last_loaded: Column,
) -> DataFrame:
    """Return each file's validation result with its supporting counts."""
    _, duplicate_candidates = split_duplicate_candidates(
        rows, ["source_filename"], "id"
    )
    duplicate_counts = (
        find_duplicate_keys(duplicate_candidates, ["source_filename", "id"])
        .groupBy("source_filename")
        .agg(count("*").alias("n_repeated_ids"))
    )
    results = admit_files(profile_files(files, rate_lookup.price(rows)), last_loaded)
    count_columns = ("n_rows", "n_null_rows", "n_repeated_ids", "n_unpriced")
    return _join_file_stats(results, duplicate_counts).select(
        "file_name", "arrival_no", *count_columns, "verdict"
    )


@contextmanager
def staging_view(rows: DataFrame, prefix: str = "priced_snapshot") -> Iterator[str]:
    """Register ``rows`` as a temporary view, yield its unique name and drop it on exit."""
    view_name = f"{prefix}_{uuid.uuid4().hex[:8]}"
    rows.createTempView(view_name)
    try:
        yield view_name
    finally:
        rows.sparkSession.catalog.dropTempView(view_name)


def preview_changes(priced_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Preview the per-car changes from loading a priced snapshot. Invalid rows are tolerated."""
    with staging_view(priced_rows) as view:
        incoming = priced_rows.sparkSession.sql(f"""
            SELECT id AS car_sk, max(struct(price, currency, ex_rate, rub)) AS new
            FROM {view} WHERE id IS NOT NULL GROUP BY id
            """)
    version = struct(
        "sk", "price_foreign", "currency_code_foreign", "ex_rate", "price_rub"
    )
    current = (
        current_versions(history).groupBy("car_sk").agg(F.max(version).alias("old"))
    )
    known_cars = history.select("car_sk").distinct().withColumn("is_known", lit(True))
    old, new = col("old"), col("new")

    def has_changed(old_field: str, new_field: str) -> Column:
        return ~old[old_field].eqNullSafe(new[new_field])

    change_kind = (
        when(new.isNull(), "removed")
        .when(col("is_known").isNull(), "new")
        .when(old.isNull(), "returned")
        .when(has_changed("currency_code_foreign", "currency"), "currency")
        .when(has_changed("price_foreign", "price"), "price")
        .when(
            has_changed("ex_rate", "ex_rate") | has_changed("price_rub", "rub"), "rate"
        )
        .otherwise("unchanged")
    )
    return (
        known_cars.join(current, "car_sk", "left")
        .join(incoming, "car_sk", "full")
        .filter(old.isNotNull() | new.isNotNull())
        .select(
            "car_sk",
            change_kind.alias("change_kind"),
            old["price_rub"].alias("old_rub"),
            new["rub"].alias("new_rub"),
        )
    )


def snapshot_churn(rows: DataFrame) -> DataFrame:
    """Count new, returned, removed and repriced cars between consecutive snapshots.

    A file that drops more than 20% of the previous file's cars is flagged as possibly truncated.
    """
    rows = rows.filter(all_not_null("id"))
    files = with_row_number(
        rows.select("source_filename").distinct(), ["source_filename"], "file_no"
    )
    change_counts = _count_changes_per_file(
        auto_broadcast_lookup_join(rows, files, ["source_filename"])
    )
    previous_car_count = (
        col("n_cars") - col("n_new") - col("n_returned") + col("n_removed")
    )
    return (
        files.join(change_counts, "file_no")
        .drop("file_no")
        .withColumn("is_suspect", col("n_removed") * 5 > previous_car_count)
    )


def _count_changes_per_file(rows: DataFrame) -> DataFrame:
    """Count car changes between consecutively numbered files.

    The files that list a car at a given price are encoded as a bitmap, so one row covers dozens of
    files and comparing each file with its predecessor is a bit shift. This avoids sorting or
    collecting an id's rows, regardless of how many rows or prices it has.
    """
    file_no = col("file_no")
    word_index = col("word")
    word_indices = sequence(
        floor((file_no - 1) / _FILES_PER_WORD), floor(file_no / _FILES_PER_WORD)
    )
    price_bitmap = col("asked")
    car_bitmaps = (
        rows.withColumn("word", explode(word_indices))
        .groupBy("id", word_index, "currency", "price")
        .agg(bit_or(bit_mask(file_no - word_index * _FILES_PER_WORD)).alias("asked"))
        .groupBy("id", word_index)
        .agg(
            bit_or(price_bitmap).alias("present"),
            bit_or(price_bitmap.bitwiseXOR(shiftleft(price_bitmap, 1))).alias(
                "changed"
            ),
        )
    )
    present = col("present")
    was_present = shiftleft("present", 1)
    is_first_word = word_index == F.min(word_index).over(Window.partitionBy("id"))
    first_seen_bit = when(is_first_word, present.bitwiseAND(-present)).otherwise(0)
    pattern_counts = (
        car_bitmaps.withColumn("debut", first_seen_bit)
        .groupBy(word_index, present, "changed", "debut")
        .count()
    )
    metric_bitmaps = {
        "n_cars": present,
        "n_new": col("debut"),
        "n_returned": present.bitwiseAND(
            bitwise_not(was_present.bitwiseOR(col("debut")))
        ),
        "n_removed": was_present.bitwiseAND(bitwise_not(present)),
        "n_repriced": col("changed").bitwiseAND(present).bitwiseAND(was_present),
    }
    return (
        pattern_counts.withColumn(
            "bit", explode(sequence(lit(1), lit(_FILES_PER_WORD)))
        )
        .groupBy((word_index * _FILES_PER_WORD + col("bit")).alias("file_no"))
        .agg(
            *(
                F.sum(bit_get(bitmap, "bit") * col("count")).alias(name)
                for name, bitmap in metric_bitmaps.items()
            )
        )
    )
