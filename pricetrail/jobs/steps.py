"""Individual job steps exposed as named queries, for inspecting a load without running it.

Steps that need an incoming snapshot use the one that the next export would produce.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, try_element_at

from pricetrail.functions import dates, names
from pricetrail.functions.nulls import all_not_null
from pricetrail.jobs import car_table, reloading
from pricetrail.jobs.loading import with_collected_at
from pricetrail.jobs.merging import PRICE_SCD2, rename_to_warehouse_columns
from pricetrail.jobs.queries import EXPORT_TIME, PRICE_LIST_DATE
from pricetrail.operators import edits, scd2
from pricetrail.operators.joins import auto_broadcast_lookup_join
from pricetrail.operators.keys import get_column_bounds, with_row_number, with_new_keys
from pricetrail.plans import dynamics, history, pricing, rates, snapshots
from pricetrail.plans.pricing import ExchangeRateLookup
from pricetrail.sources.queries import csv_scan_delimited
from pricetrail.sources.scratch import reliable_checkpoint
from pricetrail.sources.tables import read_daily_rates, read_table, read_tables

_VERSION_COLUMNS = (PRICE_SCD2.key, *PRICE_SCD2.tracked, "source_filename")


def _read_incoming_snapshot(
    spark: SparkSession, folder: str, at: datetime
) -> DataFrame:
    priced_df = rename_to_warehouse_columns(rate_lookup_join(spark, folder, at))
    snapshot_df = priced_df.withColumn("source_filename", lit(names.snapshot_name(at)))
    return snapshot_df.select(*_VERSION_COLUMNS)


def _with_surrogate_keys(
    spark: SparkSession, folder: str, unkeyed: DataFrame
) -> DataFrame:
    _, last_key = get_column_bounds(read_table(spark, folder, "fact_cars"), "sk")
    keyed_df, _ = with_new_keys(unkeyed, "sk", last_key, [PRICE_SCD2.key])
    return keyed_df


# Export


def collected_at_stamp(
    spark: SparkSession, folder: str, at: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the cars with ``collected_at`` set to the export timestamp."""
    return with_collected_at(read_table(spark, folder, "cars"), at)


def snapshot_name(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the expected file name for each file's export timestamps, to expose misplaced rows."""
    snapshot_df = read_table(spark, folder, "snapshot_rows").filter(
        all_not_null("collected_at")
    )
    counts_df = snapshot_df.groupBy("source_filename", "collected_at").agg(
        count("*").alias("n_rows")
    )
    return counts_df.withColumn(
        "snapshot_name", names.snapshot_name_column(col("collected_at"))
    )


def run_day_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the snapshot rows collected on a scheduled export day."""
    snapshot_df = read_table(spark, folder, "snapshot_rows")
    return snapshot_df.filter(
        dates.is_on_weekdays("collected_at", snapshots.EXPORT_DAYS)
    )


# Guards


def load_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum file name in the history, or no rows if the history is empty."""
    return history.high_water_mark(read_table(spark, folder, "fact_cars")).dropna()


def stale_snapshot_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listed files that are older than the high-water mark."""
    files_df = read_table(spark, folder, "snapshot_files").withColumn(
        "high_water_mark", load_high_water_mark(spark, folder).scalar()
    )
    return files_df.filter(snapshots.is_stale(col("file_name"), col("high_water_mark")))


def non_empty_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listed files that have no rows. Loading one would remove every car."""
    listing_df = snapshots.file_listing(
        *read_tables(spark, folder, "snapshot_files", "snapshot_rows")
    )
    return listing_df.filter(col("n_rows") == 0).select("file_name", "last_modified")


# Pricing


def weekend_to_friday(spark: SparkSession, folder: str) -> DataFrame:
    """Return the business date on which each version took effect."""
    business_date = dates.business_date("effective_from").alias("business_date")
    return read_table(spark, folder, "fact_cars").select(
        "sk", "effective_from", business_date
    )


def format_rate_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rate request dates that the snapshots need, with the row count for each."""
    snapshot_df = read_table(spark, folder, "snapshot_rows").filter(
        all_not_null("collected_at")
    )
    by_date = snapshot_df.groupBy(
        dates.business_date("collected_at").alias("business_date")
    )
    counts_df = by_date.agg(count("*").alias("n_rows"))
    return counts_df.withColumn(
        "rate_request", dates.format_rate_request_date("business_date")
    )


def rates_map(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each snapshot's currencies in the rate map for its exact business date."""
    snapshot_df = read_table(spark, folder, "snapshot_rows").filter(
        all_not_null("collected_at", "currency")
    )
    rate_date = dates.business_date("collected_at").alias("rate_date")
    currency_counts_df = snapshot_df.groupBy(rate_date, "currency").agg(
        count("*").alias("n_rows")
    )
    rate_maps_df = reliable_checkpoint(rates.rate_maps(read_daily_rates(spark, folder)))
    return auto_broadcast_lookup_join(
        currency_counts_df, rate_maps_df, ["rate_date"], "left"
    ).select(
        *currency_counts_df.columns,
        try_element_at("rates", "currency").alias("unit_rate"),
    )


def single_currency_rate(
    spark: SparkSession, folder: str, currency: str = "USD"
) -> DataFrame:
    """Return the daily quotes for ``currency``. Raise LookupError if no valid document has one."""
    quotes_df = reliable_checkpoint(
        pricing.get_currency_quotes(read_daily_rates(spark, folder), currency)
    )
    if quotes_df.isEmpty():
        raise LookupError(f"no good document quotes {currency}")
    return quotes_df


def convert_fixed_rate(
    spark: SparkSession, folder: str, run_date: date = PRICE_LIST_DATE
) -> DataFrame:
    """Convert the USD price list to roubles. Raise LookupError if ``run_date`` has no rate."""
    rate = pricing.get_quote_on_date(
        read_daily_rates(spark, folder), reloading.LIST_CURRENCY, run_date
    )
    if rate is None:
        raise LookupError(
            f"no good document quotes {reloading.LIST_CURRENCY} for {run_date}"
        )
    records_df = reliable_checkpoint(csv_scan_delimited(spark, folder)).filter(
        col("status") != "malformed"
    )
    return reloading.convert_at_fixed_rate(records_df, rate)


def rate_lookup_join(
    spark: SparkSession, folder: str, at: datetime = EXPORT_TIME
) -> DataFrame:
    """Join each car to its currency's exchange rate. Unmatched cars are kept, unconverted."""
    return ExchangeRateLookup(read_daily_rates(spark, folder)).price(
        collected_at_stamp(spark, folder, at)
    )


def select_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Rename the snapshot columns to match the warehouse schema."""
    return rename_to_warehouse_columns(read_table(spark, folder, "snapshot_rows"))


# Merging


def staging_view(
    spark: SparkSession, folder: str, at: datetime = EXPORT_TIME
) -> DataFrame:
    """Compute control totals for the incoming snapshot with SQL on a temporary view."""
    with snapshots.staging_view(_read_incoming_snapshot(spark, folder, at)) as view:
        return spark.sql(f"""
            SELECT currency_code_foreign, count(*) AS n_cars, sum(price_rub) AS total_rub
            FROM {view} GROUP BY currency_code_foreign
            """)


def current_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current versions, the only ones that a load compares against."""
    return scd2.current_versions(read_table(spark, folder, "fact_cars"))


def column_defaults(
    spark: SparkSession, folder: str, at: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the versions that an initial load would open, with audit columns populated."""
    return scd2.open_versions(
        _read_incoming_snapshot(spark, folder, at), dates.timestamp_ntz_literal(at)
    )


def change_predicate(
    spark: SparkSession, folder: str, at: datetime = EXPORT_TIME
) -> DataFrame:
    """Flag whether each current version differs from its incoming row; null if unmatched."""
    compared_df = PRICE_SCD2.compare(
        current_rows(spark, folder), _read_incoming_snapshot(spark, folder, at)
    )
    return compared_df.select("sk", PRICE_SCD2.key, "differs")


def changed_keys_join(
    spark: SparkSession, folder: str, at: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the current versions whose tracked values differ in the incoming snapshot."""
    return PRICE_SCD2.changed(
        current_rows(spark, folder), _read_incoming_snapshot(spark, folder, at)
    )


def missing_keys_anti_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current versions whose car is missing from the source table."""
    cars_df = rename_to_warehouse_columns(read_table(spark, folder, "cars"))
    return PRICE_SCD2.missing(current_rows(spark, folder), cars_df)


def new_or_changed_join(
    spark: SparkSession, folder: str, at: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the incoming rows that are new or differ from their current version."""
    return PRICE_SCD2.new_or_changed(
        _read_incoming_snapshot(spark, folder, at), current_rows(spark, folder)
    )


def scd2_close_changed(
    spark: SparkSession, folder: str, at: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the versions that the load closes because their tracked values changed."""
    return scd2.close_versions(
        changed_keys_join(spark, folder, at), dates.timestamp_ntz_literal(at)
    )


def scd2_close_missing(
    spark: SparkSession, folder: str, at: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the versions that the load closes because their car is missing from the source."""
    return scd2.close_versions(
        missing_keys_anti_join(spark, folder), dates.timestamp_ntz_literal(at)
    )


def scd2_open_versions(
    spark: SparkSession, folder: str, at: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the versions that the load opens for new, changed and reappearing cars."""
    return scd2.open_versions(
        new_or_changed_join(spark, folder, at), dates.timestamp_ntz_literal(at)
    )


def surrogate_keys(
    spark: SparkSession, folder: str, at: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the surrogate keys assigned to the newly opened versions."""
    new_versions_df = new_or_changed_join(spark, folder, at).withColumn(
        "sk", lit(None).cast("bigint")
    )
    return _with_surrogate_keys(spark, folder, new_versions_df).select(
        "sk", PRICE_SCD2.key
    )


def scd2_merge(
    spark: SparkSession, folder: str, at: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the full history after the SCD2 merge, without validating or writing anything."""
    current_df = current_rows(spark, folder)
    incoming_df = _read_incoming_snapshot(spark, folder, at)
    merged_df = PRICE_SCD2.merge(
        current_df, incoming_df, dates.timestamp_ntz_literal(at)
    )
    closed_df = read_table(spark, folder, "fact_cars").filter(~col("is_current"))
    return closed_df.unionByName(_with_surrogate_keys(spark, folder, merged_df))


# Operational table changes


def delete_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cars with only the pending deletes applied."""
    cars_df, changes_df = read_tables(spark, folder, "cars", "car_changes")
    return edits.delete_by_key(
        cars_df, "id", car_table.filter_valid_changes(changes_df, car_table.DELETE)
    )


def update_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cars with only the pending price updates applied."""
    cars_df, changes_df = read_tables(spark, folder, "cars", "car_changes")
    return edits.update_by_key(
        cars_df, "id", car_table.get_price_updates(changes_df), "edit"
    )


# Reporting


def fact_dim_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each version's price to its car's label columns from the dimension."""
    versions_df, dimension_df = read_tables(spark, folder, "fact_cars", "dim_cars")
    joined_df = dynamics.join_car_attributes_skewed(
        versions_df, dimension_df, dynamics.CAR_LABEL_COLUMNS
    )
    return joined_df.select(
        "sk", "car_sk", *dynamics.CAR_LABEL_COLUMNS, "price_rub", "effective_from"
    )


def month_trunc(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report month of each version."""
    month = dates.month_start("effective_from").alias("month")
    return read_table(spark, folder, "fact_cars").select("sk", "effective_from", month)


def monthly_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean, min and max prices per car and month, including cars not in the dimension."""
    totals_df = dynamics.aggregate_monthly_prices(
        read_table(spark, folder, "fact_cars")
    )
    return totals_df.select(*dynamics.CAR_MONTH_KEYS, *dynamics.price_stat_columns())


def monthly_price_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price range per car and month."""
    totals_df = dynamics.aggregate_monthly_prices(
        read_table(spark, folder, "fact_cars")
    )
    return totals_df.select(*dynamics.CAR_MONTH_KEYS, dynamics.price_range())


def report_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report with a ``line_no`` column, so its order can be restored after a write."""
    report_df = dynamics.monthly_report(
        *read_tables(spark, folder, "fact_cars", "dim_cars")
    )
    return with_row_number(report_df, dynamics.CAR_MONTH_KEYS, "line_no").drop("car_sk")
