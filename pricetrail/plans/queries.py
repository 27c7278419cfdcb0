"""Named analytical queries over a folder of landed tables."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators import constraints, sampling
from pricetrail.plans import (
    dynamics,
    estimates,
    history,
    listings,
    naming,
    pricing,
    quality,
    rates,
    snapshots,
    stock,
)
from pricetrail.plans.pricing import ExchangeRateLookup
from pricetrail.schemas import SNAPSHOT
from pricetrail.sources.bucket import get_latest_file_rows
from pricetrail.sources.tables import read_daily_rates, read_table, read_tables


def _read_warehouse_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "fact_cars", "dim_cars")


def _load_rate_lookup(spark: SparkSession, folder: str) -> ExchangeRateLookup:
    return ExchangeRateLookup(read_daily_rates(spark, folder))


def _read_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return get_latest_file_rows(
        *read_tables(spark, folder, "snapshot_files", "snapshot_rows")
    )


# Exchange rates and currency conversion


def currency_codes(spark: SparkSession, folder: str) -> DataFrame:
    """List the currencies quoted, added and dropped on each date."""
    return rates.currency_codes(read_daily_rates(spark, folder))


def convert_price(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each snapshot price to roubles at the rate effective on its business date."""
    priced_rows = _load_rate_lookup(spark, folder).price(
        read_table(spark, folder, "snapshot_rows")
    )
    listing_columns = "source_filename", "id", "currency", "price"
    return priced_rows.select(*listing_columns, "rate_date", "ex_rate", "rub")


def rate_by_date_join(spark: SparkSession, folder: str) -> DataFrame:
    """Compute snapshot totals, joining rates on the exact business date."""
    rows = read_table(spark, folder, "snapshot_rows")
    return pricing.value_at_business_date(rows, read_daily_rates(spark, folder))


def rate_asof_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archived rates effective on each calendar day."""
    return rates.daily_effective_rates(
        ExchangeRateLookup(read_table(spark, folder, "rate_archive"))
    )


def rate_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find archived rates that were revised by later rate documents."""
    archive, versions = read_tables(spark, folder, "rate_archive", "fact_cars")
    return rates.rate_revisions(archive, read_daily_rates(spark, folder), versions)


def rate_monthly_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly exchange rate volatility per currency."""
    return rates.monthly_volatility(read_table(spark, folder, "rate_archive"))


def cross_currency_prices(
    spark: SparkSession, folder: str, currency: str = "USD"
) -> DataFrame:
    """Convert the full price history to the given reporting currency."""
    versions, archive = read_tables(spark, folder, "fact_cars", "rate_archive")
    return pricing.convert_to_reporting_currency(
        versions, ExchangeRateLookup(archive), currency
    )


# Monthly price report and variants


def price_dynamics(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly price report, also registered as the view ``car_price_dynamics``."""
    return dynamics.register_view(*_read_warehouse_tables(spark, folder))


def price_dynamics_by_mark(
    spark: SparkSession, folder: str, mark: str = "Orvane"
) -> DataFrame:
    """Return the monthly price report filtered by make."""
    return dynamics.price_dynamics_by_labels(
        *_read_warehouse_tables(spark, folder), mark=mark
    )


def price_dynamics_by_model(
    spark: SparkSession, folder: str, model: str = "Tilvara"
) -> DataFrame:
    """Return the monthly price report filtered by model name, across all makes."""
    return dynamics.price_dynamics_by_labels(
        *_read_warehouse_tables(spark, folder), model=model
    )


def price_dynamics_by_year(
    spark: SparkSession, folder: str, year: int = 2022
) -> DataFrame:
    """Return the monthly price report filtered by year of manufacture."""
    return dynamics.price_dynamics_by_labels(
        *_read_warehouse_tables(spark, folder), year_of_manufacture=year
    )


def price_dynamics_by_all(
    spark: SparkSession,
    folder: str,
    mark: str = "Orvane",
    model: str = "Tilvara",
    year: int = 2022,
) -> DataFrame:
    """Return the monthly price report filtered by make, model and year."""
    tables = _read_warehouse_tables(spark, folder)
    return dynamics.price_dynamics_by_labels(
        *tables, mark=mark, model=model, year_of_manufacture=year
    )


def price_dynamics_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly price metrics over a cube of make, model and year."""
    return dynamics.price_dynamics_cube(*_read_warehouse_tables(spark, folder))


def month_over_month_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each car's monthly opening and closing prices with the previous month."""
    return dynamics.month_over_month(read_table(spark, folder, "fact_cars"))


def time_weighted_monthly_price(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time-weighted average price per car and month."""
    return dynamics.time_weighted_prices(read_table(spark, folder, "fact_cars"))


def rolling_model_price(spark: SparkSession, folder: str, days: int = 28) -> DataFrame:
    """Compute a daily price series per model, smoothed over a rolling window."""
    return dynamics.rolling_model_prices(*_read_warehouse_tables(spark, folder), days)


# SCD2 price history


def history_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price history as a feed of change events."""
    return history.change_feed(read_table(spark, folder, "fact_cars"))


def load_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct the log of past loads from the price history."""
    return history.load_lineage(read_table(spark, folder, "fact_cars"))


def top_price_cuts(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the largest seller price cuts per make and month."""
    return history.top_price_cuts(*_read_warehouse_tables(spark, folder), count)


def price_change_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute monthly rouble price changes to seller repricing and exchange rate movements."""
    return history.price_change_attribution(read_table(spark, folder, "fact_cars"))


# Stock and listings


def current_price_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price list of cars currently on sale."""
    return stock.current_price_list(*_read_warehouse_tables(spark, folder))


def price_as_of(
    spark: SparkSession, folder: str, at: datetime = datetime(2024, 1, 15, 12)
) -> DataFrame:
    """Return the price list as of the given timestamp."""
    return stock.price_list_at(*_read_warehouse_tables(spark, folder), at)


def daily_stock_value(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily stock count and value per make."""
    return stock.daily_stock_value(*_read_warehouse_tables(spark, folder))


def currency_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the current stock value by currency."""
    return stock.currency_exposure(
        *read_tables(spark, folder, "fact_cars", "rate_archive")
    )


def comparable_cars(spark: SparkSession, folder: str, count: int = 3) -> DataFrame:
    """Find the comparable cars closest in price to each car on sale."""
    return stock.comparable_cars(*_read_warehouse_tables(spark, folder), count)


def sample_n(spark: SparkSession, folder: str, n: int = 10, seed: int = 1) -> DataFrame:
    """Return a deterministic sample of exactly ``n`` cars."""
    return sampling.sample_n(read_table(spark, folder, "cars"), "id", n, seed)


def listing_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each car's continuous listing periods."""
    return listings.listing_periods(read_table(spark, folder, "fact_cars"))


def listing_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of listings that last a given number of days, per make."""
    return listings.listing_survival(*_read_warehouse_tables(spark, folder))


def depreciation_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate annual price retention per model."""
    return listings.depreciation_by_age(*_read_warehouse_tables(spark, folder))


def relisting_chains(
    spark: SparkSession, folder: str, max_gap_days: int = 14
) -> DataFrame:
    """Link the ids under which the same car was delisted and relisted."""
    return listings.relisting_chains(
        *_read_warehouse_tables(spark, folder), max_gap_days
    )


# Snapshots


def file_listing(spark: SparkSession, folder: str) -> DataFrame:
    """List the bucket's files with their row and car counts."""
    return snapshots.file_listing(
        *read_tables(spark, folder, "snapshot_files", "snapshot_rows")
    )


def run_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Build the run calendar, showing days with missing or late snapshots."""
    return snapshots.run_calendar(read_table(spark, folder, "snapshot_files"))


def snapshot_admission(spark: SparkSession, folder: str) -> DataFrame:
    """Validate snapshots in arrival order and report which the warehouse would accept."""
    files, rows = read_tables(spark, folder, "snapshot_files", "snapshot_rows")
    last_loaded = history.high_water_mark(
        read_table(spark, folder, "fact_cars")
    ).scalar()
    return snapshots.file_validation_report(
        files, rows, _load_rate_lookup(spark, folder), last_loaded
    )


def snapshot_change_set(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the per-car changes from loading the latest snapshot."""
    priced_rows = _load_rate_lookup(spark, folder).price(
        _read_latest_snapshot(spark, folder)
    )
    return snapshots.preview_changes(
        priced_rows, read_table(spark, folder, "fact_cars")
    )


def snapshot_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Compute car churn between consecutive snapshots."""
    return snapshots.snapshot_churn(read_table(spark, folder, "snapshot_rows"))


# Data quality


def not_null_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls per snapshot and column."""
    rows = read_table(spark, folder, "snapshot_rows")
    return constraints.count_nulls(rows, ["source_filename"], SNAPSHOT.names)


def primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate primary keys in the snapshots, the catalogue and the warehouse."""
    primary_keys = {
        "snapshot_rows": ("id", "source_filename"),
        "car_catalog": ("id",),
        "dim_cars": ("car_sk",),
        "fact_cars": ("sk",),
    }
    return quality.primary_key_violations(
        {
            name: quality.UniqueKey(
                read_table(spark, folder, name), *primary_keys[name]
            )
            for name in primary_keys
        }
    )


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find versions and change records that reference a nonexistent car."""
    tables = read_tables(spark, folder, "fact_cars", "dim_cars", "car_changes", "cars")
    return quality.foreign_key_violations(*tables)


def history_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check the history for overlaps, invalid intervals, and incorrect flags or rouble prices."""
    return history.integrity_violations(read_table(spark, folder, "fact_cars"))


def dim_attribute_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find attribute changes that are not reflected in the dimension table."""
    return quality.attribute_drift(
        *read_tables(spark, folder, "snapshot_rows", "dim_cars")
    )


def source_warehouse_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile control totals across the source table, latest snapshot and warehouse."""
    cars, versions = read_tables(spark, folder, "cars", "fact_cars")
    return quality.reconcile_stages(
        cars, _read_latest_snapshot(spark, folder), versions
    )


def price_outliers(
    spark: SparkSession, folder: str, factor: Decimal = Decimal(4)
) -> DataFrame:
    """Find versions whose price is an outlier relative to their model's median."""
    return quality.price_outliers(*_read_warehouse_tables(spark, folder), factor)


def catalog_match(spark: SparkSession, folder: str) -> DataFrame:
    """Report how closely each car on sale matches the catalogue."""
    return naming.match_catalog(*read_tables(spark, folder, "cars", "car_catalog"))


def model_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Map misspelt model names to their canonical spelling."""
    return naming.model_name_clusters(read_table(spark, folder, "snapshot_rows"))


# Approximate aggregations


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate price quantiles per make and month."""
    return estimates.price_quantiles(*_read_warehouse_tables(spark, folder))


def approx_distinct_cars(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct cars listed per make and month, with totals."""
    return estimates.estimate_distinct_cars(read_table(spark, folder, "snapshot_rows"))


def approx_frequent_models(
    spark: SparkSession, folder: str, least_share: Decimal = Decimal("0.01")
) -> DataFrame:
    """Find the most frequent models in the snapshots."""
    return estimates.frequent_models(
        read_table(spark, folder, "snapshot_rows"), least_share
    )


def approx_snapshot_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the overlap between each pair of snapshots."""
    return estimates.estimate_snapshot_overlap(
        read_table(spark, folder, "snapshot_rows")
    )
