"""Exchange rate reports.

Rates have one row per date and currency, so window sizes here are bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    lag,
    lit,
    log,
    map_from_entries,
    map_keys,
    max_by,
    min_by,
    size,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from pricetrail.functions.dates import business_date, month_start
from pricetrail.functions.money import safe_divide
from pricetrail.operators.timeline import calendar_window
from pricetrail.plans.pricing import ExchangeRateLookup


def rate_maps(rates: DataFrame) -> DataFrame:
    """Return one row per ``rate_date`` with a ``rates`` map from currency to roubles per unit."""
    entries = sort_array(collect_list(struct("currency", "unit_rate")))
    return rates.groupBy("rate_date").agg(map_from_entries(entries).alias("rates"))


def currency_codes(rates: DataFrame) -> DataFrame:
    """List the currencies quoted per date, and those added or dropped since the previous date."""
    codes_by_date = rate_maps(rates).select("rate_date", map_keys("rates").alias("now"))
    previous_codes = coalesce(lag("now").over(calendar_window("rate_date")), "now")
    return codes_by_date.withColumn("before", previous_codes).select(
        "rate_date",
        size("now").cast("bigint").alias("n_codes"),
        array_join("now", ",").alias("codes"),
        array_join(array_except("now", "before"), ",").alias("added"),
        array_join(array_except("before", "now"), ",").alias("dropped"),
    )


def daily_effective_rates(rate_lookup: ExchangeRateLookup) -> DataFrame:
    """Return the rates effective on each calendar day, with their age in days."""
    calendar_date = col("calendar_date")
    calendar = rate_lookup.calendar().select(col("day").alias("calendar_date"))
    return (
        rate_lookup.with_rate_date(calendar, calendar_date)
        .join(rate_lookup.rates, "rate_date")
        .select(
            calendar_date,
            "currency",
            "rate_date",
            "unit_rate",
            (col("rate_date") < business_date(calendar_date)).alias("is_fallback"),
            datediff(calendar_date, "rate_date").alias("age_days"),
        )
    )


def rate_revisions(
    archived_rates: DataFrame, fetched_rates: DataFrame, history: DataFrame
) -> DataFrame:
    """Find archived rates that the bank has since revised.

    ``n_versions`` counts the versions in that currency that took effect on that business date.
    """
    join_keys = ["rate_date", "currency"]
    old_rate = col("old_rate")
    new_rate = col("new_rate")
    date_window = Window.partitionBy("rate_date")
    date_in_both = (count(old_rate).over(date_window) > 0) & (
        count(new_rate).over(date_window) > 0
    )
    revised_rates = (
        archived_rates.select(*join_keys, col("unit_rate").alias("old_rate"))
        .join(
            fetched_rates.select(*join_keys, col("unit_rate").alias("new_rate")),
            join_keys,
            "full",
        )
        .withColumn("date_in_both", date_in_both)
        .filter(col("date_in_both") & ~old_rate.eqNullSafe(new_rate))
    )
    version_counts = history.groupBy(
        business_date("effective_from").alias("rate_date"),
        col("currency_code_foreign").alias("currency"),
    ).count()
    revision_type = (
        when(old_rate.isNull(), "added")
        .when(new_rate.isNull(), "dropped")
        .otherwise("changed")
    )
    return revised_rates.join(version_counts, join_keys, "left").select(
        *join_keys,
        old_rate,
        new_rate,
        revision_type.alias("revision"),
        coalesce("count", lit(0)).alias("n_versions"),
    )


def monthly_volatility(rates: DataFrame) -> DataFrame:
    """Compute each rate's monthly open, close, min, max and standard deviation of log returns."""
    rate = col("unit_rate")
    previous_rate = lag(rate).over(Window.partitionBy("currency").orderBy("rate_date"))
    return (
        rates.filter(rate > 0)
        .withColumn("move", log(safe_divide(rate, previous_rate)))
        .groupBy("currency", month_start("rate_date").alias("month"))
        .agg(
            count("*").alias("n_quotes"),
            min_by(rate, "rate_date").alias("open_rate"),
            max_by(rate, "rate_date").alias("close_rate"),
            F.min(rate).alias("min_rate"),
            F.max(rate).alias("max_rate"),
            stddev_samp("move").alias("volatility"),
        )
    )
