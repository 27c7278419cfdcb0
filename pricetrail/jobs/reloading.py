"""Full-refresh jobs that overwrite tables from semicolon-delimited CSV, without history."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pricetrail.functions.money import to_roubles
from pricetrail.jobs.outcome import JobResult
from pricetrail.jobs.rate_archive import open_rates
from pricetrail.plans.pricing import get_quote_on_date
from pricetrail.schemas import CATALOG, PRICE_LIST, QUOTE, RAW_LINES, ROUBLES, columns
from pricetrail.sources.delimited import (
    drop_header_lines,
    parse_lines,
    read_csv,
    read_data_lines,
)
from pricetrail.sources.scratch import reliable_checkpoint
from pricetrail.sources.store import VersionedStore

SEPARATOR = ";"
LIST_CURRENCY = "USD"
CATALOG_TABLE = "car_catalog"
PRICES_TABLE = "price_list"
SET_ASIDE_TABLE = "malformed_lines"
CONVERTED_LIST_SCHEMA = columns(PRICE_LIST[:-1], price=ROUBLES)


def reload_catalog(spark: SparkSession, catalog: str, target: str) -> JobResult:
    """Overwrite the catalogue table with the contents of the catalogue file."""
    store = VersionedStore(spark, target)
    store.replace(CATALOG_TABLE, read_csv(spark, [catalog], CATALOG, SEPARATOR))
    store.publish()
    return JobResult([catalog]).reported("catalogue reload")


def reload_price_list(
    spark: SparkSession, price_list: str, rates: str, target: str, run_date: date
) -> JobResult:
    """Convert the USD price list at the run date's exchange rate and overwrite the stored table.

    ``price_list`` points to CSV files or a ``.parquet`` table of their numbered lines. Unparseable
    lines are quarantined in ``malformed_lines``. Nothing is written if there is no USD rate for
    exactly ``run_date``.
    """
    rate = get_quote_on_date(open_rates(spark, rates), LIST_CURRENCY, run_date)
    if rate is None:
        return JobResult(refused={price_list: "no_rate"}).reported("price list reload")
    if price_list.endswith(".parquet"):
        lines_df = drop_header_lines(spark.read.schema(RAW_LINES).parquet(price_list))
    else:
        lines_df = read_data_lines(spark, price_list)
    parsed_df = reliable_checkpoint(parse_lines(lines_df, PRICE_LIST, SEPARATOR))
    is_malformed = col("status") == "malformed"

    store = VersionedStore(spark, target)
    store.replace(
        PRICES_TABLE, convert_at_fixed_rate(parsed_df.filter(~is_malformed), rate)
    )
    store.replace(
        SET_ASIDE_TABLE, parsed_df.filter(is_malformed).select("file_name", "line_text")
    )
    store.publish()
    metrics = {
        "rate": float(rate),
        SET_ASIDE_TABLE: store.read(SET_ASIDE_TABLE).count(),
    }
    return JobResult([price_list], figures=metrics).reported("price list reload")


def convert_at_fixed_rate(price_list: DataFrame, rate: Decimal) -> DataFrame:
    """Convert the parsed price list from USD to roubles at the given rate."""
    price = to_roubles(col("price_usd"), lit(rate).cast(QUOTE))
    return price_list.withColumn("price", price).select(*CONVERTED_LIST_SCHEMA.names)
