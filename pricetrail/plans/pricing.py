"""Currency conversion to roubles using as-of exchange rates."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    when,
)

from pricetrail.functions.dates import business_date
from pricetrail.functions.money import safe_divide, to_roubles, total_to_roubles
from pricetrail.functions.nulls import all_not_null
from pricetrail.operators.joins import lookup_join
from pricetrail.operators.sizing import fits_broadcast
from pricetrail.schemas import DATE, PRICE_TOTAL, columns
from pricetrail.sources.literal import literal_dataframe
from pricetrail.sources.scratch import reliable_checkpoint


class ExchangeRateLookup:
    """As-of lookup over daily exchange rate sets, with one row per ``rate_date`` and ``currency``.

    The effective rate set for a date is the latest on or before it. There is no per-currency
    fallback: a currency missing from that set has no rate, even if an older set quotes it.

    The as-of search runs once, on the dates alone, to build a calendar. A large table is then
    priced with two equi-joins, without a shuffle if the rates are small enough to broadcast.
    """

    def __init__(self, rates: DataFrame) -> None:
        self.rates = reliable_checkpoint(
            rates.select("rate_date", "currency", "unit_rate")
        )
        n_rows, text_bytes, dates = self.rates.agg(
            count("*"), F.sum(octet_length("currency")), collect_set("rate_date")
        ).first()
        self._dates = sorted(dates)
        n_days = (max(dates) - min(dates)).days + 1 if dates else 0
        self._small = fits_broadcast(
            rates.sparkSession, 3 * n_rows + 2 * n_days, text_bytes or 0
        )

    def date_in_force(self, as_of_date: date) -> date | None:
        """Return the latest rate date on or before ``as_of_date``."""
        return max(
            (rate_date for rate_date in self._dates if rate_date <= as_of_date),
            default=None,
        )

    def calendar(self) -> DataFrame:
        """Map each ``day`` from the first rate date to the last to its effective ``rate_date``."""
        end_dates = [
            next_date - timedelta(days=1) for next_date in self._dates[1:]
        ] + self._dates[-1:]
        intervals = list(zip(self._dates, end_dates, strict=True))
        intervals_df = literal_dataframe(
            self.rates.sparkSession, columns(rate_date=DATE, until=DATE), intervals
        )
        return intervals_df.select(
            explode(sequence("rate_date", "until")).alias("day"), "rate_date"
        )

    def with_rate_date(self, df: DataFrame, as_of: Column) -> DataFrame:
        """Add the ``rate_date`` effective on the business date of ``as_of``, or null if none."""
        max_rate_date = lit(max(self._dates, default=None)).cast(DATE)
        calendar = self.calendar().withColumnRenamed("day", "_day")
        keyed = df.withColumn(
            "_day", when(as_of.isNotNull(), least(business_date(as_of), max_rate_date))
        )
        return lookup_join(keyed, calendar, ["_day"], "left", self._small).drop("_day")

    def with_rate(
        self, df: DataFrame, as_of: Column, currency: Column, output_col: str
    ) -> DataFrame:
        """Add the effective ``rate_date`` and its rate for ``currency`` as ``output_col``."""
        rates = self.rates.toDF("rate_date", "_currency", output_col)
        keyed = self.with_rate_date(df.withColumn("_currency", currency), as_of)
        joined = lookup_join(
            keyed, rates, ["rate_date", "_currency"], "left", self._small
        )
        return joined.select(*df.columns, "rate_date", output_col)

    def price(self, df: DataFrame, as_of_date: date | None = None) -> DataFrame:
        """Add ``rate_date``, ``ex_rate`` and the rouble price ``rub`` to snapshot rows.

        Each row is priced as of its collection date, unless ``as_of_date`` overrides it.
        Rows that cannot be priced are kept with a null ``rub``.
        """
        as_of = col("collected_at") if as_of_date is None else lit(as_of_date)
        with_rates = self.with_rate(df, as_of, col("currency"), "ex_rate")
        return with_rates.withColumn("rub", to_roubles(col("price"), col("ex_rate")))


def get_currency_quotes(rates: DataFrame, currency: str) -> DataFrame:
    """Return a currency's ``quoted_value`` by date, in roubles per ``nominal`` units."""
    quotes = rates.filter(
        (col("currency") == currency) & col("quoted_value").isNotNull()
    )
    return quotes.select("rate_date", "nominal", "quoted_value")


def get_quote_on_date(
    rates: DataFrame, currency: str, quote_date: date
) -> Decimal | None:
    """Return a currency's quote on the exact business date of ``quote_date``, without fallback."""
    rates_on_date = rates.filter(col("rate_date") == business_date(lit(quote_date)))
    quote = get_currency_quotes(rates_on_date, currency).first()
    return quote.quoted_value if quote else None


def value_at_business_date(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Sum snapshot prices per business date and currency, converted at that exact date's rate.

    There is no fallback, so a null ``unit_rate`` shows where a load had to use older rates.
    """
    totals = (
        df.filter(all_not_null("collected_at", "currency"))
        .groupBy(business_date("collected_at").alias("business_date"), "currency")
        .agg(
            count("*").alias("n_rows"),
            F.sum("price").cast(PRICE_TOTAL).alias("total_foreign"),
        )
    )
    daily_rates = rates.select(
        col("rate_date").alias("business_date"), "currency", "unit_rate"
    )
    return totals.join(daily_rates, ["business_date", "currency"], "left").select(
        "business_date",
        "currency",
        "unit_rate",
        "n_rows",
        "total_foreign",
        total_to_roubles(col("total_foreign"), col("unit_rate")).alias("total_rub"),
    )


def convert_to_reporting_currency(
    history: DataFrame, rate_lookup: ExchangeRateLookup, currency: str
) -> DataFrame:
    """Convert each version's rouble price to ``currency`` at the rate as of ``effective_from``."""
    with_rates = rate_lookup.with_rate(
        history, col("effective_from"), lit(currency), "target_rate"
    )
    target_price = safe_divide(col("price_rub"), col("target_rate")).alias(
        "target_price"
    )
    return with_rates.select(
        "sk", "car_sk", "price_rub", "rate_date", "target_rate", target_price
    )
