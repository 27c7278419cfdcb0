"""Forecast of next month's rouble price level for each car model.

A model's monthly price level is the geometric mean of the time-weighted prices of its listed cars.
Most of next month's cars are already listed, so the baseline forecast is the current inventory
valued at current exchange rates. The forecast is backtested from the same day of every earlier
month, and the backtest errors determine the bias correction and the prediction interval.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    hypot,
    least,
    lit,
    log,
    make_ym_interval,
    months_between,
    percentile,
    sequence,
    sqrt,
    to_date,
    transform,
    trunc,
)

from pricetrail.functions.dates import month_start
from pricetrail.operators.aggregates import latest_per_key
from pricetrail.operators.joins import auto_broadcast_lookup_join
from pricetrail.operators.scd2 import in_force
from pricetrail.plans.dynamics import (
    latest_effective_from,
    time_weighted_prices,
    join_car_attributes,
)
from pricetrail.plans.history import ASKING_PRICE_COLUMNS, VERSION_ORDER
from pricetrail.plans.pricing import ExchangeRateLookup
from pricetrail.plans.rates import monthly_volatility
from pricetrail.schemas import DOUBLE, INT, TIMESTAMP, columns
from pricetrail.sources.literal import literal_dataframe
from pricetrail.sources.scratch import reliable_checkpoint

_MODEL_KEY = ["mark", "model"]
_CURRENCY_COLUMN = "currency_code_foreign"
_QUOTES_PER_MONTH = 21

# Inventory turnover affects a price level less as the car count grows. Each count starts a new class.
_SIZE_CLASSES = (2, 5, 20, 200)
_ERRORS_SCHEMA = columns(size_class=INT, correction=DOUBLE, below=DOUBLE, above=DOUBLE)


def forecast_model_prices(
    history: DataFrame, dimension: DataFrame, rates: DataFrame, coverage: float = 0.8
) -> DataFrame:
    """Return one forecast row per model with cars on sale at the end of the history.

    ``current_price`` is the price level at the latest exchange rates and ``forecast_price`` is the
    forecast for ``month``. ``low_price`` and ``high_price`` bound a prediction interval with
    probability ``coverage``, whose width depends on the model's car count and currency volatility.
    """
    as_of = latest_effective_from(history)
    known_rates = rates.filter(col("rate_date") <= to_date(as_of))
    forecast_inputs = reliable_checkpoint(
        _build_forecast_inputs(history, dimension, known_rates, as_of)
    )
    actuals = _monthly_log_levels(history, dimension).filter(
        col("month") < month_start(as_of)
    )
    errors = _summarize_backtest_errors(
        forecast_inputs.join(actuals, [*_MODEL_KEY, "month"]), coverage
    )

    # An exchange rate move affects all cars in that currency, so a short backtest understates the risk.
    rate_margin = col("rate_risk") * NormalDist().inv_cdf((1 + coverage) / 2)
    forecast_level = col("stock_level") + col("correction")
    return (
        forecast_inputs.filter(col("month") > as_of)
        .join(errors, "size_class", "left")
        .fillna(0.0)
        .select(
            *_MODEL_KEY,
            "month",
            "n_cars",
            exp("stock_level").alias("current_price"),
            exp(forecast_level).alias("forecast_price"),
            exp(forecast_level - hypot("below", rate_margin)).alias("low_price"),
            exp(forecast_level + hypot("above", rate_margin)).alias("high_price"),
        )
    )


def _summarize_backtest_errors(backtests: DataFrame, coverage: float) -> DataFrame:
    """Compute the median log error and the lower and upper interval margins per size class.

    A class with no backtest data falls back to the errors of the next smaller class.
    """
    probabilities = [(1 - coverage) / 2, 0.5, (1 + coverage) / 2]
    # Rounding to three decimals lowers cardinality, limiting the exact percentile's memory use.
    error = F.round(col("level") - col("stock_level"), 3)
    quantiles_by_class = dict(
        backtests.groupBy("size_class").agg(percentile(error, probabilities)).collect()
    )
    rows, quantiles = [], [0.0] * len(probabilities)
    for size_class in range(len(_SIZE_CLASSES) + 1):
        low, median, high = quantiles = quantiles_by_class.get(size_class, quantiles)
        rows.append((size_class, median, median - low, high - median))
    return literal_dataframe(backtests.sparkSession, _ERRORS_SCHEMA, rows)


def _build_forecast_inputs(
    history: DataFrame, dimension: DataFrame, rates: DataFrame, as_of: Column
) -> DataFrame:
    """Compute the prior month's inventory log price level and currency risk per model and ``month``."""

    def months_since(timestamp: Column | str) -> Column:
        return months_between(
            trunc(to_date(as_of), "month"), trunc(to_date(timestamp), "month")
        )

    bounds = (least("effective_to", as_of), "effective_from")
    month_offsets = sequence(*(months_since(bound).cast(INT) for bound in bounds))
    origins = transform(
        month_offsets, lambda offset: as_of - make_ym_interval(months=offset)
    )
    observations = history.withColumn("origin", explode(F.filter(origins, in_force)))
    inventory = latest_per_key(
        observations,
        ["car_sk", "origin"],
        VERSION_ORDER,
        [*ASKING_PRICE_COLUMNS, "ex_rate"],
    )

    rate_lookup = ExchangeRateLookup(rates)
    currency = col(_CURRENCY_COLUMN)
    currency_risks = (
        monthly_volatility(rate_lookup.rates)
        .groupBy(col("currency").alias(_CURRENCY_COLUMN))
        .agg(sqrt(avg(F.pow("volatility", 2)) * _QUOTES_PER_MONTH).alias("rate_risk"))
    )
    price_rub = (col("price_foreign") * coalesce("latest_rate", "ex_rate")).cast(
        "double"
    )
    next_month = (
        add_months(trunc(to_date("origin"), "month"), 1).cast(TIMESTAMP).alias("month")
    )
    with_rates = rate_lookup.with_rate(
        inventory, col("origin"), currency, "latest_rate"
    ).filter(price_rub > 0)
    return (
        auto_broadcast_lookup_join(
            join_car_attributes(with_rates, dimension, _MODEL_KEY),
            reliable_checkpoint(currency_risks),
            [_CURRENCY_COLUMN],
            "left",
        )
        .groupBy(*_MODEL_KEY, next_month)
        .agg(
            count("*").alias("n_cars"),
            avg(log(price_rub)).alias("stock_level"),
            avg(coalesce("rate_risk", lit(0.0))).alias("rate_risk"),
        )
        .withColumn(
            "size_class", sum((col("n_cars") >= n).cast(INT) for n in _SIZE_CLASSES)
        )
    )


def _monthly_log_levels(history: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute the actual log price level per model and month."""
    prices = time_weighted_prices(history).filter(col("weighted_price") > 0)
    per_model = join_car_attributes(prices, dimension, _MODEL_KEY).groupBy(
        *_MODEL_KEY, "month"
    )
    return per_model.agg(avg(log("weighted_price")).alias("level"))
