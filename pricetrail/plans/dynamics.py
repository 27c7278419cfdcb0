"""The monthly price report and its variations.

Versions are pre-aggregated to one row per car and month before joining the dimension. This keeps
makes and models out of the large shuffle and avoids join skew from cars with many versions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    lag,
    least,
    sequence,
    struct,
    to_date,
    trunc,
    unix_date,
    when,
)

from pricetrail.functions.dates import days_between, timestamp_ntz_literal, month_start
from pricetrail.functions.money import mean_from_sum, safe_divide
from pricetrail.operators.joins import lookup_join
from pricetrail.operators.sizing import is_broadcastable
from pricetrail.schemas import TIMESTAMP

VIEW_NAME = "car_price_dynamics"
CAR_LABEL_COLUMNS = ("mark", "model", "year_of_manufacture")
CAR_MONTH_KEYS = ("car_sk", "month")


def partial_price_aggregates(price_col: str) -> list[Column]:
    """Return partial aggregates of ``price_col``, mergeable by :func:`merge_price_aggregates`."""
    return [
        count("*").alias("n_prices"),
        F.sum(price_col).alias("total_price"),
        F.min(price_col).alias("min_price"),
        F.max(price_col).alias("max_price"),
    ]


def merge_price_aggregates() -> list[Column]:
    """Return aggregates that merge the results of :func:`partial_price_aggregates`."""
    return [
        F.sum("n_prices").alias("n_prices"),
        F.sum("total_price").alias("total_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    ]


def price_stat_columns() -> list[Column]:
    """Return mean, min and max price columns derived from :func:`partial_price_aggregates`."""
    avg_price = mean_from_sum(col("total_price"), col("n_prices")).alias("avg_price")
    return [avg_price, col("min_price"), col("max_price")]


def price_range() -> Column:
    """Return the maximum price minus the minimum price."""
    return (col("max_price") - col("min_price")).alias("price_range")


def join_car_attributes(
    df: DataFrame, dimension: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Join car attributes to a DataFrame pre-aggregated to a few rows per car.

    Rows with no matching car in the dimension are dropped.
    """
    return df.join(dimension.select("car_sk", *attributes), "car_sk")


def join_car_attributes_skewed(
    df: DataFrame, dimension: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Skew-tolerant :func:`join_car_attributes` for stored or materialized DataFrames."""
    return lookup_join(df, dimension.select("car_sk", *attributes), ["car_sk"])


def aggregate_monthly_prices(history: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute :func:`partial_price_aggregates` per car and version start month."""
    month = month_start("effective_from").alias("month")
    return history.groupBy("car_sk", month).agg(
        *partial_price_aggregates("price_rub"), *extra_aggs
    )


def report_columns() -> list[Column | str]:
    """Return the report columns for :func:`aggregate_monthly_prices` joined to car labels."""
    return ["car_sk", *CAR_LABEL_COLUMNS, "month", *price_stat_columns(), price_range()]


def monthly_report(history: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum rouble price per car and month.

    Each version counts once, in its start month, regardless of its duration.
    """
    return join_car_attributes(
        aggregate_monthly_prices(history), dimension, CAR_LABEL_COLUMNS
    ).select(*report_columns())


def price_dynamics(history: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the analyst-facing report, sorted by car and month.

    The surrogate key is dropped, so cars with the same labels are indistinguishable.
    """
    return monthly_report(history, dimension).orderBy(*CAR_MONTH_KEYS).drop("car_sk")


def register_view(history: DataFrame, dimension: DataFrame) -> DataFrame:
    """Register :func:`price_dynamics` as a temp view. Filters push down to the dimension scan."""
    price_dynamics(history, dimension).createOrReplaceTempView(VIEW_NAME)
    return history.sparkSession.table(VIEW_NAME)


def price_dynamics_by_labels(
    history: DataFrame, dimension: DataFrame, **labels: str | int
) -> DataFrame:
    """Return the report filtered by ``mark``, ``model`` or ``year_of_manufacture``.

    If the matching keys are small enough to broadcast, other cars are dropped before the shuffle.
    """
    for column, value in labels.items():
        dimension = dimension.filter(col(column) == value)
    keys = dimension.select("car_sk")
    if is_broadcastable(keys):
        history = history.join(broadcast(keys), "car_sk", "left_semi")
    return monthly_report(history, dimension).drop("car_sk")


def price_dynamics_cube(history: DataFrame, dimension: DataFrame) -> DataFrame:
    """Aggregate monthly prices for every subset of make, model and year; null means all values.

    Each car has one set of labels, so car counts are additive and only the finest-grain
    aggregates are expanded into grouping sets.
    """
    base_aggregates = (
        join_car_attributes(
            aggregate_monthly_prices(history), dimension, CAR_LABEL_COLUMNS
        )
        .groupBy("month", *CAR_LABEL_COLUMNS)
        .agg(count("*").alias("n_cars"), *merge_price_aggregates())
    )
    grouping_sets = [
        ["month", *labels]
        for size in range(len(CAR_LABEL_COLUMNS) + 1)
        for labels in combinations(CAR_LABEL_COLUMNS, size)
    ]
    cube = base_aggregates.groupingSets(grouping_sets, "month", *CAR_LABEL_COLUMNS).agg(
        F.sum("n_cars").alias("n_cars"), *merge_price_aggregates()
    )
    count_cols = col("n_prices").alias("n_versions"), "n_cars"
    return cube.select(
        "month", *CAR_LABEL_COLUMNS, *count_cols, *price_stat_columns(), price_range()
    )


def month_over_month(history: DataFrame) -> DataFrame:
    """Compute monthly open and close prices per car and the change from the prior month's close."""
    version = struct("effective_from", "sk", "price_rub")
    monthly_prices = history.groupBy(
        "car_sk", month_start("effective_from").alias("month")
    ).agg(
        F.min(version)["price_rub"].alias("open_price"),
        F.max(version)["price_rub"].alias("close_price"),
    )
    car_window = Window.partitionBy("car_sk").orderBy("month")
    is_consecutive_month = add_months(lag("month").over(car_window), 1) == to_date(
        "month"
    )
    close = col("close_price")
    previous_close = col("previous_close")
    return monthly_prices.withColumn(
        "previous_close", when(is_consecutive_month, lag(close).over(car_window))
    ).withColumns(
        {
            "rub_change": close - previous_close,
            "change_ratio": safe_divide(close, previous_close),
        }
    )


def latest_effective_from(history: DataFrame) -> Column:
    """Return the latest ``effective_from``, which serves as the history's as-of time."""
    (latest,) = history.agg(F.max("effective_from")).first()
    return timestamp_ntz_literal(latest)


def time_weighted_prices(history: DataFrame) -> DataFrame:
    """Compute each car's monthly mean price, weighted by each version's duration in that month."""
    start = col("effective_from")
    end = col("held_until")
    month = col("month")
    months = sequence(trunc(start, "month"), to_date(end), expr("INTERVAL 1 MONTH"))
    overlap_days = days_between(
        greatest(start, month.cast(TIMESTAMP)),
        least(end, add_months(month, 1).cast(TIMESTAMP)),
    )
    weighted_mean = F.sum(col("days") * col("price_rub").cast("double")) / F.sum("days")
    return (
        history.withColumn(
            "held_until", least("effective_to", latest_effective_from(history))
        )
        .withColumn("month", explode(when(end > start, months)))
        .withColumn("days", overlap_days)
        .filter(col("days") > 0)
        .groupBy("car_sk", month.cast(TIMESTAMP).alias("month"))
        .agg(
            count("*").alias("n_versions"),
            F.sum("days").alias("held_days"),
            weighted_mean.alias("weighted_price"),
        )
    )


def rolling_model_prices(
    history: DataFrame, dimension: DataFrame, window_days: int
) -> DataFrame:
    """Compute rolling price statistics per model over ``window_days`` days of version starts.

    The window runs over one pre-aggregated row per model and date, regardless of version count.
    """
    daily_aggregates = (
        join_car_attributes_skewed(history, dimension, ["mark", "model"])
        .groupBy("mark", "model", to_date("effective_from").alias("price_date"))
        .agg(*partial_price_aggregates("price_rub"))
    )
    window = (
        Window.partitionBy("mark", "model")
        .orderBy("day")
        .rangeBetween(1 - window_days, 0)
    )
    n_versions = F.sum("n_prices").over(window)
    return daily_aggregates.withColumn("day", unix_date("price_date")).select(
        "mark",
        "model",
        "price_date",
        n_versions.alias("n_versions"),
        mean_from_sum(F.sum("total_price").over(window), n_versions).alias("avg_price"),
        F.min("min_price").over(window).alias("min_price"),
        F.max("max_price").over(window).alias("max_price"),
    )
