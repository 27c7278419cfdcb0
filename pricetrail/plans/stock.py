"""Current and point-in-time price lists and stock valuation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    date_sub,
    explode,
    expr,
    flatten,
    inline,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_date,
    transform,
    unix_date,
)

from pricetrail.functions.dates import timestamp_ntz_literal
from pricetrail.functions.money import safe_divide, total_to_roubles
from pricetrail.operators.aggregates import latest_per_key, top_n_per_key
from pricetrail.operators.bitmaps import find_keys_with_overlaps
from pricetrail.operators.joins import lookup_join, split_by_key_match
from pricetrail.operators.scd2 import current_versions, in_force
from pricetrail.operators.sizing import is_broadcastable
from pricetrail.operators.timeline import Timeline, adjacent_values
from pricetrail.plans.dynamics import (
    CAR_LABEL_COLUMNS,
    latest_effective_from,
    join_car_attributes,
    join_car_attributes_skewed,
)
from pricetrail.plans.history import ASKING_PRICE_COLUMNS, VERSION_ORDER
from pricetrail.schemas import CAR_ATTRIBUTES, PRICE_TOTAL
from pricetrail.sources.scratch import reliable_checkpoint

_DAYS_IN_YEAR = 365


def current_price_list(history: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return all current versions joined with their car attributes."""
    return join_car_attributes_skewed(
        current_versions(history), dimension, CAR_ATTRIBUTES
    ).select(
        "sk",
        "car_sk",
        *CAR_ATTRIBUTES,
        *ASKING_PRICE_COLUMNS,
        "ex_rate",
        "price_rub",
        "effective_from",
    )


def price_list_at(
    history: DataFrame, dimension: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the price list effective at ``as_of``, keeping the latest of overlapping versions."""
    price_columns = (*ASKING_PRICE_COLUMNS, "price_rub")
    versions = latest_per_key(
        history.filter(in_force(timestamp_ntz_literal(as_of))),
        ["car_sk"],
        VERSION_ORDER,
        price_columns,
    )
    return versions.join(dimension, "car_sk", "left").select(
        "car_sk", "sk", *CAR_LABEL_COLUMNS, *price_columns, "effective_from"
    )


def _next_noon_date(timestamp: Column) -> Column:
    """Return the date of the first noon at or after ``timestamp``."""
    return to_date(timestamp + expr("INTERVAL '11:59:59.999999' HOUR TO SECOND"))


def daily_stock_value(history: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute the count and rouble value of cars on sale per make at noon each day.

    Each version emits a positive delta on its first day and a negative delta the day after its
    last. Running sums of the deltas give daily totals, so cost is independent of version duration.
    """
    first_day = col("first_day")
    last_day = col("last_day")
    price = col("price_rub")

    def build_delta(day: Column, sign: int) -> Column:
        return struct(
            day.alias("day"), lit(sign).alias("cars"), (price * sign).alias("value")
        )

    daily_deltas = (
        _non_overlapping_day_spans(history, dimension)
        .select(
            "mark",
            inline(array(build_delta(first_day, 1), build_delta(last_day + 1, -1))),
        )
        .groupBy("mark", "day")
        .agg(F.sum("cars").alias("cars"), F.sum("value").alias("value"))
    )
    window = Window.partitionBy("mark").orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            "until": lead("day").over(window) - 1,
            "n_cars": F.sum("cars").over(window),
            "total_rub": F.sum("value").over(window),
        }
    )
    stock_date = explode(sequence("day", "until")).alias("stock_date")
    return running_totals.filter(col("n_cars") > 0).select(
        stock_date, "mark", "n_cars", "total_rub"
    )


def _non_overlapping_day_spans(history: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return non-overlapping date ranges per car, with price and make.

    Only the few cars with overlapping versions are exploded by day to select the latest version.
    """
    first_day = col("first_day")
    last_day = col("last_day")
    spans = history.withColumns(
        {
            "first_day": _next_noon_date(col("effective_from")),
            "last_day": least(
                _next_noon_date(col("effective_to")) - 1,
                to_date(latest_effective_from(history)),
            ),
        }
    ).filter(first_day <= last_day)
    overlap_keys = reliable_checkpoint(
        find_keys_with_overlaps(
            spans, "car_sk", unix_date(first_day), unix_date(last_day)
        )
    )
    disjoint_spans, overlapping_spans = split_by_key_match(
        spans, overlap_keys, is_broadcastable(overlap_keys)
    )

    daily_versions = overlapping_spans.withColumn(
        "first_day", explode(sequence(first_day, last_day))
    )
    latest_per_day = latest_per_key(
        daily_versions, ["car_sk", "first_day"], VERSION_ORDER, ["price_rub"]
    )
    resolved_spans = reliable_checkpoint(
        latest_per_day.withColumn("last_day", first_day)
    )
    return join_car_attributes_skewed(
        disjoint_spans.select(*resolved_spans.columns).union(resolved_spans),
        dimension,
        ["mark"],
    )


def currency_exposure(history: DataFrame, rates: DataFrame) -> DataFrame:
    """Value the current stock per currency and revalue it at the past year's min and max rates."""
    totals = (
        current_versions(history)
        .groupBy("currency_code_foreign")
        .agg(
            count("*").alias("n_versions"),
            F.sum("price_foreign").cast(PRICE_TOTAL).alias("total_foreign"),
            F.sum("price_rub").alias("total_rub"),
        )
    )
    stock_value = current_versions(history).agg(F.sum("price_rub")).scalar()
    latest_rate_date = rates.agg(F.max("rate_date")).scalar()
    rate_ranges = (
        rates.filter(col("rate_date") > date_sub(latest_rate_date, _DAYS_IN_YEAR))
        .groupBy(col("currency").alias("currency_code_foreign"))
        .agg(F.min("unit_rate").alias("low"), F.max("unit_rate").alias("high"))
    )
    return totals.join(rate_ranges, "currency_code_foreign", "left").select(
        *totals.columns,
        safe_divide(col("total_rub"), stock_value).alias("value_share"),
        total_to_roubles(col("total_foreign"), col("low")).alias("low_rub"),
        total_to_roubles(col("total_foreign"), col("high")).alias("high_rub"),
    )


def comparable_cars(history: DataFrame, dimension: DataFrame, k: int) -> DataFrame:
    """Find each listed car's ``k`` nearest neighbours by price within its make, model and year.

    The result is exact without an all-pairs comparison. Ties are broken by the smaller key, so only
    the ``k + 1`` smallest keys at each price and the ``k`` adjacent prices on either side can
    qualify. All cars at the same price therefore share one small candidate list.
    """
    versions_by_car = current_versions(history).groupBy("car_sk")
    prices = versions_by_car.agg(max_by("price_rub", "sk").alias("price_rub"))
    listed_cars = reliable_checkpoint(
        join_car_attributes(prices, dimension, CAR_LABEL_COLUMNS)
    )

    group_keys = [*CAR_LABEL_COLUMNS, "price_rub"]
    price_groups = reliable_checkpoint(
        top_n_per_key(listed_cars, group_keys, ["car_sk"], k + 1)
        .groupBy(*group_keys)
        .agg(collect_list(struct("car_sk", "price_rub")).alias("offers"))
    )
    with_neighbours = Timeline(price_groups, CAR_LABEL_COLUMNS, ["price_rub"]).look(
        cheaper=adjacent_values(col("offers"), k),
        dearer=adjacent_values(col("offers"), k, ahead=True),
    )

    def with_price_gap(candidate: Column) -> Column:
        return struct(
            F.abs(candidate.price_rub - col("price_rub")).alias("price_gap"),
            candidate.car_sk.alias("other_car_sk"),
            candidate.price_rub.alias("other_price"),
        )

    candidates = concat("offers", flatten("cheaper"), flatten("dearer"))
    closest = F.slice(sort_array(transform(candidates, with_price_gap)), 1, k + 1)
    comparables = F.filter(
        "closest", lambda candidate: candidate.other_car_sk != col("car_sk")
    )
    return (
        lookup_join(
            listed_cars,
            with_neighbours.rows.select(*group_keys, closest.alias("closest")),
            group_keys,
        )
        .select(
            "car_sk",
            "price_rub",
            posexplode(F.slice(comparables, 1, k)).alias("at", "other"),
        )
        .select(
            "car_sk",
            (col("at") + 1).alias("place"),
            "other.other_car_sk",
            "price_rub",
            "other.other_price",
            "other.price_gap",
        )
    )
