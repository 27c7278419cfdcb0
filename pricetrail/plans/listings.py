"""Listing analytics: time on market, initial prices, depreciation and relistings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    desc,
    exp,
    inline,
    lit,
    log,
    make_dt_interval,
    product,
    regr_slope,
    struct,
    to_date,
    when,
    year,
)

from pricetrail.functions.dates import coalesce_open_end
from pricetrail.functions.nulls import all_not_null
from pricetrail.operators.aggregates import first_per_key
from pricetrail.operators.components import with_connected_component
from pricetrail.operators.joins import with_group_aggregates
from pricetrail.operators.scd2 import is_empty_interval
from pricetrail.operators.timeline import (
    Timeline,
    preceding_max,
    preceding_sum,
    following_min,
)
from pricetrail.plans.dynamics import latest_effective_from, join_car_attributes
from pricetrail.plans.history import (
    ASKING_PRICE_COLUMNS,
    VERSION_ORDER,
    build_version_timeline,
)
from pricetrail.schemas import CAR_ATTRIBUTES
from pricetrail.sources.scratch import reliable_checkpoint


def listing_periods(history: DataFrame) -> DataFrame:
    """Return each car's continuous listing periods.

    Open periods are measured up to the latest ``effective_from`` in the history.
    """
    new_period_flag = coalesce(col("effective_from") > col("reach"), lit(True)).cast(
        "int"
    )
    timeline = (
        build_version_timeline(history.filter(~is_empty_interval()), "effective_to")
        .look(reach=preceding_max(coalesce_open_end("effective_to")))
        .look(spells_before=preceding_sum(new_period_flag))
    )
    has_ended = count("effective_to") == count("*")
    period_number = (
        (col("spells_before") + new_period_flag).cast("int").alias("spell_no")
    )
    periods = timeline.aggregate(
        [period_number],
        F.min("effective_from").alias("listed_from"),
        when(has_ended, F.max("effective_to")).alias("listed_to"),
        count("*").alias("n_versions"),
    )
    end_date = to_date(coalesce("listed_to", latest_effective_from(history)))
    return periods.withColumn("days_listed", datediff(end_date, to_date("listed_from")))


def listing_survival(history: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of listings per make, by days listed.

    The windows run over one row per make and duration rather than over individual listings.
    """
    counts_by_car = (
        listing_periods(history)
        .groupBy("car_sk", "days_listed")
        .agg(count("*").alias("n_spells"), count("listed_to").alias("n_ended"))
    )
    duration_counts = (
        join_car_attributes(counts_by_car, dimension, ["mark"])
        .groupBy("mark", "days_listed")
        .agg(F.sum("n_spells").alias("n_spells"), F.sum("n_ended").alias("n_ended"))
    )
    by_make = Window.partitionBy("mark")
    n_at_risk = F.sum("n_spells").over(by_make.orderBy(desc("days_listed")))
    conditional_survival = 1 - col("n_ended") / col("n_at_risk")
    return (
        duration_counts.withColumn("n_at_risk", n_at_risk)
        .filter(col("n_ended") > 0)
        .withColumn(
            "survival",
            product(conditional_survival).over(by_make.orderBy("days_listed")),
        )
        .select("mark", "days_listed", "n_at_risk", "n_ended", "survival")
    )


def initial_prices(history: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return each car with its first version's start time and rouble price, if positive."""
    first_versions = first_per_key(history, ["car_sk"], VERSION_ORDER, ["price_rub"])
    return join_car_attributes(
        first_versions.filter(col("price_rub") > 0), dimension, CAR_ATTRIBUTES
    )


def depreciation_by_age(history: DataFrame, dimension: DataFrame) -> DataFrame:
    """Estimate the fraction of price retained per year of age for each model.

    ``yearly_factor`` comes from a least-squares regression of log initial price on age.
    """
    age = year("effective_from") - col("year_of_manufacture")
    log_price = log(col("price_rub").cast("double"))
    return (
        initial_prices(history, dimension)
        .groupBy("mark", "model")
        .agg(
            count("*").alias("n_cars"),
            F.min(age).alias("min_age"),
            F.max(age).alias("max_age"),
            exp(regr_slope(log_price, age)).alias("yearly_factor"),
            exp(avg(log_price)).alias("typical_price"),
        )
        .filter(col("min_age") < col("max_age"))
    )


def relisting_chains(
    history: DataFrame, dimension: DataFrame, max_gap_days: int
) -> DataFrame:
    """Link the IDs under which the same car was removed and relisted.

    A car is a relisting of another if their attributes match, its first asking price equals the
    other's last, and it is listed within ``max_gap_days`` after the other's removal. The chain ID
    is the smallest key in the chain.
    """
    version = struct(*VERSION_ORDER, *ASKING_PRICE_COLUMNS, "effective_to")
    first_last_versions = history.groupBy("car_sk").agg(
        F.min(version).alias("first"), F.max(version).alias("last")
    )
    cars = reliable_checkpoint(
        join_car_attributes(first_last_versions, dimension, CAR_ATTRIBUTES)
    )
    components = with_connected_component(
        cars.select("car_sk", "first.effective_from"),
        "car_sk",
        _build_relisting_edges(cars, max_gap_days),
        "chain_id",
    )
    chain_aggs = count("*").alias("n_cars"), F.min("effective_from").alias(
        "first_listed"
    )
    chains = with_group_aggregates(components, ["chain_id"], *chain_aggs)
    return chains.select("car_sk", "chain_id", "n_cars", "first_listed")


def _build_relisting_edges(cars: DataFrame, max_gap_days: int) -> DataFrame:
    """Build at most two edges per car, with the same connected components as all matching pairs.

    Among cars with equal attributes and asking price, sorted by time, the listings within
    ``max_gap_days`` after a removal are consecutive. It is therefore enough to link a removal to
    the first of them, and to connect adjacent listings whenever one removal matches both.
    """

    def build_event(version_col: str, time_field: str, is_entry: bool) -> Column:
        price_cols = [
            col(version_col)[name].alias(name) for name in ASKING_PRICE_COLUMNS
        ]
        return struct(
            *price_cols,
            col(version_col)[time_field].alias("at"),
            lit(is_entry).alias("is_entry"),
        )

    event_array = array(
        build_event("last", "effective_to", False),
        build_event("first", "effective_from", True),
    )
    events = cars.select("car_sk", *CAR_ATTRIBUTES, inline(event_array)).filter(
        all_not_null("at")
    )

    event_time = col("at")
    is_entry = col("is_entry")
    event_key = struct("at", "car_sk")
    max_gap = make_dt_interval(lit(max_gap_days))
    continues_group = coalesce(
        col("removal_before_previous") + max_gap >= event_time, lit(False)
    )
    timeline = (
        Timeline(
            events,
            [*CAR_ATTRIBUTES, *ASKING_PRICE_COLUMNS],
            ["at", "is_entry", "car_sk"],
        )
        .look(last_removal=preceding_max(when(~is_entry, event_time)))
        .look(
            removal_before_previous=preceding_max(when(is_entry, col("last_removal")))
        )
        .look(
            group_head=preceding_max(when(is_entry & ~continues_group, event_key)),
            next_entry=following_min(when(is_entry, event_key)),
        )
    )
    linked_car_sk = when(is_entry & continues_group, col("group_head.car_sk")).when(
        ~is_entry & (event_time + max_gap >= col("next_entry.at")),
        col("next_entry.car_sk"),
    )
    return timeline.rows.select("car_sk", linked_car_sk.alias("partner"))
