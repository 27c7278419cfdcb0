"""Version-level queries over the SCD Type 2 price history.

Stored histories have been edited manually, so these queries do not assume that a car's validity
intervals are disjoint or that ``is_current`` is consistent with ``effective_to``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from pricetrail.functions.dates import coalesce_open_end, month_start
from pricetrail.functions.money import to_roubles
from pricetrail.functions.names import parse_export_date
from pricetrail.functions.nulls import all_not_null
from pricetrail.operators.aggregates import top_n_per_key
from pricetrail.operators.constraints import find_duplicate_keys
from pricetrail.operators.joins import lookup_join
from pricetrail.operators.scd2 import current_versions, is_empty_interval
from pricetrail.operators.timeline import (
    Timeline,
    preceding_max,
    preceding_sum,
    lead_struct,
    lag_struct,
)
from pricetrail.plans.dynamics import join_car_attributes_skewed
from pricetrail.plans.pricing import ExchangeRateLookup
from pricetrail.schemas import HISTORY, ROUBLE_TOTAL
from pricetrail.sources.scratch import reliable_checkpoint

VERSION_ORDER = ("effective_from", "sk")
ASKING_PRICE_COLUMNS = ("price_foreign", "currency_code_foreign")


def build_version_timeline(history: DataFrame, *columns: Column | str) -> Timeline:
    """Build a timeline of each car's versions, selecting only the keys and ``columns``."""
    return Timeline(
        history.select("car_sk", *VERSION_ORDER, *columns), ["car_sk"], VERSION_ORDER
    )


def with_previous_version(history: DataFrame, *columns: str) -> DataFrame:
    """Return each version's ``columns``, with their previous values in the ``before`` struct."""
    return (
        build_version_timeline(history, *columns).look(before=lag_struct(*columns)).rows
    )


def equals_previous(column: str) -> Column:
    """Check whether ``column`` matches the previous version; null for a car's first version."""
    return col(column) == col("before")[column]


def _is_contiguous_with_previous() -> Column:
    return col("before.effective_to") == col("effective_from")


def change_feed(history: DataFrame) -> DataFrame:
    """Convert the history to change events: one per version, with its cause, plus car removals."""
    value_cols = (*ASKING_PRICE_COLUMNS, "ex_rate", "price_rub", "effective_to")
    timeline = build_version_timeline(history, *value_cols).look(
        before=lag_struct(*value_cols), after=lead_struct("effective_from")
    )
    start = col("effective_from")
    end = col("effective_to")
    price = col("price_rub")
    change_type = (
        when(col("before").isNull(), "new")
        .when(col("before.effective_to") < start, "returned")
        .when(~equals_previous("currency_code_foreign"), "currency")
        .when(~equals_previous("price_foreign"), "price")
        .when(~equals_previous("ex_rate") | ~equals_previous("price_rub"), "rate")
        .otherwise("repeat")
    )

    def build_event(*values: Column) -> Column:
        names = ("event", "event_time", "old_rub", "new_rub")
        return struct(
            *(value.alias(name) for name, value in zip(names, values, strict=True))
        )

    start_event = build_event(change_type, start, col("before.price_rub"), price)
    removal_event = build_event(lit("removed"), end, price, lit(None))
    is_removed = end < coalesce_open_end("after.effective_from")
    events = when(is_removed, array(start_event, removal_event)).otherwise(
        array(start_event)
    )
    return timeline.rows.select("sk", "car_sk", inline(events)).select(
        "sk", "event", "car_sk", "event_time", "old_rub", "new_rub"
    )


def compact_history(history: DataFrame) -> DataFrame:
    """Merge contiguous versions that differ only in the exchange rate.

    The result contains only seller-initiated changes, each with the minimum and maximum rouble
    price of its merged versions.
    """
    same_asking_price = equals_previous("price_foreign") & equals_previous(
        "currency_code_foreign"
    )
    continues_run = coalesce(
        _is_contiguous_with_previous() & same_asking_price, lit(False)
    )
    run_start_cols = (*VERSION_ORDER, "source_filename")
    new_run_start = when(~continues_run, struct(*run_start_cols))
    timeline = (
        build_version_timeline(
            history,
            *ASKING_PRICE_COLUMNS,
            "price_rub",
            "effective_to",
            "is_current",
            "source_filename",
        )
        .look(
            before=lag_struct(*ASKING_PRICE_COLUMNS, "effective_to"),
            place=preceding_sum(lit(1)),
        )
        .look(earlier_start=preceding_max(new_run_start))
    )
    run_start = coalesce(new_run_start, "earlier_start")
    runs = timeline.aggregate(
        [
            *(run_start[name].alias(name) for name in run_start_cols),
            *ASKING_PRICE_COLUMNS,
        ],
        max_by("effective_to", "place").alias("effective_to"),
        max_by("is_current", "place").alias("is_current"),
        count("*").alias("n_versions"),
        F.min("price_rub").alias("min_price"),
        F.max("price_rub").alias("max_price"),
    )
    history_cols = [name for name in HISTORY.names if name in runs.columns]
    return runs.select(*history_cols, "n_versions", "min_price", "max_price")


def restate_rates(history: DataFrame, rate_lookup: ExchangeRateLookup) -> DataFrame:
    """Reprice each version using the exchange rate as of its snapshot date.

    Adds ``rub_change`` and a ``status``: ``restated``, ``confirmed``, or ``no_rate`` (the stored
    values are kept). No versions are added and validity intervals are unchanged.
    """
    file_date = parse_export_date("source_filename")
    currency = col("currency_code_foreign")
    rate = col("proper_rate")
    price = col("proper_price")
    repriced = rate_lookup.with_rate(
        history.withColumn("file_date", file_date),
        col("file_date"),
        currency,
        "proper_rate",
    ).withColumn("proper_price", to_roubles(col("price_foreign"), rate))
    status = (
        when(price.isNull(), "no_rate")
        .when((rate == col("ex_rate")) & (price == col("price_rub")), "confirmed")
        .otherwise("restated")
    )
    final_price = coalesce(price, "price_rub")
    return repriced.withColumns(
        {
            "ex_rate": when(price.isNull(), col("ex_rate")).otherwise(rate),
            "price_rub": final_price,
            "rub_change": final_price - col("price_rub"),
            "status": status,
        }
    ).select(*history.columns, "rub_change", "status")


def high_water_mark(history: DataFrame) -> DataFrame:
    """Return one row with the maximum source filename, which is null for an empty history."""
    return history.agg(F.max("source_filename").alias("high_water_mark"))


def load_lineage(history: DataFrame) -> DataFrame:
    """Reconstruct the log of past loads from version start and end timestamps."""
    boundaries = history.select(
        "source_filename",
        posexplode(array("effective_from", "effective_to")).alias("side", "load_time"),
    )
    is_start = col("side") == 0
    loads = (
        boundaries.filter(col("load_time").isNotNull())
        .groupBy(
            "load_time", when(is_start, col("source_filename")).alias("source_filename")
        )
        .agg(
            count_if(is_start).alias("n_opened"), count_if(~is_start).alias("n_closed")
        )
        .groupBy("load_time")
        .agg(
            F.max("source_filename").alias("source_filename"),
            F.sum("n_opened").alias("n_opened"),
            F.sum("n_closed").alias("n_closed"),
        )
    )
    net_opened = col("n_opened") - col("n_closed")
    cumulative = Timeline(reliable_checkpoint(loads), [], ["load_time"]).look(
        n_open=preceding_sum(net_opened),
        high_water_mark=preceding_max(col("source_filename")),
    )
    return cumulative.rows.withColumns(
        {
            "n_open": col("n_open") + net_opened,
            "high_water_mark": greatest("high_water_mark", "source_filename"),
        }
    )


def integrity_violations(history: DataFrame) -> DataFrame:
    """Return one row per version and violated SCD Type 2 rule. Gaps are allowed."""

    def tag_violation(versions: DataFrame, violation: Column) -> DataFrame:
        return versions.select("sk", violation.alias("violation"), "car_sk")

    row_violations = array(
        when(col("is_current") != col("effective_to").isNull(), "flag_mismatch"),
        when(is_empty_interval(), "empty_interval"),
        when(col("price_rub") != col("price_foreign") * col("ex_rate"), "wrong_rub"),
    )
    current = current_versions(history)
    duplicate_current = lookup_join(
        current, find_duplicate_keys(current, ["car_sk"]), ["car_sk"], "left_semi"
    )

    # Sorted by start time, a version overlaps another if an earlier one ends after its start or
    # the next one starts before its end. This avoids a pairwise self-join.
    end = coalesce_open_end("effective_to")
    timeline = build_version_timeline(
        history.filter(~is_empty_interval()), "effective_to"
    ).look(reach=preceding_max(end), after=lead_struct("effective_from"))
    overlapping = timeline.rows.filter(
        (col("reach") > col("effective_from")) | (col("after.effective_from") < end)
    )
    return (
        tag_violation(history, explode(row_violations))
        .filter(all_not_null("violation"))
        .unionByName(tag_violation(duplicate_current, lit("several_current")))
        .unionByName(tag_violation(overlapping, lit("overlap")))
    )


def top_price_cuts(history: DataFrame, dimension: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` seller price cuts per make and month, at the new version's rate."""
    old_price = col("before.price_foreign")
    new_price = col("price_foreign")
    cuts = (
        with_previous_version(history, *ASKING_PRICE_COLUMNS, "ex_rate")
        .filter(equals_previous("currency_code_foreign") & (old_price > new_price))
        .select(
            month_start("effective_from").alias("month"),
            "sk",
            "car_sk",
            "currency_code_foreign",
            old_price.alias("old_price"),
            new_price.alias("new_price"),
            ((old_price - new_price) * col("ex_rate"))
            .cast(ROUBLE_TOTAL)
            .alias("cut_rub"),
        )
    )
    cuts_with_make = join_car_attributes_skewed(
        reliable_checkpoint(cuts), dimension, ["mark"]
    )
    top_cuts = top_n_per_key(
        cuts_with_make, ["mark", "month"], [desc("cut_rub"), "sk"], n
    )
    return top_cuts.select("mark", "month", "place", *cuts.drop("month").columns)


def price_change_attribution(history: DataFrame) -> DataFrame:
    """Decompose monthly rouble price changes into seller and exchange rate effects."""
    price = col("price_foreign")
    rate = col("ex_rate")
    old_price = col("before.price_foreign")
    old_rate = col("before.ex_rate")
    return (
        with_previous_version(history, *ASKING_PRICE_COLUMNS, "ex_rate", "effective_to")
        .filter(
            _is_contiguous_with_previous() & equals_previous("currency_code_foreign")
        )
        .groupBy("currency_code_foreign", month_start("effective_from").alias("month"))
        .agg(
            count("*").alias("n_steps"),
            F.sum((price - old_price) * old_rate).alias("seller_effect"),
            F.sum((rate - old_rate) * price).alias("rate_effect"),
            # Equals the sum of both effects, but adding them would lose a decimal place.
            F.sum(price * rate - old_price * old_rate).alias("total_change"),
        )
    )
