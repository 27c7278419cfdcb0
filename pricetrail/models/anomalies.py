"""Anomaly ranking of car price histories.

Baselines are estimated across all cars: the rates of price changes, price reversals, currency
changes and relistings per day on sale, and the mean of each car's largest price jump. A car's
anomaly score is its total surprisal under those baselines, in nats. Exchange rate movements have
a negligible effect on the score.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    least,
    lit,
    log,
    log1p,
    struct,
    when,
)

from pricetrail.functions.dates import days_between
from pricetrail.operators.keys import with_row_number
from pricetrail.operators.timeline import preceding_max, lag_struct
from pricetrail.plans.dynamics import latest_effective_from
from pricetrail.plans.history import (
    ASKING_PRICE_COLUMNS,
    VERSION_ORDER,
    equals_previous,
    build_version_timeline,
)
from pricetrail.sources.scratch import reliable_checkpoint

# Maps each per-car event count to the reason reported when it contributes most to the score.
_EVENT_REASONS = {
    "n_price_changes": "frequent_repricing",
    "n_reversals": "see_saw",
    "n_currency_changes": "currency_hopping",
    "n_returns": "on_and_off",
}

# Report a reason only when its probability is below 1 in 20.
_SURPRISAL_THRESHOLD = math.log(20)


def rank_price_histories(history: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return each car's stats, ``score``, main ``reason`` and ``place`` (1 is the most anomalous)."""
    car_stats = reliable_checkpoint(_aggregate_car_stats(history))
    baseline = car_stats.agg(
        *(
            (F.sum(count_col) / F.sum("days_on_sale")).alias(count_col)
            for count_col in _EVENT_REASONS
        ),
        F.round(avg("largest_jump"), 9).alias("largest_jump"),
    ).first()
    surprisals = {
        reason: _count_surprisal(
            col(count_col), col("days_on_sale") * (baseline[count_col] or 0.0)
        )
        for count_col, reason in _EVENT_REASONS.items()
    }
    surprisals["price_jump"] = _jump_surprisal(
        col("largest_jump"), baseline.largest_jump or 1.0
    )

    reasons = (
        struct(s.alias("size"), lit(name).alias("name"))
        for name, s in surprisals.items()
    )
    top_reason = greatest(*reasons)
    scored = car_stats.withColumns(
        {
            "score": F.round(sum(surprisals.values()), 6),
            "reason": when(
                top_reason["size"] > _SURPRISAL_THRESHOLD, top_reason["name"]
            ).otherwise("ordinary"),
        }
    )
    ranked = with_row_number(scored, [desc("score"), "car_sk"], "place")
    return ranked.join(dimension, "car_sk", "left").select(
        "place",
        "car_sk",
        "mark",
        "model",
        "score",
        "reason",
        *car_stats.drop("car_sk").columns,
    )


def _count_surprisal(observed: Column, expected: Column) -> Column:
    """Return a Poisson count's surprisal using the Chernoff bound; zero unless above ``expected``."""
    return when(
        observed > expected, observed * log(observed / expected) - observed + expected
    ).otherwise(0.0)


def _jump_surprisal(jump: Column, mean: float) -> Column:
    """Return a jump's surprisal relative to the mean under a heavy-tailed (Lomax) distribution."""
    return greatest(2 * log((1 + jump / mean) / 2), lit(0.0))


def _aggregate_car_stats(history: DataFrame) -> DataFrame:
    value_cols = (*ASKING_PRICE_COLUMNS, "price_rub", "effective_to")
    same_currency = equals_previous("currency_code_foreign")
    is_price_change = same_currency & ~equals_previous("price_foreign")
    is_increase = col("price_foreign") > col("before.price_foreign")
    price_change = when(
        is_price_change, struct(*VERSION_ORDER, is_increase.alias("raised"))
    )
    timeline = (
        build_version_timeline(history, *value_cols)
        .look(before=lag_struct(*value_cols))
        .look(last_repricing=preceding_max(price_change))
    )

    def log_magnitude(price_col: str) -> Column:
        return log1p(F.abs(col(price_col).cast("double")))

    jump = F.abs(log_magnitude("price_rub") - log_magnitude("before.price_rub"))
    interval_end = least("effective_to", latest_effective_from(history))
    days = ceil(days_between(F.min("effective_from"), F.max(interval_end)))
    return timeline.aggregate(
        [],
        greatest(days, lit(1)).alias("days_on_sale"),
        count_if(is_price_change).alias("n_price_changes"),
        count_if(is_price_change & (is_increase != col("last_repricing.raised"))).alias(
            "n_reversals"
        ),
        count_if(~same_currency).alias("n_currency_changes"),
        count_if(col("before.effective_to") < col("effective_from")).alias("n_returns"),
        coalesce(F.max(jump), lit(0.0)).alias("largest_jump"),
    )
