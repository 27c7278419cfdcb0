"""Summaries built from mergeable sketches and partial aggregates to avoid shuffling raw rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
)

from pricetrail.functions.dates import month_start
from pricetrail.functions.nulls import all_not_null
from pricetrail.operators.joins import auto_broadcast_lookup_join
from pricetrail.operators.keys import with_row_number
from pricetrail.operators.sizing import broadcast_if_small, repartition_for_fanout
from pricetrail.plans.dynamics import join_car_attributes_skewed
from pricetrail.sources.scratch import reliable_checkpoint, pin_as_table

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
_QUANTILE_ACCURACY = 1000  # rank error of at most 0.1% of the group size
_DISTINCT_LG_K = 14  # 0.8% standard error for distinct counts
_OVERLAP_LG_K = 12  # standard error of at most 0.008 for overlap estimates


def price_quantiles(history: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute approximate p10, p50 and p90 rouble prices per make and month.

    The sketch stores doubles, which lack the precision for a rouble price's ten decimal places,
    so a second pass looks up the exact decimal price for each estimate.
    """
    group_keys = ["mark", "month"]
    price = col("price_rub")
    month = month_start("effective_from").alias("month")
    prices = join_car_attributes_skewed(history, dimension, ["mark"]).select(
        "mark", month, price
    )
    prices = pin_as_table(prices).withColumn("near", price.cast("double"))
    estimates = prices.groupBy(*group_keys).agg(
        percentile_approx("near", list(_QUANTILES.values()), _QUANTILE_ACCURACY).alias(
            "at"
        )
    )
    quantiles = estimates.select(
        *group_keys,
        *(col("at")[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )

    def get_exact_price(name: str) -> Column:
        return F.min(when(col("near") == col(name), price)).alias(name)

    return (
        auto_broadcast_lookup_join(prices, reliable_checkpoint(quantiles), group_keys)
        .groupBy(*group_keys)
        .agg(count("*").alias("n_versions"), *map(get_exact_price, _QUANTILES))
    )


def estimate_distinct_cars(df: DataFrame) -> DataFrame:
    """Estimate distinct car counts per make and month; a null make or month means all values.

    Totals merge the per-group HyperLogLog sketches, so rows are read and hashed only once.
    """
    sketches = (
        df.filter(all_not_null("id", "mark", "collected_at"))
        .groupBy("mark", month_start("collected_at").alias("month"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("id", _DISTINCT_LG_K).alias("cars"),
        )
    )
    return sketches.cube("mark", "month").agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("cars")).alias("est_cars"),
    )


def frequent_models(df: DataFrame, min_share: Decimal) -> DataFrame:
    """Return the models that account for at least ``min_share`` of the rows.

    The counts are exact. Partial counts are as small as a frequent-items sketch would be, and
    unlike sketches they are merged in parallel rather than in a single task.
    """
    counts = reliable_checkpoint(
        df.filter(all_not_null("mark", "model")).groupBy("mark", "model").count()
    )
    return (
        counts.withColumn("n_total", counts.agg(F.sum("count")).scalar())
        .filter(col("count") >= col("n_total") * min_share)
        .withColumnRenamed("count", "est_rows")
    )


def estimate_snapshot_overlap(df: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of car IDs for every pair of snapshots.

    Each file is first aggregated to a theta sketch of about 50 KB. Only sketches are joined, so
    the cost of the self-join depends on the number of files rather than the number of cars.
    """
    by_file = df.filter(all_not_null("id")).groupBy("source_filename")
    sketches = by_file.agg(theta_sketch_agg("id", _OVERLAP_LG_K))
    numbered = with_row_number(sketches, ["source_filename"], "place")
    later = numbered.toDF("file_b", "b", "place_b")
    earlier = numbered.toDF("file_a", "a", "place_a")
    pairs = (
        repartition_for_fanout(later.filter(col("place_b") > 1), "place_b")
        .withColumn("place_a", explode(sequence(lit(1), col("place_b") - 1)))
        .join(broadcast_if_small(earlier), "place_a")
        .withColumn("either", theta_union("a", "b", _OVERLAP_LG_K))
    )
    # Also intersect with the union so that both estimates use the same sample of cars.
    intersection = theta_intersection(theta_intersection("either", "a"), "b")
    jaccard = theta_sketch_estimate(intersection) / theta_sketch_estimate("either")
    return pairs.select("file_a", "file_b", jaccard.alias("est_overlap"))
