"""Data quality checks for the car tables. Each returns its results instead of raising an error."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from pricetrail.functions.nulls import all_not_null
from pricetrail.operators.aggregates import lower_median
from pricetrail.operators.bitmaps import split_duplicate_candidates
from pricetrail.operators.constraints import find_orphan_keys
from pricetrail.operators.joins import lookup_join
from pricetrail.operators.scd2 import current_versions
from pricetrail.operators.sizing import is_broadcastable
from pricetrail.plans.dynamics import join_car_attributes_skewed
from pricetrail.schemas import CAR_ATTRIBUTES, PRICE_TOTAL, TEXT
from pricetrail.sources.scratch import reliable_checkpoint


class UniqueKey(NamedTuple):
    """A uniqueness constraint on ``column`` in ``rows``, optionally per value of ``scope``."""

    rows: DataFrame
    column: str
    scope: str | None = None


def primary_key_violations(tables: Mapping[str, UniqueKey]) -> DataFrame:
    """Find duplicate keys per table. ``n_variants`` is 1 for exact duplicates, more for conflicts.

    Duplicates are detected from the keys alone; full rows are compared only for those keys.
    """
    violations = (
        _summarize_duplicates(key).select(lit(name).alias("table_name"), "*")
        for name, key in tables.items()
    )
    return reduce(DataFrame.union, violations)


def _summarize_duplicates(key: UniqueKey) -> DataFrame:
    scope_cols = [key.scope] if key.scope else []
    _, candidates = split_duplicate_candidates(
        key.rows.filter(all_not_null(key.column)), scope_cols, key.column
    )
    key_scope = col(key.scope) if key.scope else lit("all")
    return (
        candidates.groupBy(*candidates.columns)
        .count()
        .groupBy(key_scope.alias("key_scope"), col(key.column).alias("key_value"))
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_variants"))
        .filter(col("n_rows") > 1)
    )


def foreign_key_violations(
    history: DataFrame, dimension: DataFrame, changes: DataFrame, cars: DataFrame
) -> DataFrame:
    """Find orphan keys: versions with no dimension row and changes referencing a missing car."""
    history_orphans = find_orphan_keys(
        history, "car_sk", "effective_from", dimension.select("car_sk")
    )
    change_orphans = find_orphan_keys(
        changes, "car_id", "changed_at", cars.select("id")
    )
    return history_orphans.select(lit("fact_cars").alias("table_name"), "*").union(
        change_orphans.select(lit("car_changes"), "*")
    )


def attribute_drift(snapshots: DataFrame, dimension: DataFrame) -> DataFrame:
    """Find snapshot attribute values that differ from those in the insert-only dimension."""

    def build_comparison(attribute: str) -> Column:
        return struct(
            lit(attribute).alias("attribute"),
            col(attribute).cast(TEXT).alias("seen_value"),
            col("kept")[attribute].cast(TEXT).alias("dim_value"),
        )

    dim_attributes = dimension.select("car_sk", struct(*CAR_ATTRIBUTES).alias("kept"))
    return (
        lookup_join(
            snapshots.withColumnRenamed("id", "car_sk"), dim_attributes, ["car_sk"]
        )
        .select(
            "car_sk",
            "source_filename",
            inline(array(*map(build_comparison, CAR_ATTRIBUTES))),
        )
        .filter(col("seen_value") != col("dim_value"))
        .distinct()
        .groupBy("car_sk", "attribute", "seen_value", "dim_value")
        .agg(
            count("*").alias("n_files"),
            F.min("source_filename").alias("first_file"),
            F.max("source_filename").alias("last_file"),
        )
    )


def reconcile_stages(
    cars: DataFrame, snapshot: DataFrame, history: DataFrame
) -> DataFrame:
    """Reconcile per-currency control totals across the source table, snapshot and warehouse."""
    stages = {
        "source": cars.select("currency", "price"),
        "snapshot": snapshot.select("currency", "price"),
        "warehouse": current_versions(history).select(
            "currency_code_foreign", "price_foreign"
        ),
    }
    tagged_dfs = (df.withColumn("stage", lit(stage)) for stage, df in stages.items())

    def count_rows(stage: str) -> Column:
        return count_if(col("stage") == stage)

    def sum_prices(stage: str) -> Column:
        prices = when(col("stage") == stage, col("price"))
        return coalesce(F.sum(prices), lit(0)).cast(PRICE_TOTAL)

    def stages_match(left: str, right: str) -> Column:
        return (count_rows(left) == count_rows(right)) & (
            sum_prices(left) == sum_prices(right)
        )

    return (
        reduce(DataFrame.union, tagged_dfs)
        .filter(col("currency").isNotNull())
        .groupBy("currency")
        .agg(
            *(count_rows(stage).alias(f"n_{stage}") for stage in stages),
            *(sum_prices(stage).alias(f"{stage}_total") for stage in stages),
            stages_match("source", "snapshot").alias("export_agrees"),
            stages_match("snapshot", "warehouse").alias("load_agrees"),
        )
    )


def price_outliers(
    history: DataFrame, dimension: DataFrame, factor: Decimal
) -> DataFrame:
    """Find versions priced more than ``factor`` times above or below their model's exact median."""
    model_keys = ["mark", "model"]
    price = col("price_rub")
    median = col("median_price")
    enriched = join_car_attributes_skewed(history, dimension, model_keys)
    versions = reliable_checkpoint(enriched.select("sk", "car_sk", *model_keys, price))
    medians = reliable_checkpoint(
        lower_median(
            versions.filter(price > 0), model_keys, "price_rub", "median_price"
        )
    )
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        lookup_join(versions, medians, model_keys, small=is_broadcastable(medians))
        .select(*versions.columns, median, direction.alias("side"))
        .filter(all_not_null("side"))
    )
