"""Materialise the monthly price report, partitioned by month, and refresh it incrementally."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from pricetrail.functions.dates import timestamp_ntz_literal, month_label, month_start
from pricetrail.jobs.outcome import JobResult
from pricetrail.plans import dynamics
from pricetrail.sources.store import VersionedStore
from pricetrail.sources.warehouse import Warehouse

REPORT_TABLE = "monthly_report"


def build_report(
    spark: SparkSession,
    warehouse: str,
    report: str,
    loaded_before: datetime | None = None,
) -> JobResult:
    """Rebuild the full report, optionally using only versions loaded before ``loaded_before``."""
    source = Warehouse.existing(spark, warehouse)
    store = VersionedStore(spark, report)
    history_df = source.history()
    if loaded_before:
        history_df = history_df.filter(
            col("load_ts") < timestamp_ntz_literal(loaded_before)
        )
    report_df = dynamics.monthly_report(history_df, source.dimension())
    store.replace(
        REPORT_TABLE,
        report_df.withColumn("refresh_kind", lit("kept")),
        month_label("month"),
    )
    store.notes = {} if loaded_before else _get_watermark(source)
    store.publish()
    return JobResult([warehouse]).reported("report")


def refresh_report(
    spark: SparkSession, warehouse: str, report: str, since: datetime | None = None
) -> JobResult:
    """Upsert the (car, month) rows affected by new versions, leaving other partitions untouched.

    New versions are those added after the stored watermark, or those loaded at or after ``since``.
    Affected rows are recomputed rather than incremented to avoid double counting. Falls back to a
    full rebuild if the report does not exist or, when ``since`` is omitted, if the watermark is
    missing or the history has been rewritten since it was recorded.
    """
    source = Warehouse.existing(spark, warehouse)
    store = VersionedStore(spark, report)
    if since and store.has(REPORT_TABLE):
        is_new = col("load_ts") >= timestamp_ntz_literal(since)
    elif store.notes.get("rewrites") == source.rewrites:
        is_new = col("sk") > store.notes["last_key"]
    else:
        return build_report(spark, warehouse, report)

    new_versions_df = source.history().filter(is_new)
    (first_month,) = new_versions_df.agg(month_start(F.min("effective_from"))).first()
    if first_month:
        recent_df = source.history(first_month).filter(
            col("effective_from") >= timestamp_ntz_literal(first_month)
        )
        updates_df = _recompute_affected_rows(recent_df, source.dimension(), is_new)
        store.upsert(
            REPORT_TABLE,
            updates_df,
            month_label("month"),
            list(dynamics.CAR_MONTH_KEYS),
        )
    store.notes = _get_watermark(source)
    store.publish()
    return JobResult([warehouse]).reported("report refresh")


def _get_watermark(warehouse: Warehouse) -> dict[str, int]:
    return {"rewrites": warehouse.rewrites, "last_key": warehouse.last_key}


def _recompute_affected_rows(
    history_df: DataFrame, dimension_df: DataFrame, is_new: Column
) -> DataFrame:
    totals_df = dynamics.aggregate_monthly_prices(
        history_df, count_if(is_new).alias("n_new")
    )
    affected_df = dynamics.join_car_attributes(
        totals_df.filter(col("n_new") > 0), dimension_df, dynamics.CAR_LABEL_COLUMNS
    )
    refresh_kind = when(col("n_new") == col("n_prices"), "inserted").otherwise(
        "updated"
    )
    return affected_df.select(
        *dynamics.report_columns(), refresh_kind.alias("refresh_kind")
    )
