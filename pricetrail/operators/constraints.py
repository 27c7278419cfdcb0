"""Queries that return table constraint violations, since Parquet does not enforce constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from pricetrail.functions.nulls import all_not_null


def count_nulls(
    df: DataFrame, group_cols: Sequence[str], required_cols: Sequence[str]
) -> DataFrame:
    """Check NOT NULL: return ``n_null`` and ``n_rows`` per group and ``column_name`` with nulls."""
    counts = df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        *(count_if(col(name).isNull()).alias(name) for name in required_cols),
    )
    return (
        counts.unpivot(
            [*group_cols, "n_rows"], list(required_cols), "column_name", "n_null"
        )
        .filter(col("n_null") > 0)
        .select(*group_cols, "column_name", "n_null", "n_rows")
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Check PRIMARY KEY: return duplicated non-null keys with their row count, ``n_rows``."""
    counts = (
        df.filter(all_not_null(*keys)).groupBy(*keys).agg(count("*").alias("n_rows"))
    )
    return counts.filter(col("n_rows") > 1)


def find_orphan_keys(
    df: DataFrame, key: str, time_col: str, parent_keys: DataFrame
) -> DataFrame:
    """Check FOREIGN KEY: return non-null keys missing from the single-column ``parent_keys``.

    Rows are aggregated before the join, so a frequently referenced key is joined only once.
    """
    key_stats = (
        df.filter(col(key).isNotNull())
        .groupBy(col(key).alias("missing_key"))
        .agg(
            count("*").alias("n_rows"),
            F.min(time_col).alias("first_seen"),
            F.max(time_col).alias("last_seen"),
        )
    )
    return key_stats.join(parent_keys.toDF("missing_key"), "missing_key", "left_anti")
