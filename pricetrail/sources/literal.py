"""Literal DataFrames built from driver-side job metadata, such as file listings."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import ArrayType, StructType


def literal_array(schema: StructType, rows: Iterable[Sequence]) -> Column:
    """Build a constant array of structs, sent to Spark as one literal rather than one per field."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return from_json(lit(json.dumps(records, default=str)), ArrayType(schema))


def literal_dataframe(
    spark: SparkSession, schema: StructType, rows: Sequence[Sequence] = ()
) -> DataFrame:
    """Build a small or empty DataFrame. Unlike ``createDataFrame``, starts no Python workers."""
    df = spark.tvf.inline(literal_array(schema, rows))
    # limit(0) tells the optimizer that the DataFrame is empty, so it can eliminate joins with it.
    return df if rows else df.limit(0)
