"""Lossless CSV reading and writing, and strict parsing of manually entered lines."""

from __future__ import annotations

import operator
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, size, when
from pyspark.sql.types import DecimalType, StructField, StructType

from pricetrail.functions.nulls import any_null
from pricetrail.functions.parsing import parse_field, split_fields
from pricetrail.schemas import TEXT
from pricetrail.sources.files import COLON_PATH_OPTIONS, decode_uri, escape_glob_paths

_NULL_SENTINEL = uuid.uuid4().hex
_CSV_READ_OPTIONS = {
    "escape": '"',
    # The default is the NUL character, which would be stripped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    # Spark maps an empty field to this sentinel and then to null, so "" stays an empty string.
    "nullValue": _NULL_SENTINEL,
}


def csv_writer(df: DataFrame, separator: str = ",") -> DataFrameWriter:
    """Return an RFC 4180 CSV writer that includes a header.

    Nulls are written as empty fields and empty strings as ``""``.
    """
    return df.write.format("csv").options(
        sep=separator,
        header=True,
        escape='"',
        emptyValue='""',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        # Multiline CSV files are not splittable, so cap their size.
        maxRecordsPerFile=250_000,
    )


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    separator: str = ",",
    extra: Sequence[Column] = (),
    **options: str | bool,
) -> DataFrame:
    """Read CSV files with a header. Values that cannot be cast to their declared type become null.

    Columns are matched by position. ``extra`` adds columns derived from file metadata or the
    partition directory, and ``options`` are passed to Spark's reader.
    """
    df = (
        spark.read.schema(_decimals_as_strings(schema))
        .options(
            sep=separator,
            header=True,
            multiLine=True,
            **_CSV_READ_OPTIONS,
            **COLON_PATH_OPTIONS,
        )
        .options(**options)
        .csv(escape_glob_paths(paths))
    )
    return df.select(*_cast_to_schema(schema), *extra)


def _decimals_as_strings(schema: StructType) -> StructType:
    """Replace the schema's decimal fields with string fields.

    Spark's decimal parser strips commas, which would turn 1,6 litres into 16.
    """
    return StructType(
        [
            (
                StructField(field.name, TEXT)
                if isinstance(field.dataType, DecimalType)
                else field
            )
            for field in schema
        ]
    )


def _cast_to_schema(schema: StructType) -> list[Column]:
    return [
        col(field.name).try_cast(field.dataType).alias(field.name) for field in schema
    ]


def read_data_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each file's raw lines, excluding the header, as ``file_name`` and ``line_text``."""
    lines = (
        spark.read.schema("line_text string")
        .options(header=True, sep=_NULL_SENTINEL, quote="", **COLON_PATH_OPTIONS)
        .csv(path)
    )
    return lines.select(
        decode_uri("_metadata.file_name").alias("file_name"), "line_text"
    )


def drop_header_lines(numbered_lines: DataFrame) -> DataFrame:
    """Drop the header rows from a DataFrame of lines numbered per file."""
    return numbered_lines.filter(col("line_no") != 1)


def parse_lines(lines: DataFrame, schema: StructType, separator: str) -> DataFrame:
    """Parse ``line_text`` into typed columns and add a validation ``status``.

    The status is ``malformed`` for a wrong field count or invalid quoting, ``bad_value`` if a
    field cannot be parsed as its type, ``incomplete`` if a field is empty, and otherwise ``ok``.
    Invalid lines are retained and never fail the job.
    """
    fields = col("_fields")
    is_well_formed = size(fields).eqNullSafe(len(schema))
    raw_values = {
        field.name: when(is_well_formed, fields[i]) for i, field in enumerate(schema)
    }
    parsed = lines.withColumn(
        "_fields", split_fields(col("line_text"), separator)
    ).withColumns(
        {
            field.name: parse_field(raw_values[field.name], field.dataType)
            for field in schema
        }
    )
    parse_failures = [
        (raw != "") & col(name).isNull() for name, raw in raw_values.items()
    ]
    status = (
        when(~is_well_formed, "malformed")
        .when(reduce(operator.or_, parse_failures), "bad_value")
        .when(any_null(*schema.names), "incomplete")
        .otherwise("ok")
    )
    return parsed.withColumn("status", status).drop("_fields")
