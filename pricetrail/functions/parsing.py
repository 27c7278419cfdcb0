"""Strict parsers for manually entered text.

Spark's casts accept values that are typos in this data, such as ``1e3``, ``+5`` or a date without
a time. Each parser validates the format first and returns null if it does not match.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    trim,
    when,
)
from pyspark.sql.types import DataType, DecimalType

from pricetrail.schemas import DATE, TEXT, TIMESTAMP

_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?"
_DOTTED_DATE_PATTERN = r"(\d\d)\.(\d\d)\.((?!0000)\d{4})"

# Possessive quantifiers avoid backtracking and stack growth on long fields.
QUOTED_FIELD_PATTERN = r'(?:"[^"]*+")++'


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse digits with an optional minus sign. Decimal types allow a fraction, rounded half up."""
    pattern = r"-?\d+(?:\.\d+)?" if isinstance(data_type, DecimalType) else r"-?\d+"
    return _null_unless_matches(trim(text), pattern).try_cast(data_type)


def parse_rate_number(text: Column, data_type: DataType) -> Column:
    """Parse an unsigned number in the bank's format, which allows a decimal comma or point."""
    pattern = r"\d+(?:[.,]\d+)?" if isinstance(data_type, DecimalType) else r"\d+"
    return translate(_null_unless_matches(text, pattern), ",", ".").try_cast(data_type)


def parse_dotted_date(text: Column) -> Column:
    """Parse a ``dd.MM.yyyy`` date; return null if it is invalid."""
    date_text = _null_unless_matches(text, _DOTTED_DATE_PATTERN)
    return regexp_replace(date_text, _DOTTED_DATE_PATTERN, "$3-$2-$1").try_cast(DATE)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a CSV field as a string, timestamp or number, according to ``data_type``."""
    if data_type == TEXT:
        return null_if_empty(text)
    if data_type == TIMESTAMP:
        return _null_unless_matches(text, _TIMESTAMP_PATTERN).try_cast(TIMESTAMP)
    return parse_number(text, data_type)


def split_fields(line: Column, separator: str) -> Column:
    """Split a CSV record into unquoted fields; return null if its quoting is malformed.

    A field must either contain no double quotes or be fully quoted with inner quotes doubled.
    ``from_csv`` silently repairs stray quotes, which would hide malformed records.
    """
    sep_pattern = re.escape(separator)
    field_pattern = f'{QUOTED_FIELD_PATTERN}|[^"{sep_pattern}]*+'
    terminated_line = concat(line, lit(separator))
    fields = regexp_extract_all(
        terminated_line, lit(f"({field_pattern}){sep_pattern}"), 1
    )
    return when(~line.contains('"'), split(line, sep_pattern)).when(
        terminated_line.rlike(rf"\A(?:(?:{field_pattern}){sep_pattern})++\z"),
        transform(fields, unquote),
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a CSV field. Assumes a field starting with a quote is fully quoted."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
