"""Helpers for snapshot file names and manually entered make and model names."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    lower,
    regexp_extract,
    rpad,
    substring,
)

from pricetrail.schemas import DATE

_TRIM_CHARS = " \N{NO-BREAK SPACE}"


def snapshot_name(at: datetime) -> str:
    """Return the snapshot file name for ``at``. Names are fixed-width to sort chronologically."""
    return f"cars-{at.isoformat(sep=' ', timespec='microseconds')}.csv"


def snapshot_name_column(at: Column) -> Column:
    """Build the same file name as :func:`snapshot_name` from a timestamp column."""
    text = at.cast("string")
    micros = rpad(substring(text, 21, 6), 6, "0")
    return concat(lit("cars-"), substring(text, 1, 19), lit("."), micros, lit(".csv"))


def parse_export_date(file_name: Column | str) -> Column:
    """Extract the date from a snapshot file name; return null if it is missing or invalid."""
    return regexp_extract(file_name, r"\Acars-((?!0000)\d{4}-\d\d-\d\d)", 1).try_cast(
        DATE
    )


def normalize_name(name: Column | str) -> Column:
    """Trim and lowercase a make or model name. Accents and homoglyphs are not normalized."""
    return lower(btrim(name, lit(_TRIM_CHARS)))
