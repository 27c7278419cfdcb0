"""Calendar arithmetic on dates and timezone-naive timestamps."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    date_sub,
    greatest,
    lit,
    substring,
    to_date,
    trunc,
    weekday,
)

from pricetrail.schemas import TIMESTAMP

MONDAY, FRIDAY, SATURDAY = 0, 4, 5
SECONDS_PER_DAY = 86_400
EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(at: datetime | None) -> Column:
    """Return a TIMESTAMP_NTZ literal; plain ``lit`` would shift it by the system time zone."""
    return lit(at and at.isoformat(sep=" ")).cast(TIMESTAMP)


def coalesce_open_end(end: Column | str) -> Column:
    """Replace a null (open) interval end with a far-future sentinel for comparisons."""
    return coalesce(end, lit("+100000-01-01 00:00:00").cast(TIMESTAMP))


def business_date(at: Column | str) -> Column:
    """Return the date used for exchange rates, rolling weekends back to the preceding Friday."""
    day = to_date(at)
    return date_sub(day, greatest(weekday(day) - FRIDAY, lit(0)))


def is_on_weekdays(day: Column | str, weekdays: Iterable[int]) -> Column:
    """Return whether ``day`` falls on one of ``weekdays`` (Monday is 0)."""
    return weekday(day).isin(*weekdays)


def month_start(at: Column | str) -> Column:
    """Truncate a timestamp to the start of its calendar month."""
    return trunc(to_date(at), "month").cast(TIMESTAMP)


def month_label(at: Column | str) -> Column:
    """Format the month as ``yyyy-MM``, which sorts chronologically."""
    return substring(to_date(at).cast("string"), 1, 7)


def week_start(at: Column | str) -> Column:
    """Return the Monday of the week containing ``at``."""
    return trunc(to_date(at), "week")


def format_rate_request_date(day: Column | str) -> Column:
    """Format a date as ``dd/MM/yyyy`` for an exchange rate request to the bank."""
    return date_format(day, "dd/MM/yyyy")


def days_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional 24-hour days, with microsecond precision."""
    return (end - start).cast("decimal(18,6)").cast("double") / SECONDS_PER_DAY
