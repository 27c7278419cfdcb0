"""Exact decimal arithmetic on prices and exchange rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import try_divide, try_multiply

from pricetrail.schemas import ROUBLES


def to_roubles(price: Column, rate: Column) -> Column:
    """Convert a price to roubles without rounding; return null on null input or overflow."""
    return (price * rate).try_cast(ROUBLES)


def total_to_roubles(total: Column, rate: Column) -> Column:
    """Convert a sum of prices to roubles without rounding.

    Direct multiplication exceeds the 38-digit precision limit, so Spark would round to six decimal
    places. Multiplying by the rate's integer and fractional parts separately stays within it.
    """
    fractional_part = (rate % 1).cast("decimal(8,8)")
    integer_part = (rate - fractional_part).cast("decimal(10,0)")
    return (
        try_multiply(total, integer_part).try_cast("decimal(37,10)")
        + total * fractional_part
    )


def mean_from_sum(total: Column, count: Column) -> Column:
    """Compute the mean from an exact decimal sum, so the result does not depend on row order."""
    return total.cast("double") / count


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
