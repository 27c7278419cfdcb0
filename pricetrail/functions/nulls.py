"""Null-check predicates. Unlike ``dropna``, these are pushed down to the Parquet scan."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull


def any_null(*columns: str) -> Column:
    """Return whether any of ``columns`` is null."""
    return reduce(operator.or_, map(isnull, columns))


def all_not_null(*columns: str) -> Column:
    """Return whether all of ``columns`` are non-null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))
