"""Row numbers and surrogate keys that are deterministic across task retries."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright

from pricetrail.functions.nulls import all_not_null
from pricetrail.schemas import KEY, columns
from pricetrail.sources.literal import literal_array
from pricetrail.sources.scratch import pin_as_table

# monotonically_increasing_id stores the row index in these low bits and the partition ID above.
_ROW_INDEX_BITS = 33


def with_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global row number starting at 1, sorted by ``order``, which must have no ties.

    Rows are range-partitioned, numbered per partition and offset by cumulative partition sizes.
    """
    return with_row_number_after(rows, order, name, 0)[0]


def with_new_keys(
    rows: DataFrame, name: str, above: int, order: Sequence[str]
) -> tuple[DataFrame, int]:
    """Fill nulls in ``name`` with consecutive keys from ``above + 1``; also return the last key.

    Keys are assigned in ``order``, which must have no ties among the rows being filled.
    """
    rows = pin_as_table(rows)
    new_rows, last_key = with_row_number_after(
        rows.filter(col(name).isNull()), order, name, above
    )
    return rows.filter(all_not_null(name)).union(new_rows), last_key


def with_row_number_after(
    rows: DataFrame,
    order: Sequence[Column | str],
    name: str,
    above: int,
    dense: bool = False,
) -> tuple[DataFrame, int]:
    """Like :func:`with_row_number`, but start at ``above + 1`` and also return the last number."""
    sorted_df = rows.orderBy(*order).withColumn(name, monotonically_increasing_id())
    pinned_df = pin_as_table(sorted_df, dense)
    partition_id = shiftright(name, _ROW_INDEX_BITS).cast("int")
    row_index = col(name) % 2**_ROW_INDEX_BITS
    sizes = dict(pinned_df.groupBy(partition_id).count().collect())
    ordered_sizes = (sizes.get(i, 0) for i in range(max(sizes, default=0)))
    start_numbers = accumulate(ordered_sizes, initial=above + 1)
    offsets = literal_array(columns(first=KEY), zip(start_numbers))
    return pinned_df.withColumn(
        name, offsets[partition_id]["first"] + row_index
    ), above + sum(sizes.values())


def get_column_bounds(rows: DataFrame, column: str) -> tuple[int, int]:
    """Return the minimum and maximum of an integer column, or zeros if it has no values."""
    min_value, max_value = rows.agg(F.min(column), F.max(column)).first()
    return min_value or 0, max_value or 0
