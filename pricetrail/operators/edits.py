"""DELETE, UPDATE and INSERT by key, as joins that compute a table's next state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when


def delete_by_key(table: DataFrame, key: str, deletes: DataFrame) -> DataFrame:
    """Return ``table`` without the rows whose ``key`` appears in ``deletes``."""
    return table.join(deletes.select(key).distinct(), key, "left_anti").select(
        *table.columns
    )


def update_by_key(
    table: DataFrame, key: str, updates: DataFrame, version_col: str
) -> DataFrame:
    """Apply the latest row in ``updates`` for each key, ordered by ``version_col``.

    If ``table`` also has ``version_col``, only newer updates are applied. Updates are deduplicated
    by key before the join, so a frequently updated key is joined only once.
    """
    value_cols = updates.drop(key, version_col).columns
    latest = updates.groupBy(key).agg(
        F.max(struct(version_col, *value_cols)).alias("_update")
    )
    update = col("_update")
    should_update = update.isNotNull()
    if version_col in table.columns:
        should_update &= col(version_col).isNull() | (
            update[version_col] > col(version_col)
        )
    updated_cols = {
        name: when(should_update, update[name]).otherwise(col(name))
        for name in (version_col, *value_cols)
        if name in table.columns
    }
    return (
        table.join(latest, key, "left").withColumns(updated_cols).select(*table.columns)
    )


def find_new_rows(table: DataFrame, key: str, candidates: DataFrame) -> DataFrame:
    """Return the insert candidates whose ``key`` is not already in ``table``."""
    return candidates.join(table.select(key), key, "left_anti").select(
        *candidates.columns
    )
