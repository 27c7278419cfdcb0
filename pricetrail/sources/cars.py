"""Storage layout of the operational table: base car records and edits pending compaction."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pmod, shiftright

from pricetrail.operators.edits import delete_by_key, update_by_key
from pricetrail.sources.store import VersionedStore

CAR_TABLE, PENDING_EDITS = "cars", "pending_edits"

_ID_BITS_PER_BLOCK = 16
_MAX_PARTITIONS = 4096


def partition_for_id(id_col: str = "id") -> Column:
    """Return the partition for a car ID. Blocks of consecutive IDs share a partition."""
    return pmod(shiftright(id_col, _ID_BITS_PER_BLOCK), _MAX_PARTITIONS)


def read_cars(
    store: VersionedStore, partitions: Iterable[str] | None = None
) -> DataFrame:
    """Read the cars table, or the given partitions, with pending edits applied."""
    cars = store.read(CAR_TABLE, partitions)
    if not store.parts(PENDING_EDITS):
        return cars
    edits = store.read(PENDING_EDITS)
    is_delete = col("is_delete")
    remaining = delete_by_key(cars, "id", edits.filter(is_delete))
    return update_by_key(
        remaining, "id", edits.filter(~is_delete).drop("is_delete"), "edit"
    )
