"""The operational car table and the jobs that load it and apply changes to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from pricetrail.functions.nulls import any_null, all_not_null
from pricetrail.jobs.outcome import JobResult
from pricetrail.operators.joins import lookup_join
from pricetrail.operators.keys import get_column_bounds, with_new_keys
from pricetrail.schemas import CARS, KEY, TEXT, TIMESTAMP, columns
from pricetrail.sources.cars import (
    CAR_TABLE,
    PENDING_EDITS,
    partition_for_id,
    read_cars,
)
from pricetrail.sources.scratch import reliable_checkpoint
from pricetrail.sources.store import VersionedStore, collect_partition_names
from pricetrail.sources.tables import open_table

CHANGE_LOG_TABLE = "change_log"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
INITIAL_LOAD_ORIGIN = "cars"

# ``edit`` identifies the update that set the price, so a late, older update cannot overwrite it.
_EDIT_ORDER_SCHEMA = columns(changed_at=TIMESTAMP, change_id=KEY)
_STORED_CARS_SCHEMA = columns(CARS, origin=TEXT, origin_id=KEY, edit=_EDIT_ORDER_SCHEMA)
_CHANGE_LOG_SCHEMA = columns(change_id=KEY, change_kind=TEXT, car_id=KEY, refusal=TEXT)
_CAR_VALUE_COLUMNS = CARS.names[1:]


def _with_origin(cars: DataFrame, origin: str, origin_id_col: str) -> DataFrame:
    return cars.withColumns(
        {
            "origin": lit(origin),
            "origin_id": col(origin_id_col),
            "edit": lit(None).cast(_EDIT_ORDER_SCHEMA),
        }
    )


def filter_valid_changes(changes: DataFrame, change_kind: str) -> DataFrame:
    """Return changes of one kind that have all required values, renaming ``car_id`` to ``id``."""
    valid_changes = changes.filter(
        (col("change_kind") == change_kind) & _rejection_reason().isNull()
    )
    return valid_changes.withColumnRenamed("car_id", "id")


def get_price_updates(changes: DataFrame) -> DataFrame:
    """Return valid updates as ``id``, ``price`` and the ordering key ``edit``."""
    return filter_valid_changes(changes, UPDATE).select(
        "id", "price", struct(*_EDIT_ORDER_SCHEMA.names).alias("edit")
    )


def _rejection_reason() -> Column:
    change_kind = col("change_kind")
    has_missing_value = (
        when(change_kind == INSERT, any_null(*_CAR_VALUE_COLUMNS))
        .when(change_kind == UPDATE, any_null("car_id", "price"))
        .when(change_kind == DELETE, any_null("car_id"))
    )
    return when(has_missing_value.isNull(), "unknown_kind").when(
        has_missing_value, "missing_value"
    )


class CarTable:
    """Merge-on-read car table in ``store``, created if missing. Callers must publish the store.

    ``origin`` and ``origin_id`` record lineage: either the initial load and the source id, or an
    insert and its ``change_id``. Deletes and updates are appended to a separate table and applied
    at read time. Compaction rewrites only the id-range partitions that they affect.
    """

    def __init__(self, store: VersionedStore) -> None:
        self.store = store
        store.create(CAR_TABLE, _STORED_CARS_SCHEMA)
        store.create(CHANGE_LOG_TABLE, _CHANGE_LOG_SCHEMA)

    def cars(self) -> DataFrame:
        """Return the current cars with their lineage columns."""
        return read_cars(self.store).drop("edit")

    def refused_changes(self) -> DataFrame:
        """Return changes rejected as ``unknown_kind``, ``missing_value`` or ``unknown_car``."""
        return self.store.read(CHANGE_LOG_TABLE).filter(all_not_null("refusal"))

    def fill(self, cars: DataFrame) -> None:
        """Overwrite the table with ``cars``."""
        self.store.clear(PENDING_EDITS)
        self.store.replace(
            CAR_TABLE, _with_origin(cars, INITIAL_LOAD_ORIGIN, "id"), partition_for_id()
        )
        self.store.notes["last_id"] = max(
            get_column_bounds(cars, "id")[1], self._last_id
        )

    def insert(self, inserts: DataFrame) -> None:
        """Append one car per insert, assigning new ids in ``change_id`` order."""
        cars = _with_origin(inserts, INSERT, "change_id").withColumn(
            "id", lit(None).cast(KEY)
        )
        keyed_cars, last_id = with_new_keys(cars, "id", self._last_id, ["change_id"])
        self.store.append(CAR_TABLE, keyed_cars, partition_for_id())
        self.store.notes["last_id"] = last_id

    def apply(self, changes: DataFrame, editable: Column | None = None) -> None:
        """Apply deletes, then updates, then inserts. Each ``change_id`` is applied at most once.

        Deletes and updates affect only cars matching the ``editable`` predicate (all by default).
        """
        change_id_bounds = get_column_bounds(changes, "change_id")
        logged_changes = self.store.read(CHANGE_LOG_TABLE).filter(
            col("change_id").between(*change_id_bounds)
        )
        affected_partitions = collect_partition_names(
            changes.filter(all_not_null("car_id")), partition_for_id("car_id")
        )
        cars = read_cars(self.store, affected_partitions)
        known_cars = (cars if editable is None else cars.filter(editable)).select(
            col("id").alias("car_id"), lit(True).alias("is_known")
        )
        is_unknown_car = (col("change_kind") != INSERT) & col("is_known").isNull()
        rejection_reason = coalesce(
            _rejection_reason(), when(is_unknown_car, "unknown_car")
        )
        classified_changes = reliable_checkpoint(
            lookup_join(changes, known_cars, ["car_id"], "left")
            .dropDuplicates(["change_id"])
            .join(logged_changes, "change_id", "left_anti")
            .withColumn("refusal", rejection_reason)
        )
        valid_changes = classified_changes.filter(col("refusal").isNull())

        change_kind = col("change_kind")
        edit_order = struct(*_EDIT_ORDER_SCHEMA.names).alias("edit")
        edits = valid_changes.filter(change_kind != INSERT).select(
            col("car_id").alias("id"),
            (change_kind == DELETE).alias("is_delete"),
            "price",
            edit_order,
        )
        self.store.append(PENDING_EDITS, edits, f"batch-{self.pending_batches}")
        self.insert(filter_valid_changes(valid_changes, INSERT))
        self.store.append(CHANGE_LOG_TABLE, classified_changes)

    def fold(self) -> None:
        """Compact pending edits into the table, rewriting only the affected partitions."""
        if self.pending_batches:
            affected_partitions = collect_partition_names(
                self.store.read(PENDING_EDITS), partition_for_id()
            )
            merged_cars = read_cars(self.store, affected_partitions)
            self.store.clear(CAR_TABLE, affected_partitions)
            self.store.clear(PENDING_EDITS)
            self.store.append(CAR_TABLE, merged_cars, partition_for_id())

    @property
    def pending_batches(self) -> int:
        """Number of edit batches applied since the last compaction (:meth:`fold`)."""
        return len(self.store.parts(PENDING_EDITS))

    @property
    def _last_id(self) -> int:
        return self.store.notes.get("last_id", 0)


def fill_cars(spark: SparkSession, source: str, table: str) -> JobResult:
    """Create or overwrite the operational table with the cars in ``source``."""
    store = VersionedStore(spark, table)
    CarTable(store).fill(open_table(spark, source, CAR_TABLE))
    store.publish()
    return JobResult([CAR_TABLE]).reported("fill")


def apply_changes(spark: SparkSession, changes: str, table: str) -> JobResult:
    """Apply a batch of changes to the operational table, recording rejections in ``change_log``."""
    car_table = CarTable(VersionedStore(spark, table))
    car_table.apply(open_table(spark, changes, "car_changes"))
    car_table.fold()
    car_table.store.publish()
    rejection_counts = dict(
        car_table.refused_changes().groupBy("refusal").count().collect()
    )
    return JobResult(["car_changes"], figures=rejection_counts).reported("edit")
