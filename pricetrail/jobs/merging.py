"""SCD Type 2 merge of priced, validated snapshots into the warehouse, shared by all load jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from pricetrail.functions.dates import timestamp_ntz_literal
from pricetrail.functions.money import to_roubles
from pricetrail.functions.nulls import all_not_null
from pricetrail.operators.aggregates import first_per_key
from pricetrail.operators.bitmaps import bitmap_semi_join
from pricetrail.operators.edits import find_new_rows
from pricetrail.operators.joins import lookup_join
from pricetrail.operators.keys import with_row_number_after, with_new_keys
from pricetrail.operators.scd2 import Scd2Table
from pricetrail.operators.sizing import broadcast_if, fits_broadcast
from pricetrail.schemas import CAR_ATTRIBUTES, DIMENSION, INT, TEXT, TIMESTAMP, columns
from pricetrail.sources.literal import literal_dataframe
from pricetrail.sources.scratch import pin_as_table
from pricetrail.sources.warehouse import CURRENT, Warehouse

# The exchange rate is a tracked column, so a rate change alone opens a new version.
PRICE_SCD2 = Scd2Table(
    "car_sk", ("price_foreign", "currency_code_foreign", "price_rub", "ex_rate")
)

_WAREHOUSE_COLUMN_MAP = {
    "id": "car_sk",
    "price": "price_foreign",
    "currency": "currency_code_foreign",
    "rub": "price_rub",
}
# The rouble price is derived from these columns, so they detect the same changes as PRICE_SCD2.
_QUOTE_SCD2 = Scd2Table(
    PRICE_SCD2.key, ("price_foreign", "currency_code_foreign", "ex_rate")
)
_QUOTE_COLUMNS = (_QUOTE_SCD2.key, *_QUOTE_SCD2.tracked)
_NUMBERED_LOADS_SCHEMA = columns(load_no=INT, source_filename=TEXT, loaded_at=TIMESTAMP)


class SnapshotLoad(NamedTuple):
    """A validated snapshot to load, effective as of ``collected_at``."""

    file_name: str
    collected_at: datetime


def rename_to_warehouse_columns(rows: DataFrame) -> DataFrame:
    """Rename snapshot columns to match the history table's schema."""
    return rows.withColumnsRenamed(_WAREHOUSE_COLUMN_MAP)


def to_dimension_rows(cars: DataFrame, at: Column) -> DataFrame:
    """Cast warehouse columns to the dimension schema, setting ``last_modified`` to ``at``."""
    timestamped_cars = cars.withColumn("last_modified", at)
    return timestamped_cars.select(
        *(col(field.name).cast(field.dataType) for field in DIMENSION)
    )


def first_seen(rows: DataFrame) -> DataFrame:
    """Build one dimension row per car from its earliest complete row in the stored snapshots.

    Breaking ties on string columns needs a sort, so filter to each car's earliest timestamp first.
    """
    order_cols = ["collected_at", *CAR_ATTRIBUTES]
    complete_rows = rename_to_warehouse_columns(rows).filter(
        all_not_null("car_sk", *order_cols)
    )
    min_timestamps = complete_rows.groupBy("car_sk").agg(
        F.min("collected_at").alias("collected_at")
    )
    earliest_rows = bitmap_semi_join(
        complete_rows, min_timestamps, ["collected_at"], "car_sk"
    )
    return to_dimension_rows(
        first_per_key(earliest_rows, ["car_sk"], order_cols), col("collected_at")
    )


def insert_new_cars(warehouse: Warehouse, cars: DataFrame) -> None:
    """Append dimension rows for new cars. Existing cars keep their original attribute values."""
    warehouse.add_cars(find_new_rows(warehouse.dimension(), "car_sk", cars))


def merge_snapshots(
    warehouse: Warehouse,
    priced_rows: DataFrame,
    loads: Sequence[SnapshotLoad],
    hold_unpriced: bool = False,
) -> None:
    """Merge ``loads`` into the warehouse in the given order. The caller must publish.

    Ids in ``priced_rows`` must be unique per file; rows from files not in ``loads`` are ignored.
    With ``hold_unpriced``, a row without a rouble price leaves its car's versions unchanged. All
    files are merged in a single pass.
    """
    if not loads:
        return
    rows = rename_to_warehouse_columns(priced_rows)
    if len(loads) == 1 and not hold_unpriced:
        versions, cars = merge_single_snapshot(warehouse.tier(CURRENT), rows, loads[0])
        keyed_versions, warehouse.last_key = with_new_keys(
            versions, "sk", warehouse.last_key, ["car_sk"]
        )
    else:
        keyed_versions, cars, warehouse.last_key = _merge_snapshot_batch(
            warehouse, rows, loads
        )

    insert_new_cars(warehouse, cars)
    warehouse.replace_current(keyed_versions)
    warehouse.loads = {
        load.file_name: load.collected_at for load in loads
    } | warehouse.loads


def merge_single_snapshot(
    current_versions: DataFrame, rows: DataFrame, load: SnapshotLoad
) -> tuple[DataFrame, DataFrame]:
    """Return one load's merged versions and dimension rows. New versions have no surrogate key."""
    snapshot = rows.filter(col("source_filename") == load.file_name)
    effective_at = timestamp_ntz_literal(load.collected_at)
    return PRICE_SCD2.merge(
        current_versions, snapshot, effective_at
    ), to_dimension_rows(snapshot, effective_at)


def _merge_snapshot_batch(
    warehouse: Warehouse, rows: DataFrame, loads: Sequence[SnapshotLoad]
) -> tuple[DataFrame, DataFrame, int]:
    """Return the keyed replacement versions, first-seen dimension rows and last surrogate key.

    Only keys, quotes and load numbers are shuffled and staged. Rouble prices, timestamps and file
    names are added after surrogate keys are assigned.
    """
    spark = warehouse.spark
    current_versions = warehouse.tier(CURRENT)
    load_records = [
        (load_no, load.file_name, load.collected_at)
        for load_no, load in enumerate(loads, start=1)
    ]
    can_broadcast = fits_broadcast(spark, len(loads) * len(_NUMBERED_LOADS_SCHEMA))
    numbered_loads = literal_dataframe(spark, _NUMBERED_LOADS_SCHEMA, load_records)
    batch_rows = lookup_join(
        rows, numbered_loads, ["source_filename"], small=can_broadcast
    )

    usable_rate = when(all_not_null("price_rub"), col("ex_rate"))
    quotes = batch_rows.withColumn("ex_rate", usable_rate).select(
        *_QUOTE_COLUMNS, "load_no"
    )
    runs = _with_rouble_price(
        pin_as_table(_QUOTE_SCD2.runs(quotes, col("ex_rate").isNull()), dense=True)
    )
    first_loads = runs.filter("is_debut").select(
        PRICE_SCD2.key, col("from_load").alias("load_no")
    )
    new_car_keys = find_new_rows(warehouse.dimension(), PRICE_SCD2.key, first_loads)
    new_cars = bitmap_semi_join(batch_rows, new_car_keys, ["load_no"], PRICE_SCD2.key)

    new_runs = PRICE_SCD2.new_runs(current_versions, runs).select(
        *_QUOTE_COLUMNS, "from_load", "to_load"
    )
    key_order = ["from_load", PRICE_SCD2.key]
    keyed_runs, last_key = with_row_number_after(
        new_runs, key_order, "sk", warehouse.last_key, dense=True
    )
    start_loads = numbered_loads.withColumnRenamed("load_no", "from_load")
    enriched_runs = lookup_join(
        _with_rouble_price(keyed_runs),
        start_loads,
        ["from_load"],
        "left",
        can_broadcast,
    )
    versions = PRICE_SCD2.merge_runs(
        current_versions,
        runs,
        broadcast_if(can_broadcast, numbered_loads),
        enriched_runs,
    )
    return versions, to_dimension_rows(new_cars, col("loaded_at")), last_key


def _with_rouble_price(quotes: DataFrame) -> DataFrame:
    return quotes.withColumn(
        "price_rub", to_roubles(col("price_foreign"), col("ex_rate"))
    )
