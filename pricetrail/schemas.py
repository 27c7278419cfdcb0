"""Explicit schema definitions. The library never uses schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
LITRES = DecimalType(4, 1)

# PRICE * RATE has scale 10, matching ROUBLES, so currency conversion never rounds.
PRICE = DecimalType(18, 2)
RATE = DecimalType(18, 8)
QUOTE = DecimalType(18, 4)
ROUBLES = DecimalType(28, 10)
PRICE_TOTAL = DecimalType(28, 2)
ROUBLE_TOTAL = DecimalType(38, 10)


def columns(base: StructType | None = None, /, **types: DataType) -> StructType:
    """Build a schema from the fields of ``base`` followed by one field per keyword argument."""
    fields = [StructField(name, data_type) for name, data_type in types.items()]
    return StructType([*(base or []), *fields])


CATALOG = columns(
    id=KEY, mark=TEXT, model=TEXT, engine_volume=LITRES, year_of_manufacture=INT
)
CARS = columns(CATALOG, currency=TEXT, price=PRICE)
CAR_ATTRIBUTES = ("mark", "model", "engine_volume", "year_of_manufacture")

CAR_CHANGES = columns(
    change_id=KEY,
    change_kind=TEXT,
    car_id=KEY,
    mark=TEXT,
    model=TEXT,
    engine_volume=LITRES,
    year_of_manufacture=INT,
    currency=TEXT,
    price=PRICE,
    changed_at=TIMESTAMP,
)

SNAPSHOT = columns(CARS, collected_at=TIMESTAMP)
SNAPSHOT_ROWS = columns(SNAPSHOT, source_filename=TEXT)
SNAPSHOT_FILES = columns(file_name=TEXT, last_modified=TIMESTAMP)

RAW_LINES = columns(line_id=KEY, file_name=TEXT, line_no=INT, line_text=TEXT)
PRICE_LIST = columns(
    brand=TEXT, model=TEXT, engine_capacity=LITRES, prod_year=INT, price_usd=PRICE
)

RATE_DOCUMENTS = columns(
    fetch_id=KEY,
    requested_date=DATE,
    fetched_at=TIMESTAMP,
    http_status=INT,
    payload=TEXT,
)
RATE_ARCHIVE = columns(
    rate_date=DATE, currency=TEXT, nominal=INT, quoted_value=QUOTE, unit_rate=RATE
)

DIMENSION = columns(
    car_sk=KEY,
    mark=TEXT,
    model=TEXT,
    engine_volume=TEXT,
    year_of_manufacture=INT,
    last_modified=TIMESTAMP,
)

# Each SCD2 version is valid over [effective_from, effective_to). A null end means open-ended.
HISTORY = columns(
    sk=KEY,
    car_sk=KEY,
    price_foreign=PRICE,
    currency_code_foreign=TEXT,
    price_rub=ROUBLES,
    ex_rate=RATE,
    effective_from=TIMESTAMP,
    effective_to=TIMESTAMP,
    is_current=BooleanType(),
    source_filename=TEXT,
    load_ts=TIMESTAMP,
)

TABLES = {
    "cars": CARS,
    "car_changes": CAR_CHANGES,
    "car_catalog": CATALOG,
    "snapshot_files": SNAPSHOT_FILES,
    "snapshot_rows": SNAPSHOT_ROWS,
    "upload_lines": RAW_LINES,
    "price_list_lines": RAW_LINES,
    "rate_documents": RATE_DOCUMENTS,
    "rate_archive": RATE_ARCHIVE,
    "dim_cars": DIMENSION,
    "fact_cars": HISTORY,
}
