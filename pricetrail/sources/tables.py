"""Readers for input tables across the supported storage backends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricetrail.schemas import TABLES
from pricetrail.sources.cars import CAR_TABLE, read_cars
from pricetrail.sources.files import LATE_FILE_OPTIONS, to_exact_glob
from pricetrail.sources.jdbc import Database
from pricetrail.sources.rate_documents import daily_rates
from pricetrail.sources.store import VersionedStore
from pricetrail.sources.warehouse import Warehouse


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in a landing folder: a Parquet file or directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of :data:`pricetrail.schemas.TABLES` from a landing folder or a warehouse."""
    if VersionedStore(spark, folder).release:
        return open_table(spark, folder, name)
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several landing tables and return them in the given order."""
    return [read_table(spark, folder, name) for name in names]


def read_daily_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Read daily exchange rates from the raw rate documents."""
    return daily_rates(read_table(spark, folder, "rate_documents"))


def open_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read table ``name`` from a JDBC URL, a warehouse or other store, or plain Parquet."""
    schema = TABLES[name]
    if location.startswith("jdbc:"):
        df = Database(spark, location).read(name, key=schema.names[0])
    elif not (store := VersionedStore(spark, location)).release:
        df = spark.read.schema(schema).parquet(location)
    elif name == "fact_cars":
        df = Warehouse(spark, location).history()
    elif name == CAR_TABLE:
        df = read_cars(store)
    else:
        df = store.read(name)
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))


def stream_table(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet file at ``path``, or the files that arrive in that folder."""
    reader = spark.readStream.schema(TABLES[name]).options(**LATE_FILE_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(to_exact_glob(path))
