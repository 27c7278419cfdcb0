"""Temporary copies of stored tables, for dry runs that leave the originals unchanged."""

from __future__ import annotations

from pyspark.sql import SparkSession

from pricetrail.jobs.car_table import fill_cars
from pricetrail.jobs.maintenance import create_warehouse
from pricetrail.sources.scratch import create_scratch_folder
from pricetrail.sources.tables import table_path


def create_temp_warehouse(spark: SparkSession, folder: str) -> str:
    """Create a temporary warehouse from the landed dimension and history and return its path."""
    warehouse_path = create_scratch_folder(spark, "warehouse")
    dimension_path = table_path(folder, "dim_cars")
    history_path = table_path(folder, "fact_cars")
    create_warehouse(spark, warehouse_path, dimension_path, history_path)
    return warehouse_path


def create_temp_car_table(spark: SparkSession, folder: str) -> str:
    """Create a temporary operational table from the landed cars and return its path."""
    cars_path = create_scratch_folder(spark, "cars")
    fill_cars(spark, table_path(folder, "cars"), cars_path)
    return cars_path
