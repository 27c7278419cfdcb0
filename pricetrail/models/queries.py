"""Named model queries over a folder of landed tables. Fitted models are saved to scratch storage."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pricetrail.jobs.outcome import JobResult
from pricetrail.models import anomalies, forecast, price_index, training
from pricetrail.sources.scratch import create_scratch_folder
from pricetrail.sources.store import VersionedStore
from pricetrail.sources.tables import read_table, read_tables, table_path


def _train_and_score(
    spark: SparkSession, folder: str, learn: Callable[..., JobResult], **options: object
) -> DataFrame:
    model_path = create_scratch_folder(spark, "model")
    learn(
        spark,
        table_path(folder, "fact_cars"),
        table_path(folder, "dim_cars"),
        model_path,
        **options,
    )
    return VersionedStore(spark, model_path).read(training.SCORES_TABLE)


def same_car_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a monthly price index that controls for changes in the inventory mix."""
    return price_index.same_car_price_index(read_table(spark, folder, "fact_cars"))


def fair_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each car's initial price and its out-of-fold fair price estimate."""
    return _train_and_score(spark, folder, training.learn_fair_prices)


def delisting_risk_model(
    spark: SparkSession, folder: str, at: datetime = datetime(2024, 2, 12, 12)
) -> DataFrame:
    """Return each car's 30-day delisting risk as of ``at``, with the actual outcome."""
    return _train_and_score(spark, folder, training.learn_delisting_risk, at=at)


def market_segments(spark: SparkSession, folder: str, segments: int = 6) -> DataFrame:
    """Assign each car to a market segment."""
    return _train_and_score(spark, folder, training.learn_segments, segments=segments)


def model_price_forecast(
    spark: SparkSession, folder: str, coverage: float = 0.8
) -> DataFrame:
    """Forecast next month's price level per car model, with a prediction interval."""
    tables = read_tables(spark, folder, "fact_cars", "dim_cars", "rate_archive")
    return forecast.forecast_model_prices(*tables, coverage)


def price_history_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all cars by the anomaly score of their price history."""
    return anomalies.rank_price_histories(
        *read_tables(spark, folder, "fact_cars", "dim_cars")
    )
