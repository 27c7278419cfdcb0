"""Training jobs that fit and publish a model, with a ``scores`` table for the input cars."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricetrail.jobs.outcome import JobResult
from pricetrail.models.delisting import RiskModel, evaluate_ranking, with_outcome
from pricetrail.models.segments import Segmentation, get_latest_offers
from pricetrail.models.valuation import PriceModel, median_log_error
from pricetrail.plans.listings import initial_prices
from pricetrail.sources.scratch import reliable_checkpoint
from pricetrail.sources.store import VersionedStore
from pricetrail.sources.tables import open_table

SCORES_TABLE = "scores"


def learn_fair_prices(
    spark: SparkSession, history: str, dimension: str, model: str
) -> JobResult:
    """Train the fair price model on initial offers and report the error on held-out cars."""
    store = VersionedStore(spark, model)
    offers = reliable_checkpoint(
        initial_prices(*_open_input_tables(spark, history, dimension))
    )
    price_model = PriceModel.learn(offers)
    price_model.save(store)
    predictions = price_model.price_held_out(offers, col("effective_from"))
    store.replace(SCORES_TABLE, predictions.select("car_sk", "price_rub", "fair_price"))
    metrics = {"held_out_median_log_error": median_log_error(store.read(SCORES_TABLE))}
    return _publish_model(store, metrics).reported("fair price model")


def learn_delisting_risk(
    spark: SparkSession, history: str, dimension: str, model: str, at: datetime
) -> JobResult:
    """Train the delisting risk model on data up to ``at`` and evaluate it on actual outcomes."""
    store, (versions, cars) = VersionedStore(spark, model), _open_input_tables(
        spark, history, dimension
    )
    risk_model = RiskModel.learn(versions, cars, at)
    risk_model.save(store)
    store.replace(
        SCORES_TABLE, with_outcome(risk_model.score(versions, cars, at), versions, at)
    )
    return _publish_model(store, evaluate_ranking(store.read(SCORES_TABLE))).reported(
        "delisting model"
    )


def learn_segments(
    spark: SparkSession, history: str, dimension: str, model: str, segments: int = 6
) -> JobResult:
    """Cluster cars into market segments, numbered by ascending mean price."""
    store = VersionedStore(spark, model)
    cars = reliable_checkpoint(
        get_latest_offers(*_open_input_tables(spark, history, dimension))
    )
    segmentation = Segmentation.learn(cars, segments)
    segmentation.save(store)
    store.replace(
        SCORES_TABLE, segmentation.place(cars).select("car_sk", "price_rub", "segment")
    )
    return _publish_model(store, {"segments": len(segmentation.centres)}).reported(
        "segmentation"
    )


def _open_input_tables(
    spark: SparkSession, history: str, dimension: str
) -> tuple[DataFrame, DataFrame]:
    return open_table(spark, history, "fact_cars"), open_table(
        spark, dimension, "dim_cars"
    )


def _publish_model(
    store: VersionedStore, metrics: dict[str, float | None]
) -> JobResult:
    store.notes["quality"] = metrics
    store.publish()
    return JobResult(["fact_cars", "dim_cars"], figures=metrics)
