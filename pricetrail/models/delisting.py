"""Delisting risk: the probability that a listed car is no longer on sale 30 days later.

A logistic regression is trained on past inventory snapshots with known outcomes. Its features are
the price relative to the fair price, the days listed and the make's excess delisting rate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    log,
    log1p,
    sequence,
    transform,
)

from pricetrail.functions.dates import days_between, timestamp_ntz_literal
from pricetrail.functions.names import normalize_name
from pricetrail.models.valuation import PriceModel
from pricetrail.operators.aggregates import latest_per_key
from pricetrail.operators.joins import auto_broadcast_lookup_join
from pricetrail.operators.scd2 import in_force
from pricetrail.plans.dynamics import join_car_attributes
from pricetrail.plans.history import VERSION_ORDER
from pricetrail.plans.listings import initial_prices
from pricetrail.schemas import CAR_ATTRIBUTES
from pricetrail.sources.scratch import reliable_checkpoint
from pricetrail.sources.store import VersionedStore

HORIZON = timedelta(days=30)

_FEATURES = ("overpricing", "log_days_listed", "make_excess")
_MAKE_PRIOR_CARS = 30


@dataclass(frozen=True)
class RiskModel:
    """A fair price model, per-make excess delisting rates and logistic regression weights."""

    prices: PriceModel
    make_excess: DataFrame
    weights: dict[str, float]

    @classmethod
    def learn(cls, history: DataFrame, dimension: DataFrame, at: datetime) -> RiskModel:
        """Fit on inventory snapshots at 30-day intervals before ``at``, using no later data."""
        training_history = history.filter(
            col("effective_from") <= timestamp_ntz_literal(at)
        )
        price_model = PriceModel.learn(initial_prices(training_history, dimension))
        next_seen_at = lead("seen_at").over(
            Window.partitionBy("car_sk").orderBy("seen_at")
        )
        examples = reliable_checkpoint(
            _build_inventory_features(
                training_history,
                dimension,
                price_model,
                _observation_times(timestamp_ntz_literal(at)),
            )
            .withColumn(
                "label",
                (~next_seen_at.eqNullSafe(col("seen_at") + HORIZON)).cast("int"),
            )
            .filter(col("seen_at") < timestamp_ntz_literal(at))
        )
        n_examples, n_delisted = examples.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        base_rate = (n_delisted + 1) / (n_examples + 2)
        excess_rate = (F.sum("label") - count("*") * base_rate) / (
            count("*") + _MAKE_PRIOR_CARS
        )
        make_excess = reliable_checkpoint(
            examples.groupBy("mark_key").agg(excess_rate.alias("make_excess"))
        )

        weights = {"intercept": math.log(base_rate / (1 - base_rate))} | dict.fromkeys(
            _FEATURES, 0.0
        )
        if 0 < n_delisted < n_examples:
            weights = _fit_regression(_with_make_excess(examples, make_excess))
        return cls(price_model, make_excess, weights)

    @classmethod
    def load(cls, store: VersionedStore) -> RiskModel:
        """Load the most recently saved model from ``store``."""
        return cls(
            PriceModel.load(store), store.read("make_excess"), store.notes["weights"]
        )

    def save(self, store: VersionedStore) -> None:
        """Save the model to ``store``. The caller is responsible for publishing it."""
        self.prices.save(store)
        store.replace("make_excess", self.make_excess)
        store.notes["weights"] = self.weights

    def score(
        self, history: DataFrame, dimension: DataFrame, at: datetime
    ) -> DataFrame:
        """Predict the delisting ``risk`` of each car on sale as of ``at``."""
        inventory = _build_inventory_features(
            history, dimension, self.prices, array(timestamp_ntz_literal(at))
        )
        log_odds = self.weights["intercept"] + sum(
            col(x) * self.weights[x] for x in _FEATURES
        )
        risk = (1 / (1 + exp(-log_odds))).alias("risk")
        return _with_make_excess(inventory, self.make_excess).select("car_sk", risk)


def _observation_times(at: Column) -> Column:
    """Return times in or next to a version's interval, at multiples of ``HORIZON`` before ``at``."""

    def horizons_since(timestamp: Column) -> Column:
        return floor(days_between(timestamp, at) / HORIZON.days)

    offsets = sequence(
        horizons_since(least("effective_to", at)), horizons_since(col("effective_from"))
    )
    return transform(offsets, lambda offset: at - offset * lit(HORIZON))


def _build_inventory_features(
    history: DataFrame,
    dimension: DataFrame,
    price_model: PriceModel,
    observation_times: Column,
) -> DataFrame:
    """Build point-in-time features for each car and observation time at which it was on sale."""
    observations = history.withColumn(
        "seen_at", explode(F.filter(observation_times, in_force))
    )
    inventory = latest_per_key(
        observations, ["car_sk", "seen_at"], VERSION_ORDER, ["price_rub"]
    )
    first_listed = history.groupBy("car_sk").agg(F.min("effective_from").alias("debut"))
    cars = inventory.join(
        join_car_attributes(first_listed, dimension, CAR_ATTRIBUTES), "car_sk"
    )
    # Clip the ratio: prices below half or above double the fair price are typos, not signal.
    price_ratio = col("price_rub").cast("double") / col("fair_price")
    return price_model.price_held_out(cars, col("seen_at")).select(
        "car_sk",
        "seen_at",
        normalize_name("mark").alias("mark_key"),
        log(least(greatest(price_ratio, lit(0.5)), lit(2.0))).alias("overpricing"),
        log1p(days_between(col("debut"), col("seen_at"))).alias("log_days_listed"),
    )


def _with_make_excess(inventory: DataFrame, make_excess: DataFrame) -> DataFrame:
    return auto_broadcast_lookup_join(
        inventory, make_excess, ["mark_key"], "left"
    ).fillna({"make_excess": 0.0})


def _fit_regression(examples: DataFrame) -> dict[str, float]:
    vectors = examples.select(
        "label", array_to_vector(array(*_FEATURES)).alias("features")
    )
    model = LogisticRegression(regParam=1e-3).fit(vectors)
    weights = zip(
        ("intercept", *_FEATURES), (model.intercept, *model.coefficients), strict=True
    )
    # Round for reproducibility: the last digits depend on the order in which partitions are summed.
    return {name: round(float(weight), 5) for name, weight in weights}


def with_outcome(scores: DataFrame, history: DataFrame, at: datetime) -> DataFrame:
    """Add the ground-truth label ``is_gone``: whether the car was off sale 30 days after ``at``."""
    active_at_horizon = history.filter(in_force(timestamp_ntz_literal(at + HORIZON)))
    still_listed = active_at_horizon.select(
        "car_sk", lit(False).alias("is_gone")
    ).distinct()
    outcomes = scores.join(still_listed, "car_sk", "left").fillna({"is_gone": True})
    return outcomes.select("car_sk", "is_gone", "risk")


def evaluate_ranking(outcomes: DataFrame) -> dict[str, float | None]:
    """Compute the ROC AUC, the observed delisting rate and the mean predicted risk."""
    labelled = outcomes.select(col("is_gone").cast("double").alias("label"), "risk")
    delisting_rate, mean_risk = labelled.agg(avg("label"), avg("risk")).first()
    auc = None
    if delisting_rate not in (None, 0, 1):
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
    return {"auc": auc, "share_gone": delisting_rate, "mean_risk": mean_risk}
