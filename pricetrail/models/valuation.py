"""Fair price estimation for cars, in roubles.

Log price is modelled as a per-model intercept plus shared slopes for year, engine and date.
Intercepts of rare models shrink towards their make's, and those of rare makes towards the global
intercept, so any spelling gets a price. Training needs only per-model sums, computed in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    pmod,
    rint,
    sequence,
    to_date,
)

from pricetrail.operators.joins import auto_broadcast_lookup_join
from pricetrail.operators.sampling import sampling_hash
from pricetrail.plans.naming import NAME, with_name_keys
from pricetrail.schemas import DOUBLE, INT, columns
from pricetrail.sources.literal import literal_dataframe
from pricetrail.sources.scratch import reliable_checkpoint
from pricetrail.sources.store import VersionedStore

FOLDS = 5

# Fit k holds out fold k. One additional fit is trained on all folds.
_FULL_FIT_ID = FOLDS
_FEATURES = ("year", "engine", "date")
_VALUES = (*_FEATURES, "log_price")
_PRODUCTS = {
    f"{left}_{right}": (left, right) for left, right in product(_FEATURES, _VALUES)
}
_SLOPES_SCHEMA = columns(
    fit=INT, overall=DOUBLE, **{f"per_{x}": DOUBLE for x in _FEATURES}
)

# Prior weights, as pseudo-counts of cars, for shrinking each intercept towards its parent.
_MAKE_PRIOR_CARS, _MODEL_PRIOR_CARS = 2.0, 0.3
_RIDGE_PENALTY = 1e-3


def _features(cars: DataFrame, at: Column) -> DataFrame:
    """Add name keys and features, centred on a typical car and clipped to limit the effect of typos."""

    def clip(value: Column, limit: int) -> Column:
        return _quantize(least(greatest(value, lit(-limit)), lit(limit)))

    litres = col("engine_volume").try_cast("decimal(6,2)").cast("double")
    return with_name_keys(cars).withColumns(
        {
            "year": clip(col("year_of_manufacture") - 2020.0, 50),
            "engine": clip(coalesce(litres - 2, lit(0.0)), 8),
            "date": clip(datediff(to_date(at), lit("2024-01-01")) / 365.25, 50),
        }
    )


def _quantize(value: Column) -> Column:
    """Round to a multiple of 1/1024 so floating-point sums are exact and independent of row order."""
    return rint(value * 1024) / 1024


def _assign_fold() -> Column:
    return pmod(sampling_hash("car_sk", seed=0), FOLDS).cast(INT)


def _linear_term() -> Column:
    return sum(col(name) * col(f"per_{name}") for name in _FEATURES)


@dataclass(frozen=True)
class PriceModel:
    """The slopes, per-make intercepts and per-model intercepts of every fit."""

    slopes: DataFrame
    make_levels: DataFrame
    model_levels: DataFrame

    @classmethod
    def learn(cls, offers: DataFrame) -> PriceModel:
        """Fit on offers with car attributes, a positive ``price_rub`` and ``effective_from``."""
        sums = reliable_checkpoint(_sums_per_model(offers))
        slopes = _fit_slopes(sums)
        residuals = sums.join(broadcast(slopes), "fit").select(
            "fit",
            *NAME,
            "n",
            "overall",
            _quantize(col("log_price") - _linear_term()).alias("rest"),
        )

        def shrink_to_prior(
            residual_sum: Column, n: Column, prior_col: str, prior_weight: float
        ) -> Column:
            return (residual_sum + prior_weight * col(prior_col)) / (n + prior_weight)

        makes = residuals.groupBy("fit", "mark_key", "overall").agg(
            shrink_to_prior(
                F.sum("rest"), F.sum("n"), "overall", _MAKE_PRIOR_CARS
            ).alias("make_level")
        )
        makes = reliable_checkpoint(makes.drop("overall"))
        model_intercept = shrink_to_prior(
            col("rest"), col("n"), "make_level", _MODEL_PRIOR_CARS
        )
        models = auto_broadcast_lookup_join(residuals, makes, ["fit", "mark_key"])
        return cls(
            slopes,
            makes,
            reliable_checkpoint(
                models.select("fit", *NAME, model_intercept.alias("model_level"))
            ),
        )

    @classmethod
    def load(cls, store: VersionedStore) -> PriceModel:
        """Load the most recently saved model from ``store``."""
        return cls(*(store.read(field.name) for field in fields(cls)))

    def save(self, store: VersionedStore) -> None:
        """Save the model to ``store``. The caller is responsible for publishing it."""
        for field in fields(self):
            store.replace(field.name, getattr(self, field.name))

    def price(self, cars: DataFrame, at: Column) -> DataFrame:
        """Add ``fair_price`` as of ``at`` to cars outside the training set."""
        return self._priced(cars, at, lit(_FULL_FIT_ID))

    def price_held_out(self, cars: DataFrame, at: Column) -> DataFrame:
        """Add an out-of-fold ``fair_price`` prediction to cars from the training set."""
        return self._priced(cars, at, _assign_fold())

    def _priced(self, cars: DataFrame, at: Column, fit_id: Column) -> DataFrame:
        log_price = coalesce("model_level", "make_level", "overall") + _linear_term()
        clipped_log_price = least(greatest(log_price, lit(-100.0)), lit(100.0))
        df = (
            _features(cars, at)
            .withColumn("fit", fit_id)
            .join(broadcast(self.slopes), "fit")
        )
        df = auto_broadcast_lookup_join(
            df, self.make_levels, ["fit", "mark_key"], "left"
        )
        df = auto_broadcast_lookup_join(df, self.model_levels, ["fit", *NAME], "left")
        return df.select(*cars.columns, exp(clipped_log_price).alias("fair_price"))


def _sums_per_model(offers: DataFrame) -> DataFrame:
    """Aggregate counts, sums and cross-products per fit and model over each fit's training folds."""
    cars = _features(offers, col("effective_from")).withColumn(
        "log_price", _quantize(log(col("price_rub").cast("double")))
    )
    per_fold = cars.groupBy(_assign_fold().alias("fold"), *NAME).agg(
        count("*").alias("n"),
        *(F.sum(name).alias(name) for name in _VALUES),
        *(F.sum(col(a) * col(b)).alias(name) for name, (a, b) in _PRODUCTS.items()),
    )
    fit_ids = array_remove(sequence(lit(0), lit(_FULL_FIT_ID)), col("fold"))
    return (
        per_fold.withColumn("fit", explode(fit_ids))
        .groupBy("fit", *NAME)
        .agg(*(F.sum(name).alias(name) for name in ("n", *_VALUES, *_PRODUCTS)))
    )


def _fit_slopes(sums: DataFrame) -> DataFrame:
    """Fit ridge regression on within-model variation, with one 3x3 system and output row per fit."""
    totals = sums.groupBy("fit").agg(
        *((F.sum(name) / F.sum("n")).alias(name) for name in _VALUES),
        *(
            F.sum(col(name) - col(a) * col(b) / col("n")).alias(name)
            for name, (a, b) in _PRODUCTS.items()
        ),
    )

    def solve(row: Row | None) -> list[float]:
        if row is None:
            return [0.0] * len(_VALUES)
        scatter = np.array([row[name] for name in _PRODUCTS]).reshape(
            len(_FEATURES), -1
        )
        ridge = _RIDGE_PENALTY * np.eye(len(_FEATURES))
        slopes = np.linalg.solve(scatter[:, :-1] + ridge, scatter[:, -1]).round(6)
        intercept = row.log_price - slopes @ [row[name] for name in _FEATURES]
        return [float(intercept), *slopes.tolist()]

    totals_by_fit = {row.fit: row for row in totals.collect()}
    fits = [
        (fit_id, *solve(totals_by_fit.get(fit_id)))
        for fit_id in range(_FULL_FIT_ID + 1)
    ]
    return literal_dataframe(sums.sparkSession, _SLOPES_SCHEMA, fits)


def median_log_error(predictions: DataFrame) -> float | None:
    """Return the median absolute log error of ``fair_price`` against ``price_rub``; 0.1 is about 10%."""
    error = F.abs(log(col("fair_price") / col("price_rub").cast("double")))
    return predictions.agg(percentile_approx(error, 0.5)).first()[0]
