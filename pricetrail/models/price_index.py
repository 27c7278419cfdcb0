"""A monthly fixed-effects price index based on within-car price changes.

A car's monthly log price is modelled as a car effect plus a month effect. Eliminating the car
effects leaves one linear equation per month. Spark aggregates the coefficients, so the system
solved on the driver scales with the number of months rather than the number of cars.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    inline,
    log,
    size,
    sort_array,
    struct,
)

from pricetrail.functions.money import mean_from_sum
from pricetrail.plans.dynamics import aggregate_monthly_prices
from pricetrail.schemas import DOUBLE, KEY, TIMESTAMP, columns
from pricetrail.sources.literal import literal_dataframe

_INDEX_SCHEMA = columns(month=TIMESTAMP, n_cars=KEY, price_index=DOUBLE)


def same_car_price_index(history: DataFrame) -> DataFrame:
    """Compute the index: 100 in the first month, null in months not connected to it by shared cars."""
    terms = _build_normal_equations(history).collect()
    months = sorted({term.month for term in terms})
    month_positions = {month: index for index, month in enumerate(months)}
    matrix = np.zeros((len(months),) * 2)
    rhs = np.zeros(len(months))
    n_cars = {}
    for term in terms:
        row = month_positions[term.month]
        column = month_positions[term.other_month]
        matrix[row, column] -= term.weight
        if row == column:
            matrix[row, row] += term.n_cars
            rhs[row], n_cars[term.month] = term.deviation, term.n_cars

    levels = {
        index: 100 * math.exp(effect)
        for index, effect in _solve_month_effects(matrix, rhs).items()
    }
    rows = [
        (month, n_cars[month], levels.get(month_positions[month])) for month in months
    ]
    return literal_dataframe(history.sparkSession, _INDEX_SCHEMA, rows)


def _build_normal_equations(history: DataFrame) -> DataFrame:
    """Aggregate the normal equation terms for each pair of months with cars in common.

    Cars observed in the same set of months are pre-aggregated, so pairs are generated once per set.
    """
    log_price = log(mean_from_sum(col("total_price"), col("n_prices"))).alias(
        "log_price"
    )
    cars = (
        aggregate_monthly_prices(history.filter(col("price_rub") > 0))
        .groupBy("car_sk")
        .agg(
            sort_array(collect_list(struct("month", log_price))).alias("seen"),
            avg(log_price).alias("own_mean"),
        )
    )
    per_month_set = (
        cars.select(col("seen.month").alias("months"), "own_mean", inline("seen"))
        .groupBy("months", "month")
        .agg(
            count("*").alias("n_cars"),
            F.sum(col("log_price") - col("own_mean")).alias("deviation"),
        )
    )
    return (
        per_month_set.withColumn("weight", col("n_cars") / size("months"))
        .withColumn("other_month", explode("months"))
        .groupBy("month", "other_month")
        .agg(*(F.sum(name).alias(name) for name in ("weight", "n_cars", "deviation")))
    )


def _solve_month_effects(matrix: np.ndarray, rhs: np.ndarray) -> dict[int, float]:
    """Solve for the effects of months connected to month 0, whose effect is fixed at zero."""
    if not len(rhs):
        return {}
    connected = np.arange(len(rhs)) == 0
    for _ in range(len(rhs)):
        connected = connected | (matrix[connected] != 0).any(axis=0)
    free_indices = np.flatnonzero(connected)[1:]
    effects = np.linalg.solve(
        matrix[np.ix_(free_indices, free_indices)], rhs[free_indices]
    )
    return {0: 0.0, **dict(zip(free_indices.tolist(), effects.tolist(), strict=True))}
