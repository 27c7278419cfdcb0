import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, exp, log, when

from pricetrail.functions.dates import timestamp_ntz_literal
from pricetrail.models import anomalies, forecast, price_index, queries, training
from pricetrail.models.delisting import RiskModel
from pricetrail.models.segments import Segmentation, get_latest_offers
from pricetrail.models.valuation import PriceModel
from pricetrail.plans.dynamics import time_weighted_prices
from pricetrail.plans.listings import initial_prices
from pricetrail.schemas import DIMENSION, HISTORY, RATE_ARCHIVE
from pricetrail.sources.store import VersionedStore
from pricetrail.sources.tables import read_tables, table_path
from tests.support import (
    assert_same_rows,
    at,
    dimension_row,
    make_df,
    collect_sorted_rows,
    run_sql,
    version_row,
)


def learn(job, spark, folder, model, **options):
    table_paths = table_path(folder, "fact_cars"), table_path(folder, "dim_cars")
    return job(spark, *table_paths, str(model), **options).figures, VersionedStore(
        spark, model
    )


def test_price_index_matches_regression_with_car_and_month_fixed_effects(spark):
    rng = random.Random(0)
    observations = [
        (car_sk, month, rng.randint(50, 500))
        for car_sk in range(40)
        for month in rng.sample(range(1, 7), rng.randint(1, 4))
    ]
    disconnected = [(90, 8, 5), (90, 9, 7)]
    zero_priced = [(1, 11, 0)]
    versions = [
        version_row(0, car_sk, price, at(f"2024-{month:02d}-09"))
        for car_sk, month, price in observations + disconnected + zero_priced
    ]
    actual = sorted(
        price_index.same_car_price_index(make_df(spark, HISTORY, versions)).collect()
    )

    design_matrix = [
        [m == n for n in range(2, 7)] + [c == n for n in range(40)]
        for c, m, _ in observations
    ]
    effects = np.linalg.lstsq(
        np.array(design_matrix, float), np.log([price for *_, price in observations])
    )[0]
    index = [row.price_index for row in actual]
    assert index[:6] == pytest.approx([100, *(100 * np.exp(effects[:5]))], rel=1e-9)
    assert index[6:] == [None, None]
    assert sum(row.n_cars for row in actual) == len(observations + disconnected)


ON_SALE_PREDICATE = """EXISTS (FROM fact_cars v WHERE v.car_sk = dim_cars.car_sk
    AND effective_from <= '{0}' AND coalesce(effective_to, 'infinity') > '{0}')"""
PRICE_SQL = """SELECT car_sk, {0}(price_rub ORDER BY effective_from, sk) AS price
    FROM fact_cars JOIN dim_cars USING (car_sk) GROUP BY car_sk HAVING price > 0"""
INVENTORY_SQL = f"""SELECT car_sk, NOT {ON_SALE_PREDICATE.format("2024-03-13 12:00:00")}
    FROM dim_cars WHERE {ON_SALE_PREDICATE.format("2024-02-12 12:00:00")}"""


@pytest.mark.parametrize(
    ("query", "cars", "lowest", "highest"),
    [
        (queries.fair_price_model, PRICE_SQL.format("first"), 1e-50, 1e50),
        (queries.market_segments, PRICE_SQL.format("last"), 1, 6),
        (queries.delisting_risk_model, INVENTORY_SQL, 0, 1),
    ],
    ids=["fair price", "segment", "risk"],
)
def test_every_eligible_car_is_scored(
    spark, awkward_folder, query, cars, lowest, highest
):
    scored_rows = query(spark, awkward_folder).collect()
    assert_same_rows(
        [row[:2] for row in scored_rows], run_sql(awkward_folder, cars).fetchall()
    )
    assert scored_rows and all(lowest <= row[2] <= highest for row in scored_rows)


def test_fair_price_model_halves_baseline_error_and_scores_unseen_cars(
    spark, data_dir, tmp_path
):
    metrics, store = learn(
        training.learn_fair_prices, spark, f"{data_dir}/sf0.01", tmp_path
    )
    scores = (
        store.read(training.SCORES_TABLE).select("price_rub", "fair_price").collect()
    )
    log_actual, log_predicted = np.log(np.array(scores, float)).T
    median_error = np.median(abs(log_actual - log_predicted))
    assert median_error <= np.median(abs(log_actual - np.median(log_actual))) / 2
    assert metrics["held_out_median_log_error"] == pytest.approx(
        median_error, abs=0.002
    )

    unseen_cars = [
        dimension_row(1, "Unheard", "Of", engine="two"),
        dimension_row(2, "Orvane", "?", 99999),
    ]
    predictions_df = PriceModel.load(store).price(
        make_df(spark, DIMENSION, unseen_cars), col("last_modified")
    )
    assert [0 < row.fair_price < math.inf for row in predictions_df.collect()] == [
        True,
        True,
    ]


def test_held_out_fair_price_has_no_target_leakage(spark, data_dir):
    def predict_held_out(offers_df):
        predictions_df = PriceModel.learn(offers_df).price_held_out(
            offers_df, col("effective_from")
        )
        return dict(collect_sorted_rows(predictions_df, "car_sk", "fair_price"))

    offers_df = initial_prices(
        *read_tables(spark, f"{data_dir}/sf0.001", "fact_cars", "dim_cars")
    )
    before = predict_held_out(offers_df)
    perturbed_car_sk = min(before)
    factor = when(col("car_sk") == perturbed_car_sk, 1000).otherwise(1)
    after = predict_held_out(
        offers_df.withColumn("price_rub", col("price_rub") * factor).repartition(3)
    )
    assert after[perturbed_car_sk] == before[perturbed_car_sk]
    assert after != before


def test_delisting_risk_is_predictive_without_lookahead_bias(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.1"
    as_of = at("2024-02-12 12:00")
    metrics, store = learn(
        training.learn_delisting_risk, spark, folder, tmp_path, at=as_of
    )
    assert metrics["auc"] >= 0.58
    assert metrics["mean_risk"] == pytest.approx(metrics["share_gone"], abs=0.08)

    history_df, dimension_df = read_tables(spark, folder, "fact_cars", "dim_cars")
    known_effective_to = when(
        col("effective_to") <= timestamp_ntz_literal(as_of), col("effective_to")
    )
    started_df = history_df.filter(
        col("effective_from") <= timestamp_ntz_literal(as_of)
    )
    as_of_df = started_df.withColumn("effective_to", known_effective_to)
    scores = collect_sorted_rows(store.read(training.SCORES_TABLE), "car_sk", "risk")
    for model in (
        RiskModel.learn(as_of_df.repartition(3), dimension_df, as_of),
        RiskModel.load(store),
    ):
        assert_same_rows(model.score(as_of_df, dimension_df, as_of).collect(), scores)


def test_segments_are_compact_ordered_by_price_and_deterministic(
    spark, data_dir, tmp_path
):
    folder = f"{data_dir}/sf0.01"
    _, store = learn(training.learn_segments, spark, folder, tmp_path)
    cars_df = get_latest_offers(*read_tables(spark, folder, "fact_cars", "dim_cars"))
    assert Segmentation.learn(cars_df.repartition(5), 6) == Segmentation.load(store)

    segmented_df = cars_df.join(
        store.read(training.SCORES_TABLE).drop("price_rub"), "car_sk"
    )
    rows = collect_sorted_rows(
        segmented_df, "segment", "price_rub", "year_of_manufacture", "engine_volume"
    )
    segment, price, year, engine = np.array(rows, float).T
    features = np.column_stack([np.log(price), year, engine])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segment == segment_id].mean(axis=0) for segment_id in range(1, 7)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(features)), segment.astype(int) - 1]
    assert np.mean(assigned_distances == distances.min(axis=1)) >= 0.95
    assert assigned_distances.sum() <= 0.45 * (features**2).sum()
    assert np.all(
        np.diff([price[segment == segment_id].mean() for segment_id in range(1, 7)]) > 0
    )


def test_forecast_is_accurate_on_held_out_month(spark, data_dir):
    tables = "fact_cars", "dim_cars", "rate_archive"
    history_df, dimension_df, rates_df = read_tables(
        spark, f"{data_dir}/sf0.01", *tables
    )
    train_df = history_df.filter(
        col("effective_from") < timestamp_ntz_literal(at("2024-01-15"))
    )
    actual_df = (
        time_weighted_prices(history_df)
        .filter("weighted_price > 0")
        .join(dimension_df, "car_sk")
        .groupBy("mark", "model", "month")
        .agg(exp(avg(log("weighted_price"))).alias("actual"))
    )
    forecast_df = forecast.forecast_model_prices(
        train_df, dimension_df, rates_df, coverage=0.8
    )
    rows = forecast_df.join(actual_df, ["mark", "model", "month"]).collect()

    assert len(rows) > 100 and {row.month for row in rows} == {at("2024-02-01")}
    assert all(row.low_price <= row.forecast_price <= row.high_price for row in rows)
    assert (
        0.7
        <= np.mean([row.low_price <= row.actual <= row.high_price for row in rows])
        <= 0.9
    )
    assert (
        np.median([abs(math.log(row.forecast_price / row.actual)) for row in rows])
        < 0.05
    )


def test_injected_anomalies_rank_highest(spark):
    offers_by_car = {
        n: [(100, "USD")] * (n % 9 + 1) + [(95, "USD")] * 5 for n in range(200)
    } | {
        901: [(100, "USD"), (110, "USD")] * 5,
        902: [(100, "USD"), (100, "EUR")] * 5,
        903: [(100, "USD")] * 5 + [(1000, "USD")] * 5,
    }
    days = [at("2024-01-01") + timedelta(days=day) for day in range(20)]
    versions = [
        version_row(
            0, car_sk, price, days[day], days[day + 1], currency, rate=f"80.{day % 3}"
        )
        for car_sk, offers in offers_by_car.items()
        for day, (price, currency) in enumerate(offers)
    ]
    tables = make_df(spark, HISTORY, versions), make_df(
        spark, DIMENSION, [dimension_row(901)]
    )
    ranked = sorted(anomalies.rank_price_histories(*tables).collect())

    assert [row.place for row in ranked] == list(range(1, len(offers_by_car) + 1))
    reasons = {row.car_sk: row.reason for row in ranked[:3]}
    assert reasons == {901: "see_saw", 902: "currency_hopping", 903: "price_jump"}
    assert {row.reason for row in ranked[3:]} == {"ordinary"}


def test_risk_and_forecast_models_use_oldest_months_of_long_history(spark):
    start = at("2021-01-10")
    active_versions = [
        version_row(1, 1, 100, start),
        version_row(2, 2, 100, start + timedelta(days=915)),
    ]
    early_delistings = [
        version_row(n, n, 900, start, start + timedelta(days=20)) for n in range(3, 33)
    ]
    cars_df = make_df(
        spark, DIMENSION, (dimension_row(n, model=f"A{n // 4}") for n in range(1, 33))
    )

    def run_models(versions):
        history_df = make_df(spark, HISTORY, versions)
        as_of = start + timedelta(days=915)
        weights = RiskModel.learn(history_df, cars_df, as_of).weights
        forecast_df = forecast.forecast_model_prices(
            history_df, cars_df, make_df(spark, RATE_ARCHIVE, []), 0.99
        )
        return weights["log_days_listed"], forecast_df.first().low_price

    (baseline_weight, baseline_low), (weight, low) = run_models(
        active_versions
    ), run_models(active_versions + early_delistings)
    assert weight < 0 == baseline_weight and low < 90 < baseline_low
