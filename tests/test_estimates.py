"""Compare approximate aggregates with exact results, and bitmap churn counts with Python sets."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    make_date,
    trunc,
    when,
)

from pricetrail.plans import estimates, snapshots
from pricetrail.schemas import DIMENSION, HISTORY, SNAPSHOT_ROWS, TIMESTAMP
from tests.support import (
    at,
    car_row,
    dimension_row,
    make_df,
    collect_sorted_rows,
    version_row,
)


def test_quantiles_are_observed_prices_within_rank_tolerance(spark):
    rng = random.Random(0)
    marks = {1: "Many", 2: "Few", 3: "One"}
    versions = [
        version_row(
            0,
            car_sk,
            f"{rng.uniform(0, 1e7):.2f}",
            at("2024-01-05"),
            rate="80.12345678",
        )
        for car_sk in [1] * 20_000 + [2] * 7 + [3, 4]
    ]
    dimension_df = make_df(
        spark, DIMENSION, (dimension_row(*pair) for pair in marks.items())
    )
    actual = estimates.price_quantiles(
        make_df(spark, HISTORY, versions), dimension_df
    ).collect()

    assert {row.mark for row in actual} == set(marks.values())
    for row in actual:
        prices = sorted(
            v["price_rub"] for v in versions if marks.get(v["car_sk"]) == row.mark
        )
        assert row.n_versions == len(prices)
        for quantile, price in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert (
                abs(prices.index(price) + 1 - quantile * len(prices))
                <= 0.01 * len(prices) + 1
            )


def test_distinct_totals_count_each_car_once_across_makes_and_months(spark):
    df = spark.range(300_000).select(
        when(col("id") > 9, col("id") % 70_001).alias("id"),
        when(col("id") < 20, "rare").when(col("id") % 2 == 0, "even").alias("mark"),
        make_date(lit(2024), col("id") % 3 + 1, lit(9))
        .cast(TIMESTAMP)
        .alias("collected_at"),
    )
    month = trunc("collected_at", "month").cast(TIMESTAMP).alias("month")
    exact_df = df.dropna().cube("mark", month).agg(count("*"), count_distinct("id"))
    estimated_rows = collect_sorted_rows(estimates.estimate_distinct_cars(df))
    for actual, expected in zip(
        estimated_rows, collect_sorted_rows(exact_df), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.05, abs=2)


def test_overlap_approximates_jaccard_for_large_small_and_disjoint_snapshots(spark):
    ids_by_file = {
        "a": range(60_000),
        "b": range(20_000, 90_000),
        "c": range(50),
        "d": range(-50, 0),
    }
    df = spark.sql("SELECT NULL AS id, 'without ids' AS source_filename")
    for filename in "aabcd":
        ids_df = spark.range(ids_by_file[filename].start, ids_by_file[filename].stop)
        df = df.union(ids_df.withColumn("source_filename", lit(filename)))
    actual = {
        (a, b): jaccard
        for a, b, jaccard in estimates.estimate_snapshot_overlap(df).collect()
    }
    expected = {
        (a, b): len({*ids_by_file[a]} & {*ids_by_file[b]})
        / len({*ids_by_file[a], *ids_by_file[b]})
        for a, b in itertools.combinations(ids_by_file, 2)
    }
    assert actual == pytest.approx(expected, abs=0.03)


def test_churn_is_exact_when_snapshots_span_multiple_bitmaps(spark):
    rng = random.Random(0)
    offers_by_file = defaultdict(lambda: defaultdict(set))
    for file, car_id, _ in itertools.product(range(190), range(30), range(2)):
        if car_id == 0 or (file >= car_id * 6 and rng.random() < 0.6):
            offer = rng.choice([1, 2, None]), rng.choice(["USD", None])
            offers_by_file[f"{file:03d}"][car_id].add(offer)
    rows = [
        car_row(car_id, *offer) | {"source_filename": file}
        for file, offers_by_car in offers_by_file.items()
        for car_id, offers in offers_by_car.items()
        for offer in offers
    ]

    expected, seen_ids, previous = [], set(), {}
    for file, current in offers_by_file.items():
        added = current.keys() - previous.keys()
        removed = previous.keys() - current.keys()
        repriced = [
            car_id
            for car_id in current
            if previous.get(car_id, current[car_id]) != current[car_id]
        ]
        counts = map(
            len, (current, added - seen_ids, added & seen_ids, removed, repriced)
        )
        expected.append((file, *counts, len(removed) > len(previous) / 5))
        seen_ids, previous = seen_ids | current.keys(), current
    assert (
        collect_sorted_rows(
            snapshots.snapshot_churn(make_df(spark, SNAPSHOT_ROWS, rows))
        )
        == expected
    )
