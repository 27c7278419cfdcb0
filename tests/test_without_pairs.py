"""Test queries that avoid pairwise joins against all-pairs SQL on large groups of similar cars."""

import random
from datetime import timedelta

import pytest

from pricetrail.operators.sizing import HOT_KEY_ROWS_SETTING
from pricetrail.plans import queries
from pricetrail.session import settings
from tests.support import (
    assert_matches_sql,
    at,
    dimension_row,
    version_row,
    write_tables,
)


@pytest.fixture(scope="module")
def crowd(tmp_path_factory):
    """Write tables with few distinct prices and weekly dates, so ties and 14-day gaps are common."""
    rng, versions = random.Random(0), []
    for car_sk in range(400):
        week_offset = rng.randrange(120)
        for _ in range(rng.randint(1, 3)):
            start = at("2022-01-03 12:00") + timedelta(weeks=week_offset)
            duration_weeks = rng.choice([-1, 0, 1, 1, 2, 12, None, None])
            end = (
                None
                if duration_weeks is None
                else start + timedelta(weeks=duration_weeks)
            )
            price = rng.choice([100, 100, 110, 120, rng.randrange(90, 130)])
            versions.append(version_row(len(versions), car_sk, price, start, end))
            week_offset += rng.randint(0, 2)
    cars = [
        dimension_row(n, year=rng.choice([2022] * 9 + [2000 + n % 20]))
        for n in range(400)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowd"), fact_cars=versions, dim_cars=cars
    )


def test_fixture_produces_relisting_chains_of_varied_sizes(spark, crowd):
    chain_sizes = {
        row.n_cars for row in queries.relisting_chains(spark, crowd).collect()
    }
    assert {1, 2, 3} < chain_sizes and max(chain_sizes) > 8


@pytest.mark.parametrize("hot_key_rows", ["5", "100000"])
@pytest.mark.parametrize(
    "query",
    [queries.relisting_chains, queries.comparable_cars, queries.daily_stock_value],
)
def test_query_matches_all_pairs_sql(spark, crowd, query, hot_key_rows):
    with settings(spark, {HOT_KEY_ROWS_SETTING: hot_key_rows}):
        assert_matches_sql(spark, query, crowd)
