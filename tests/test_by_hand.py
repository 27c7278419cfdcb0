"""Tests against results computed by hand, independently of the SQL, from six versions of three cars."""

from datetime import date
from decimal import Decimal
from itertools import product

import pytest

from pricetrail.named_queries import discover_queries
from tests.support import (
    at,
    car_row,
    dimension_row,
    fetch_row,
    version_row,
    write_tables,
)

JAN_1, JAN_10, FEB_1, FEB_5 = map(
    at, ("2024-01-01", "2024-01-10", "2024-02-01", "2024-02-05")
)
FIRST, SECOND, THIRD, NEWEST = (
    f"cars-{day}.csv" for day in (JAN_1, JAN_10, FEB_1, FEB_5)
)


def snapshot_rows(filename, collected_at, *cars):
    return [
        row | {"collected_at": collected_at, "source_filename": filename}
        for row in cars
    ]


def archived_rate_row(day, currency, rate):
    return {
        "rate_date": at(day).date(),
        "currency": currency,
        "unit_rate": Decimal(rate),
    }


TABLES = {
    "dim_cars": [dimension_row(1, year=2022), dimension_row(2, year=2020)],
    "fact_cars": [
        version_row(1, 1, 100, JAN_1, JAN_10, rate=2),
        version_row(2, 1, 100, JAN_10, FEB_1, rate=3),
        version_row(3, 1, 80, FEB_1, rate=4),
        version_row(4, 2, 25, JAN_1, JAN_10, "EUR", rate=2),
        version_row(5, 2, 20, FEB_1, None, "EUR", rate=4),
        version_row(6, 3, 10, JAN_10, FEB_1, rate=3),
    ],
    "rate_archive": [
        archived_rate_row("2023-02-01", "USD", 1),
        archived_rate_row("2023-02-02", "USD", 2),
        archived_rate_row("2024-02-01", "USD", 4),
        archived_rate_row("2024-02-01", "JPY", 1),
    ],
    "rate_documents": [fetch_row(1, "2024-02-01", USD=5, EUR=4)],
    "snapshot_files": [
        {"file_name": THIRD, "last_modified": FEB_1},
        {"file_name": NEWEST, "last_modified": at("2024-02-06")},
    ],
    "snapshot_rows": [
        *snapshot_rows(
            THIRD,
            FEB_1,
            car_row(1, 80),
            car_row(1, 80),
            car_row(2, None),
            car_row(2, 0, mark=""),
        ),
        *snapshot_rows(
            NEWEST, FEB_5, car_row(1, 80), car_row(3, 10), car_row(4, 1, "EUR")
        ),
    ],
    "cars": [
        car_row(1, 1),
        car_row(2, 1, year=2020),
        car_row(3, 1, model="Q5"),
        car_row(4, 1, mark="BMW"),
    ],
    "car_catalog": [
        car_row(7, 0),
        car_row(7, 0),
        car_row(5, 0, mark="AUDI\xa0"),
        car_row(None, 0, mark="BMW"),
    ],
    "car_changes": [
        {"change_id": change_id, "car_id": car_id, "changed_at": day}
        for change_id, (car_id, day) in enumerate(
            [(1, JAN_1), (None, JAN_1), (9, JAN_10), (9, FEB_1)]
        )
    ],
}

CUBE_CELLS = {
    (JAN_1, None): (3, 2, 550 / 3, 50, 300, 250),
    (JAN_1, 2022): (2, 1, 250.0, 200, 300, 100),
    (JAN_1, 2020): (1, 1, 50.0, 50, 50, 0),
    (FEB_1, None): (2, 2, 200.0, 80, 320, 240),
    (FEB_1, 2022): (1, 1, 320.0, 320, 320, 0),
    (FEB_1, 2020): (1, 1, 80.0, 80, 80, 0),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by-hand"), **TABLES)


@pytest.mark.parametrize(
    ("name", "options", "missing"),
    [
        ("single_currency_rate", {"currency": "CHF"}, "CHF"),
        ("convert_fixed_rate", {}, "USD"),
    ],
)
def test_missing_rate_raises_lookup_error(spark, folder, name, options, missing):
    with pytest.raises(LookupError, match=missing):
        discover_queries()[name](spark, folder, **options)
