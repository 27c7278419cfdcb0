"""Pipeline harness for the job tests: a snapshot bucket, landed rates and a warehouse."""

import csv
import os
from contextlib import contextmanager
from datetime import UTC, timedelta
from unittest import mock

import pytest

from pricetrail.functions.names import snapshot_name
from pricetrail.jobs.loading import export_snapshot
from pricetrail.schemas import SNAPSHOT
from pricetrail.sources.store import VersionedStore
from pricetrail.sources.warehouse import Warehouse
from tests.support import at, car_row, fetch_row, collect_sorted_rows, write_parquet

THURSDAY, FRIDAY, SATURDAY, MONDAY = (
    at(f"2025-{day} 23:00") for day in ("05-29", "05-30", "05-31", "06-02")
)
RATE_FETCHES = [
    fetch_row(1, "2025-05-29", USD="80,8883", EUR="90,1117", JPY="0,554219"),
    fetch_row(2, "2025-05-30", USD="81", EUR="90,1117", JPY="0,554219"),
    fetch_row(3, "2025-06-02", status=None),
]

_BMW = ("BMW", "X5", 2021)
_HONDA = car_row(3, 30000, "JPY", "Honda", "Civic", 2023)
WEEK_SNAPSHOTS = {
    THURSDAY: [car_row(1, 10000), car_row(2, 20000, "EUR", *_BMW), _HONDA],
    FRIDAY: [car_row(1, 10000), car_row(2, 20000, "EUR", *_BMW), car_row(4, 15000)],
    SATURDAY: [
        car_row(1, 12000, mark="AUDI"),
        car_row(2, 20000, "EUR", *_BMW),
        _HONDA,
        car_row(4, 15000),
    ],
    MONDAY: [car_row(1, 12000), car_row(2, 20000, "USD", *_BMW), _HONDA],
}

# Computed by hand from WEEK_SNAPSHOTS and RATE_FETCHES, ordered by surrogate key.
# Each row is (car_sk, price_rub, effective_from, effective_to).
EXPECTED_WEEK_HISTORY = [
    (1, 808883, THURSDAY, FRIDAY),
    (2, 1802234, THURSDAY, MONDAY),
    (3, 16626.57, THURSDAY, FRIDAY),
    (1, 810000, FRIDAY, SATURDAY),
    (4, 1215000, FRIDAY, MONDAY),
    (1, 972000, SATURDAY, None),
    (3, 16626.57, SATURDAY, None),
    (2, 1620000, MONDAY, None),
]


class PipelineHarness:
    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.snapshots, self.warehouse = self.path("bucket"), self.path("warehouse")
        self.rates = write_parquet(
            folder / "rates.parquet", "rate_documents", RATE_FETCHES
        )
        self.last_arrival = at("2020-01-01")

    @property
    def locations(self):
        return self.spark, self.snapshots, self.rates, self.warehouse

    def path(self, name):
        return str(self.folder / name)

    def drop(self, collected_at, cars=None):
        """Write one CSV file to the bucket, as an external producer would, and return its name."""
        cars = WEEK_SNAPSHOTS[collected_at] if cars is None else cars
        os.makedirs(self.snapshots, exist_ok=True)
        path = os.path.join(self.snapshots, snapshot_name(collected_at))
        with open(path, "w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(file, SNAPSHOT.names)
            writer.writeheader()
            writer.writerows({"collected_at": collected_at} | row for row in cars)
        self.last_arrival += timedelta(seconds=1)
        os.utime(path, (self.last_arrival.replace(tzinfo=UTC).timestamp(),) * 2)
        return snapshot_name(collected_at)

    def export(self, collected_at, cars):
        """Write a snapshot using the library's export job."""
        source = write_parquet(self.folder / "cars.parquet", "cars", cars)
        export_snapshot(self.spark, source, self.snapshots, collected_at)

    def open(self):
        return Warehouse(self.spark, self.warehouse)

    def history(self):
        """Validate keys and current flags, then return versions in EXPECTED_WEEK_HISTORY format."""
        versions = sorted(self.open().history().collect())
        assert len({v.sk for v in versions}) == len(versions)
        assert all(v.is_current == (v.effective_to is None) for v in versions)
        return [
            (v.car_sk, float(v.price_rub), v.effective_from, v.effective_to)
            for v in versions
        ]

    def state(self):
        return collect_sorted_rows(self.open().history()), collect_sorted_rows(
            self.open().dimension()
        )


@contextmanager
def stopping(owner=VersionedStore, method="publish"):
    """Make the enclosed job fail at ``method``, by default after writing but before publishing."""
    with mock.patch.object(owner, method, side_effect=RuntimeError("stopped")):
        with pytest.raises(Exception, match="stopped"):
            yield
