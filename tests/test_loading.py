import random
from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from pricetrail.jobs import loading, report
from pricetrail.jobs.catch_up import QUARANTINE_TABLE, catch_up
from pricetrail.operators.scd2 import Scd2Table
from pricetrail.plans.dynamics import register_view
from pricetrail.plans.history import integrity_violations
from pricetrail.sources.store import VersionedStore
from pricetrail.sources.warehouse import Warehouse
from pricetrail.streaming.feeds import watch_snapshots
from tests.installation import (
    FRIDAY,
    MONDAY,
    SATURDAY,
    THURSDAY,
    WEEK_SNAPSHOTS,
    EXPECTED_WEEK_HISTORY,
    PipelineHarness,
    stopping,
)
from tests.support import at, car_row, fetch_row, collect_sorted_rows, write_parquet


def test_nightly_loads_build_expected_history_dimension_and_view(spark, site):
    for snapshot_time in WEEK_SNAPSHOTS:
        filename = site.drop(snapshot_time)
        assert loading.load_snapshot(*site.locations).taken == [filename]
    assert site.history() == EXPECTED_WEEK_HISTORY
    assert collect_sorted_rows(
        site.open().dimension(), "car_sk", "mark", "engine_volume", "last_modified"
    ) == [
        (1, "Audi", "2.0", THURSDAY),
        (2, "BMW", "2.0", THURSDAY),
        (3, "Honda", "2.0", THURSDAY),
        (4, "Audi", "2.0", FRIDAY),
    ]

    register_view(site.open().history(), site.open().dimension())
    dynamics_df = spark.sql(
        "SELECT mark, month(month), round(avg_price), price_range FROM car_price_dynamics"
    )
    assert list(map(tuple, dynamics_df.collect())) == [
        ("Audi", 5, 863628, 163117),
        ("BMW", 5, 1802234, 0),
        ("BMW", 6, 1620000, 0),
        ("Honda", 5, 16627, 0),
        ("Audi", 5, 1215000, 0),
    ]


def test_rejected_snapshot_leaves_state_unchanged(site):
    assert loading.load_snapshot(*site.locations).refused == {
        site.snapshots: "no_snapshot"
    }
    site.drop(FRIDAY)
    loading.load_snapshot(*site.locations)
    state_before = site.state()
    for snapshot_time, cars, reason in [
        (THURSDAY, [car_row(9, 1)], "stale"),
        (MONDAY, [], "empty"),
        (MONDAY, [car_row(9, None)], "null_value"),
        (MONDAY, [car_row(9, 1), car_row(9, 1)], "repeated_id"),
        (
            MONDAY,
            [car_row(99, 1), *(car_row(n, 1, f"X{n}") for n in range(30))],
            "no_rate",
        ),
    ]:
        filename = site.drop(snapshot_time, cars)
        result = loading.load_snapshot(*site.locations)
        assert result.failed and result.refused == {filename: reason}
    unpriced_df = site.open().store.read(loading.UNPRICED)
    assert collect_sorted_rows(unpriced_df, "currency", "n_rows") == sorted(
        (f"X{n}", 1) for n in range(30)
    )
    assert site.state() == state_before


def test_load_is_atomic_and_idempotent(site):
    site.drop(THURSDAY)
    loading.load_snapshot(*site.locations)
    state_before = site.state()
    site.drop(FRIDAY)
    for step in ("replace_current", "publish"):
        with stopping(Warehouse, step):
            loading.load_snapshot(*site.locations)
        assert site.state() == state_before

    loading.load_snapshot(*site.locations)
    state_after = site.state()
    assert [len(table) for table in state_after] == [5, 4]
    assert loading.load_snapshot(*site.locations).taken
    assert site.state() == state_after


def test_load_uses_rate_date_override(site):
    site.drop(THURSDAY, [car_row(1, 100)])
    loading.load_snapshot(*site.locations, rate_date=date(2025, 6, 1))
    assert site.history() == [(1, 8100, THURSDAY, None)]


def test_backfill_matches_nightly_loads_regardless_of_arrival_order(site):
    for snapshot_time in reversed(WEEK_SNAPSHOTS):
        site.drop(snapshot_time)
    invalid_file = site.drop(at("2025-05-30 12:00"), [car_row(1, 5), car_row(1, 6)])
    assert loading.backfill(*site.locations).refused == {invalid_file: "repeated_id"}
    assert site.history() == EXPECTED_WEEK_HISTORY
    assert collect_sorted_rows(
        site.open().dimension().filter("car_sk = 1"), "mark"
    ) == [("Audi",)]

    state_before = site.state()
    loading.backfill(*site.locations)
    assert site.state() == state_before


def test_all_load_modes_build_same_valid_history(spark, tmp_path):
    rng = random.Random(0)
    nightly, backfilled, caught_up, streamed = harnesses = [
        PipelineHarness(spark, tmp_path / n) for n in "abcd"
    ]
    for snapshot_time in WEEK_SNAPSHOTS:
        ids = rng.sample(range(200), 150)
        cars = [
            car_row(n, rng.choice([1, 1, 2]), rng.choice(["USD", "EUR", "EUR"]))
            for n in ids
        ]
        for harness in harnesses:
            harness.drop(snapshot_time, cars)
        loading.load_snapshot(*nightly.locations)
    loading.backfill(*backfilled.locations)
    catch_up(*caught_up.locations, caught_up.path("quarantine"))
    watch_snapshots(*streamed.locations, streamed.path("progress")).awaitTermination()

    history_df = nightly.open().history()
    assert integrity_violations(history_df).isEmpty()
    current_prices = collect_sorted_rows(
        history_df.filter("is_current"), "car_sk", "price_foreign"
    )
    assert current_prices == sorted((row["id"], row["price"]) for row in cars)
    for harness in harnesses[1:]:
        assert harness.history() == nightly.history()
        assert collect_sorted_rows(harness.open().dimension()) == collect_sorted_rows(
            nightly.open().dimension()
        )


def test_sparse_ids_do_not_exhaust_surrogate_keys(site):
    def to_sparse_id(car_id):
        return (car_id - 3) * 2**62

    for snapshot_time, cars in WEEK_SNAPSHOTS.items():
        site.drop(
            snapshot_time, [row | {"id": to_sparse_id(row["id"])} for row in cars]
        )
    loading.backfill(*site.locations)
    assert site.history() == [
        (to_sparse_id(car_id), *rest) for car_id, *rest in EXPECTED_WEEK_HISTORY
    ]
    assert site.open().last_key == len(EXPECTED_WEEK_HISTORY)


@pytest.mark.parametrize("stop", [(Warehouse, "publish"), (loading, "refresh_report")])
def test_nightly_run_can_be_retried_after_failure(spark, site, stop):
    def run_nightly(snapshot_time):
        source = write_parquet(
            site.folder / "cars.parquet", "cars", WEEK_SNAPSHOTS[snapshot_time]
        )
        loading.run_night(
            spark, source, *site.locations[1:], site.path("report"), snapshot_time
        )

    run_nightly(THURSDAY)
    with stopping(*stop):
        run_nightly(FRIDAY)
    run_nightly(FRIDAY)
    report_df = VersionedStore(spark, site.path("report")).read(report.REPORT_TABLE)
    assert collect_sorted_rows(report_df, "car_sk", "price_range") == [
        (1, 1117),
        (2, 0),
        (3, 0),
        (4, 0),
    ]


def test_catch_up_quarantines_invalid_rows_without_delisting_their_cars(spark, site):
    site.drop(THURSDAY, [car_row(n, 100, "EUR") for n in (1, 2, 3, 4)])
    conflicts = [car_row(1, 5), car_row(1, 6), car_row(1, 6)]
    duplicates = [car_row(3, 200, "EUR")] * 2
    friday_file = site.drop(
        FRIDAY,
        [
            *conflicts,
            car_row(2, 5, "RUB"),
            *duplicates,
            car_row(None, 5),
            car_row(None, 6),
        ],
    )
    saturday_file = site.drop(SATURDAY, [car_row(3, None)])
    site.drop(MONDAY, [car_row(1, 100, "EUR"), car_row(3, 200, "EUR")])
    site.drop(at("2025-06-03"), [car_row(1, 100, "EUR")])

    def run_catch_up():
        return catch_up(*site.locations, site.path("quarantine"))

    with stopping(Warehouse, "publish"):
        run_catch_up()
    assert site.history() == []
    assert run_catch_up().refused == {saturday_file: "no_sound_row"}
    assert run_catch_up().taken == []

    assert site.history() == [
        (1, 9011.17, THURSDAY, None),
        (2, 9011.17, THURSDAY, MONDAY),
        (3, 9011.17, THURSDAY, FRIDAY),
        (4, 9011.17, THURSDAY, FRIDAY),
        (3, 18022.34, FRIDAY, at("2025-06-03")),
    ]
    quarantine_df = VersionedStore(spark, site.path("quarantine")).read(
        QUARANTINE_TABLE
    )
    assert collect_sorted_rows(quarantine_df, "source_filename", "id", "reason") == [
        *[(friday_file, 1, "conflicting_id")] * 2,
        (friday_file, 2, "no_rate"),
        *[(friday_file, None, "null_value")] * 2,
        (saturday_file, 3, "null_value"),
    ]


def test_only_snapshots_that_open_a_version_make_older_snapshots_stale(site):
    for snapshot_time, price in ((FRIDAY, 1), (MONDAY, 1), (SATURDAY, 2)):
        filename = site.drop(snapshot_time, [car_row(1, price), car_row(10**9, price)])
        assert loading.load_snapshot(*site.locations).taken == [filename]
    keys = collect_sorted_rows(site.open().history(), "sk", "car_sk")
    assert keys == [(1, 1), (2, 10**9), (3, 1), (4, 10**9)]


def test_catch_up_handles_mixed_line_endings_and_excludes_names_from_main_shuffle(site):
    cars = [car_row(n, 1, "EUR") for n in (1, 2, 3)]
    site.drop(THURSDAY, cars)
    snapshot_path = Path(site.snapshots, site.drop(FRIDAY, cars))
    snapshot_path.write_bytes(snapshot_path.read_bytes().replace(b"\r\n3,", b"\n3,"))
    with mock.patch.object(
        Scd2Table, "runs", autospec=True, side_effect=Scd2Table.runs
    ) as mock_runs:
        assert catch_up(*site.locations, site.path("quarantine")).figures == {
            QUARANTINE_TABLE: 0
        }
    assert site.history() == [(n, 90.1117, THURSDAY, None) for n in (1, 2, 3)]
    assert [
        name for name, dtype in mock_runs.call_args.args[1].dtypes if "string" in dtype
    ] == ["currency_code_foreign"]


def test_nightly_run_falls_back_to_archived_rates_without_valid_document(spark, site):
    for snapshot_time, price, fetched_rates in (
        (THURSDAY, 1, {"USD": 80}),
        (FRIDAY, 2, {"USD": "n/a"}),
    ):
        source = write_parquet(
            site.folder / "cars.parquet", "cars", [car_row(1, price)]
        )
        write_parquet(
            site.rates,
            "rate_documents",
            [fetch_row(1, str(snapshot_time), **fetched_rates)],
        )
        loading.run_night(
            spark, source, *site.locations[1:], site.path("report"), snapshot_time
        )
    assert site.history() == [(1, 80, THURSDAY, FRIDAY), (1, 160, FRIDAY, None)]
