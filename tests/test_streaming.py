"""Test streaming jobs against batch SQL, with out-of-order input, a crash and a replayed batch."""

import random
from pathlib import Path
from unittest import mock

import pytest

from pricetrail.jobs.car_table import CarTable, fill_cars
from pricetrail.plain_sql import load_query_sql
from pricetrail.sources.store import VersionedStore
from pricetrail.sources.tables import open_table, table_path
from pricetrail.streaming import feeds, figures, queries
from tests.awkward import make_edge_case_tables
from tests.installation import (
    FRIDAY,
    MONDAY,
    SATURDAY,
    THURSDAY,
    WEEK_SNAPSHOTS,
    EXPECTED_WEEK_HISTORY,
    stopping,
)
from tests.support import (
    assert_same_rows,
    at,
    car_row,
    fetch_row,
    collect_sorted_rows,
    run_sql,
    write_parquet,
)


def crash_after_publishing(start):
    """Run a stream that fails after publishing but before Spark commits, forcing a batch replay."""
    original_publish = VersionedStore.publish

    def publish_and_fail(store):
        original_publish(store)
        raise RuntimeError("stopped")

    with mock.patch.object(VersionedStore, "publish", publish_and_fail):
        with pytest.raises(Exception, match="stopped"):
            start().awaitTermination()


class ShuffledFileFeed:
    """Feed an edge-case table to a stream as three files of randomly ordered rows."""

    def __init__(self, spark, folder, tables_dir):
        self.spark, self.tables = spark, tables_dir
        self.inbox = str(folder / "inbox")
        self.target = str(folder / "target")
        self.progress = str(folder / "progress")

    def run(self, table_name, start, after_first=lambda: None):
        rows = make_edge_case_tables(seed=1)[table_name]
        random.Random(0).shuffle(rows)

        def write_batch(batch_index):
            write_parquet(
                Path(self.inbox, f"{batch_index}.parquet"),
                table_name,
                rows[batch_index::3],
            )

        write_batch(0)
        start().awaitTermination()
        after_first()
        write_batch(1)
        with stopping():
            start().awaitTermination()
        crash_after_publishing(start)
        write_batch(2)
        start().awaitTermination()
        return VersionedStore(self.spark, self.target)

    def expected(self, query):
        return run_sql(self.tables, load_query_sql(query)).fetchall()


@pytest.fixture
def feed(spark, tmp_path, awkward_folder):
    return ShuffledFileFeed(spark, tmp_path, awkward_folder)


def test_fallback_rates(spark, feed):
    locations = feed.inbox, feed.target, feed.progress
    store = feed.run(
        "rate_documents", lambda: feeds.watch_rate_documents(spark, *locations)
    )
    fallback_df = store.read(feeds.FALLBACK_RATES).drop("fetched_at")
    assert_same_rows(
        fallback_df.collect(), feed.expected(queries.stream_last_good_rates)
    )
    invalid_fetch_ids = collect_sorted_rows(store.read("bad_documents"), "fetch_id")
    assert invalid_fetch_ids and len(invalid_fetch_ids) == len(set(invalid_fetch_ids))


def test_price_conversion(spark, feed):
    locations = (
        feed.inbox,
        table_path(feed.tables, "rate_documents"),
        feed.target,
        feed.progress,
    )
    store = feed.run(
        "snapshot_rows", lambda: feeds.convert_arriving_rows(spark, *locations)
    )
    priced_rows, diverted_rows = (
        store.read(t).collect() for t in (feeds.PRICED_ROWS, feeds.DIVERTED_ROWS)
    )
    assert {row.route for row in priced_rows} == {"priced"}
    assert_same_rows(
        priced_rows + diverted_rows, feed.expected(queries.stream_price_conversion)
    )


def test_running_conversion_picks_up_new_rates(spark, tmp_path, feed):
    def write_rate_and_snapshot(day, rate):
        document = fetch_row(rate, str(day), USD=rate)
        row = car_row(1, 1) | {"collected_at": day, "source_filename": str(day)}
        write_parquet(
            tmp_path / "rates" / f"{rate}.parquet", "rate_documents", [document]
        )
        staging_path = write_parquet(Path(feed.inbox, ".draft"), "snapshot_rows", [row])
        Path(staging_path).rename(Path(feed.inbox, f"{rate}.parquet"))

    write_rate_and_snapshot(THURSDAY, 80)
    locations = feed.inbox, str(tmp_path / "rates"), feed.target, feed.progress
    query = feeds.convert_arriving_rows(
        spark, *locations, every="1 second", files_per_batch=1
    )
    try:
        query.processAllAvailable()
        write_rate_and_snapshot(FRIDAY, 81)
        # The first call may return based on a directory listing started before the file arrived.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        VersionedStore(spark, feed.target).read(feeds.PRICED_ROWS), "rub"
    ) == [(80,), (81,)]


def test_weekly_stats(spark, feed):
    locations = feed.inbox, feed.target, feed.progress
    store = feed.run(
        "snapshot_rows", lambda: figures.watch_weekly_stats(spark, *locations)
    )
    expected = feed.expected(queries.stream_weekly_model_stats)
    assert_same_rows(figures.read_weekly_stats(store).collect(), expected)


def test_price_alerts(spark, feed):
    locations = feed.inbox, feed.target, feed.progress
    store = feed.run(
        "snapshot_rows", lambda: figures.watch_price_alerts(spark, *locations)
    )
    expected = feed.expected(queries.stream_price_alerts)
    assert_same_rows(store.read(figures.PRICE_ALERTS).collect(), expected)


def test_monthly_report(spark, feed):
    locations = (
        feed.inbox,
        table_path(feed.tables, "dim_cars"),
        feed.target,
        feed.progress,
    )
    store = feed.run(
        "fact_cars", lambda: figures.watch_monthly_report(spark, *locations)
    )
    expected = feed.expected(queries.stream_price_dynamics)
    assert_same_rows(figures.read_monthly_report(store).collect(), expected)


def test_car_changes(spark, feed):
    def get_inserted_ids():
        cars_df = CarTable(VersionedStore(spark, feed.target)).cars()
        return set(
            collect_sorted_rows(cars_df.filter("origin = 'insert'"), "origin_id", "id")
        )

    def start():
        return feeds.watch_car_changes(spark, feed.inbox, feed.target, feed.progress)

    fill_cars(spark, table_path(feed.tables, "cars"), feed.target)
    first_batch_ids = set()
    store = feed.run(
        "car_changes",
        start,
        after_first=lambda: first_batch_ids.update(get_inserted_ids()),
    )
    cars = CarTable(store).cars().collect()
    expected = feed.expected(queries.stream_car_changes)
    assert_same_rows([row[1:] for row in cars], [row[1:] for row in expected])
    assert len({row.id for row in cars}) == len(cars)
    assert first_batch_ids and first_batch_ids < get_inserted_ids()


def test_snapshots_are_merged_once_and_in_order(site):
    def start():
        return feeds.watch_snapshots(*site.locations, site.path("progress"))

    start().awaitTermination()
    site.drop(THURSDAY)
    crash_after_publishing(start)
    site.drop(FRIDAY)
    site.drop(SATURDAY)
    empty_file = site.drop(at("2025-06-03"), [])
    start().awaitTermination()
    stale_file = site.drop(at("2025-05-31 08:00"), [car_row(9, 1)])
    site.drop(MONDAY, [car_row(9, 1)])
    site.export(MONDAY, WEEK_SNAPSHOTS[MONDAY])
    start().awaitTermination()

    assert site.history() == EXPECTED_WEEK_HISTORY
    rejected_df = (
        site.open().store.read(feeds.ARRIVALS_TABLE).filter("verdict != 'accepted'")
    )
    assert collect_sorted_rows(rejected_df, "file_name", "verdict") == [
        (stale_file, "stale"),
        (empty_file, "empty"),
    ]


def test_empty_corrected_and_nested_files_are_each_validated_once(site):
    def start():
        return feeds.watch_snapshots(*site.locations, site.path("progress"))

    thursday_file = site.drop(THURSDAY)
    Path(site.snapshots, thursday_file).write_bytes(b"")
    start().awaitTermination()
    site.drop(THURSDAY)
    with stopping():
        start().awaitTermination()
    start().awaitTermination()
    friday_path = Path(site.snapshots, site.drop(FRIDAY))
    Path(site.snapshots, "daily").mkdir()
    friday_path.rename(Path(site.snapshots, "daily", friday_path.name))
    start().awaitTermination()
    release = site.open().store.release
    start().awaitTermination()

    assert site.open().store.release == release and len(site.history()) == 5
    assert collect_sorted_rows(
        site.open().store.read(feeds.ARRIVALS_TABLE), "file_name", "verdict"
    ) == [
        (thursday_file, "accepted"),
        (thursday_file, "empty"),
        (friday_path.name, "accepted"),
    ]


def test_price_update_rewrites_only_affected_id_partition(spark, feed):
    def process_snapshot(day, cars):
        rows = [row | {"collected_at": day, "source_filename": "a"} for row in cars]
        write_parquet(Path(feed.inbox, f"{day:%d}.parquet"), "snapshot_rows", rows)
        figures.watch_price_alerts(
            spark, feed.inbox, feed.target, feed.progress
        ).awaitTermination()
        return set(
            VersionedStore(spark, feed.target).read(figures.ASKING_PRICES).inputFiles()
        )

    files_before = process_snapshot(
        THURSDAY, [car_row(n * 10**6, 100) for n in range(3)]
    )
    assert (
        len(files_before & process_snapshot(FRIDAY, [car_row(0, 50)]))
        == len(files_before) - 1
        == 2
    )
    assert collect_sorted_rows(
        VersionedStore(spark, feed.target).read(figures.PRICE_ALERTS), "id"
    ) == [(0,)]


def test_car_changes_do_not_rewrite_base_files_until_compaction(spark, feed, tmp_path):
    def list_base_files():
        return VersionedStore(spark, feed.target).read("cars").inputFiles()

    def apply_change(change_id, kind):
        change = dict(
            change_id=change_id,
            change_kind=kind,
            car_id=change_id,
            changed_at=FRIDAY,
            price=5,
        )
        write_parquet(Path(feed.inbox, f"{change_id}.parquet"), "car_changes", [change])
        locations = feed.inbox, feed.target, feed.progress
        feeds.watch_car_changes(spark, *locations, fold_every=2).awaitTermination()
        return collect_sorted_rows(
            open_table(spark, feed.target, "cars"), "id", "price"
        )

    fill_cars(
        spark,
        write_parquet(tmp_path / "cars", "cars", [car_row(1, 9), car_row(2, 9)]),
        feed.target,
    )
    files_before = list_base_files()
    assert (
        apply_change(1, "update") == [(1, 5), (2, 9)]
        and list_base_files() == files_before
    )
    assert apply_change(2, "delete") == [(1, 5)] and list_base_files() != files_before
