"""Test the shuffles, sorts and staging that determine the cost of merging large snapshots."""

from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from pricetrail.jobs import merging
from pricetrail.jobs.loading import backfill
from pricetrail.operators import keys
from pricetrail.operators.bitmaps import bitmap_semi_join
from pricetrail.operators.sizing import BROADCAST_BYTES_SETTING
from pricetrail.schemas import SNAPSHOT_ROWS
from pricetrail.session import settings
from tests.installation import FRIDAY, THURSDAY, WEEK_SNAPSHOTS, EXPECTED_WEEK_HISTORY
from tests.support import assert_same_rows, car_row, make_df, collect_sorted_rows
from tests.test_operators import create_pairs_df


def test_surrogate_keys_are_assigned_before_versions_are_enriched(site):
    for snapshot_time in WEEK_SNAPSHOTS:
        site.drop(snapshot_time)
    with mock.patch.object(
        keys, "pin_as_table", wraps=keys.pin_as_table
    ) as mock_pin_as_table:
        backfill(*site.locations)
    base_columns = {"car_sk", "price_foreign", "currency_code_foreign", "ex_rate"}
    staged_columns = [
        set(call.args[0].columns) for call in mock_pin_as_table.call_args_list
    ]
    assert staged_columns == [base_columns | {"from_load", "to_load", "sk"}]
    assert site.history() == EXPECTED_WEEK_HISTORY


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_bitmap_semi_join_is_exact(spark, broadcast_bytes):
    ids = [-(2**63), -65, -64, -1, 0, 1, 63, 63, 64, 2**63 - 1, None]
    left_rows = [(scope, n) for scope in (1, 2, None) for n in ids]
    right_rows = left_rows[::2] * 2
    with settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        result_df = bitmap_semi_join(
            create_pairs_df(spark, left_rows),
            create_pairs_df(spark, right_rows),
            ["a"],
            "b",
        )
    assert_same_rows(
        result_df.collect(),
        [row for row in left_rows if row in right_rows and None not in row],
    )


def test_open_and_closed_versions_use_concurrent_writers_to_avoid_sort(spark, site):
    original_parquet = DataFrameWriter.parquet
    writer_limits = []

    def write_and_record_limit(writer, path):
        if "/fact_cars/" in path:
            writer_limits.append(
                int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
            )
        original_parquet(writer, path)

    site.drop(THURSDAY)
    with mock.patch.object(DataFrameWriter, "parquet", write_and_record_limit):
        backfill(*site.locations)
    assert writer_limits and min(writer_limits) > 2
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_dimension_deduplication_sorts_only_earliest_rows_per_car(spark):
    rows = [
        car_row(1, 5) | {"collected_at": snapshot_time}
        for snapshot_time in WEEK_SNAPSHOTS
    ]
    rows += [
        car_row(1, 5, mark="AUDI") | {"collected_at": THURSDAY},
        car_row(1, 5, mark="A"),
    ]
    rows += [car_row(2, 5, mark=None) | {"collected_at": THURSDAY}]
    rows += [car_row(2, 5) | {"collected_at": FRIDAY}]
    with mock.patch.object(
        merging, "first_per_key", wraps=merging.first_per_key
    ) as mock_first_per_key:
        cars_df = merging.first_seen(make_df(spark, SNAPSHOT_ROWS, rows))
    expected = [(1, "AUDI", THURSDAY), (2, "Audi", FRIDAY)]
    assert collect_sorted_rows(cars_df, "car_sk", "mark", "last_modified") == expected
    assert mock_first_per_key.call_args.args[0].count() == 3
