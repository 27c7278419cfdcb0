import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pricetrail.functions.dates import timestamp_ntz_literal
from pricetrail.functions.names import snapshot_name
from pricetrail.jobs.loading import backfill
from pricetrail.jobs.queries import late_snapshot_splice
from pricetrail.jobs.splice import splice_late_snapshots
from pricetrail.operators.scd2 import in_force
from pricetrail.sources.tables import read_tables
from tests.installation import (
    FRIDAY,
    MONDAY,
    SATURDAY,
    THURSDAY,
    PipelineHarness,
    stopping,
)
from tests.support import car_row, collect_sorted_rows


@pytest.mark.parametrize(
    "late", [{3}, {0, 2, 3, 5}], ids=["one", "first, adjacent and apart"]
)
def test_spliced_history_matches_in_order_load(spark, site, tmp_path, late):
    rng = random.Random(0)
    baseline = PipelineHarness(spark, tmp_path / "punctual")
    snapshots = [
        (
            THURSDAY + timedelta(days=day),
            [
                car_row(n, rng.choice([1, 1, 2]), mark=f"as typed on day {day}")
                for n in [*rng.sample(range(150), 110), 1000 + day]
            ],
        )
        for day in range(7)
    ]
    for day, snapshot in enumerate(snapshots):
        baseline.drop(*snapshot)
        if day not in late:
            site.drop(*snapshot)
    backfill(*baseline.locations)
    backfill(*site.locations)
    keys_before = set(
        collect_sorted_rows(site.open().history(), "sk", "car_sk", "price_rub")
    )

    late_files = [site.drop(*snapshots[day]) for day in sorted(late)]
    assert splice_late_snapshots(*site.locations).taken == late_files

    spliced_df = site.open().history()
    assert collect_sorted_rows(spliced_df.drop("sk")) == collect_sorted_rows(
        baseline.open().history().drop("sk")
    )
    assert len(site.history()) == spliced_df.count()
    assert keys_before <= set(
        collect_sorted_rows(spliced_df, "sk", "car_sk", "price_rub")
    )
    assert collect_sorted_rows(site.open().dimension()) == collect_sorted_rows(
        baseline.open().dimension()
    )


def test_splice_is_atomic_and_idempotent_and_rejects_invalid_files(site):
    site.drop(THURSDAY)
    site.drop(MONDAY)
    backfill(*site.locations)
    state_before = site.state()
    valid_file = site.drop(FRIDAY)
    invalid_file = site.drop(SATURDAY, [car_row(1, None)])
    with stopping():
        splice_late_snapshots(*site.locations)
    assert site.state() == state_before

    result = splice_late_snapshots(*site.locations)
    assert (result.taken, result.refused) == (
        [valid_file],
        {invalid_file: "null_value"},
    )
    state_after = site.state()
    assert splice_late_snapshots(*site.locations).taken == []
    assert site.state() == state_after


def test_manually_edited_history_changes_only_within_late_snapshot_intervals(
    spark, data_dir
):
    folder = f"{data_dir}/sf0.001"
    stored_df, snapshots_df = read_tables(spark, folder, "fact_cars", "snapshot_rows")
    spliced_df = late_snapshot_splice(spark, folder)
    late_df = snapshots_df.filter(
        col("source_filename") < stored_df.agg(F.max("source_filename")).scalar()
    )
    timestamps = [
        timestamp
        for (timestamp,) in collect_sorted_rows(
            late_df.select("collected_at").distinct()
        )
    ]

    def get_prices_as_of(history_df, timestamp):
        active_df = history_df.filter(in_force(timestamp_ntz_literal(timestamp)))
        return collect_sorted_rows(
            active_df, "car_sk", "currency_code_foreign", "price_foreign"
        )

    assert (
        timestamps and spliced_df.select("sk").distinct().count() == spliced_df.count()
    )
    for timestamp in timestamps:
        late_snapshot_df = late_df.filter(
            col("collected_at") == timestamp_ntz_literal(timestamp)
        )
        assert get_prices_as_of(spliced_df, timestamp) == collect_sorted_rows(
            late_snapshot_df, "id", "currency", "price"
        )
        for unaffected_time in (
            timestamp - timedelta(microseconds=1),
            timestamp + timedelta(days=5),
        ):
            assert get_prices_as_of(spliced_df, unaffected_time) == get_prices_as_of(
                stored_df, unaffected_time
            )
