"""Test single- and multi-snapshot SCD2 merges against a pure Python reference implementation."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType

from pricetrail.functions.dates import timestamp_ntz_literal
from pricetrail.operators.scd2 import Scd2Table
from pricetrail.operators.sizing import HOT_KEY_ROWS_SETTING
from pricetrail.schemas import INT, TIMESTAMP, columns
from pricetrail.session import settings
from tests.support import assert_same_rows, at, make_df

VALUE_SCD2 = Scd2Table("key", ("value",))
VERSION_SCHEMA = columns(
    key=INT,
    value=INT,
    effective_from=TIMESTAMP,
    effective_to=TIMESTAMP,
    is_current=BooleanType(),
)
START = at("2024-01-01")
HELD_VALUE = -1


def get_load_time(load_no):
    return START + timedelta(days=load_no)


def generate_scenario(seed, num_loads, choices):
    """Generate zero to three stored versions per key, and snapshots of random key subsets."""
    rng = random.Random(seed)
    stored = [
        dict(
            zip(
                VERSION_SCHEMA.names,
                (key, rng.choice([1, 2, None]), START, None, True),
                strict=True,
            )
        )
        for key in range(300)
        for _ in range(rng.choice([0, 1, 1, 2, 3]))
    ]
    snapshots = [
        {key: rng.choice(choices) for key in range(300) if rng.random() < 0.8}
        for _ in range(num_loads)
    ]
    return stored, snapshots


def compute_expected_versions(stored, snapshots):
    versions = [dict(version) for version in stored]
    for load_no, snapshot in enumerate(snapshots, start=1):
        for version in versions:
            if version["is_current"] and snapshot.get(version["key"], "gone") not in (
                HELD_VALUE,
                version["value"],
            ):
                version |= {"effective_to": get_load_time(load_no), "is_current": False}
        current_keys = {version["key"] for version in versions if version["is_current"]}
        versions += [
            dict(
                zip(
                    VERSION_SCHEMA.names,
                    (key, value, get_load_time(load_no), None, True),
                    strict=True,
                )
            )
            for key, value in snapshot.items()
            if value != HELD_VALUE and key not in current_keys
        ]
    return [version.values() for version in versions]


@pytest.mark.parametrize("hot_key_rows", ["2", "1000"])
def test_single_snapshot_merge_matches_reference(spark, hot_key_rows):
    stored, (snapshot,) = generate_scenario(0, 1, [1, 2, None])
    snapshot_df = make_df(
        spark, VERSION_SCHEMA[:2], ({"key": k, "value": v} for k, v in snapshot.items())
    )
    with settings(spark, {HOT_KEY_ROWS_SETTING: hot_key_rows}):
        merged_df = VALUE_SCD2.merge(
            make_df(spark, VERSION_SCHEMA, stored),
            snapshot_df,
            timestamp_ntz_literal(get_load_time(1)),
        )
    assert_same_rows(merged_df.collect(), compute_expected_versions(stored, [snapshot]))


@pytest.mark.parametrize("loads", [1, 2, 7])
@pytest.mark.parametrize(
    "choices",
    [[1, 1, 2, None], [1, 1, 2, HELD_VALUE, HELD_VALUE]],
    ids=["plain", "held"],
)
def test_multi_snapshot_merge_matches_reference(spark, loads, choices):
    stored, snapshots = generate_scenario(loads, loads, choices)
    snapshot_rows = [
        {"key": key, "value": value, "load_no": load_no}
        for load_no, snapshot in enumerate(snapshots, start=1)
        for key, value in snapshot.items()
    ]
    load_times = [
        {"load_no": load_no, "loaded_at": get_load_time(load_no)}
        for load_no in range(1, loads + 1)
    ]
    runs_df = VALUE_SCD2.runs(
        make_df(spark, columns(VERSION_SCHEMA[:2], load_no=INT), snapshot_rows),
        col("value").eqNullSafe(HELD_VALUE),
    )
    load_times_df = make_df(
        spark, columns(load_no=INT, loaded_at=TIMESTAMP), load_times
    )
    merged_df = VALUE_SCD2.merge_runs(
        make_df(spark, VERSION_SCHEMA, stored), runs_df, load_times_df
    )
    assert_same_rows(
        merged_df.drop("from_load").collect(),
        compute_expected_versions(stored, snapshots),
    )
