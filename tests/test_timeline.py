import random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from pricetrail.operators import timeline
from pricetrail.operators.sizing import HOT_KEY_ROWS_SETTING
from pricetrail.operators.timeline import Timeline
from pricetrail.schemas import INT, TEXT, columns
from pricetrail.session import settings
from tests.support import make_df

SCHEMA = columns(key=TEXT, step=INT, value=INT)


def generate_skewed_rows():
    rng = random.Random(0)
    keys = ["hot"] * 6 + [None] * 3 + [f"cold {n}" for n in range(8)]
    steps = rng.sample(range(1000), 120)
    return [
        {
            "key": rng.choice(keys),
            "step": step,
            "value": rng.choice([None, rng.randrange(99)]),
        }
        for step in steps
    ]


@pytest.mark.parametrize("hot_key_rows", ["1", "15", "1000"])
def test_window_functions_match_python_reference(spark, hot_key_rows):
    rows = generate_skewed_rows()
    value_col = col("value")
    with settings(spark, {HOT_KEY_ROWS_SETTING: hot_key_rows}):
        windowed = Timeline(make_df(spark, SCHEMA, rows), ["key"], ["step"]).look(
            before=timeline.lag_struct("value"),
            after=timeline.lead_struct("value"),
            peak=timeline.preceding_max(value_col),
            floor=timeline.following_min(value_col),
            behind=timeline.adjacent_values(col("step"), 3),
            ahead=timeline.adjacent_values(col("step"), 3, ahead=True),
        )
        result = windowed.look(
            records=timeline.preceding_sum((value_col > col("peak")).eqNullSafe(True))
        )
        actual_rows = result.rows.collect()

    assert len(actual_rows) == len(rows)
    for key in {row["key"] for row in rows}:
        key_rows = sorted(
            (row for row in actual_rows if row.key == key), key=lambda row: row.step
        )
        steps = [row.step for row in key_rows]
        values = [row.value for row in key_rows]
        new_max_count = 0
        for i, row in enumerate(key_rows):
            preceding, following = values[:i], values[i + 1 :]
            assert row.before == ((preceding[-1],) if preceding else None)
            assert row.after == ((following[0],) if following else None)
            assert row.peak == max(
                (v for v in preceding if v is not None), default=None
            )
            assert row.floor == min(
                (v for v in following if v is not None), default=None
            )
            assert row.behind == steps[:i][::-1][:3]
            assert row.ahead == steps[i + 1 :][:3]
            assert row.records == new_max_count
            new_max_count += None not in (row.value, row.peak) and row.value > row.peak


def test_hot_key_is_split_across_partitions(spark):
    df = spark.range(4000).withColumn("key", col("id") % 1)
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, {HOT_KEY_ROWS_SETTING: "200", **no_coalesce_conf}):
        windowed_df = (
            Timeline(df, ["key"], ["id"]).look(before=timeline.lag_struct("id")).rows
        )
        partition_sizes = [
            row["count"]
            for row in windowed_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 4000
    assert max(partition_sizes) < 2400
