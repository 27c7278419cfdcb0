"""JDBC tests against an embedded in-memory database; no server is started."""

from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from pricetrail.functions.dates import month_start
from pricetrail.jobs.loading import backfill, export_snapshot, load_snapshot
from pricetrail.plans.dynamics import monthly_report
from pricetrail.schemas import CARS
from pricetrail.sources.bucket import Bucket
from pricetrail.sources.jdbc import Database
from tests.installation import THURSDAY
from tests.support import at, car_row, make_df, collect_sorted_rows


@pytest.fixture
def database(spark):
    return Database.embedded(spark)


def test_read_partitions_are_balanced_with_skewed_keys(spark, database):
    ids = [-(2**63), *range(400), *range(10**15, 10**15 + 400), 2**63 - 1, None]
    cars_df = make_df(
        spark, CARS, (car_row(n, "0.01", mark=" O'Neil\n🚗 ") for n in ids)
    )
    database.append("cars", cars_df)
    result_df = database.read("cars", "id")
    assert result_df.schema.simpleString() == CARS.simpleString()
    assert collect_sorted_rows(result_df) == collect_sorted_rows(cars_df)
    assert (
        result_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 200
    )


def test_exports_manually_created_table(site, database):
    database.execute(
        [
            "CREATE TABLE cars (id INT PRIMARY KEY, mark CLOB, model CLOB, engine_volume"
            " NUMERIC(3, 1), year_of_manufacture INT, currency VARCHAR(3), price NUMERIC(9))",
            "INSERT INTO cars VALUES (1, 'Audi', 'A4', 2.0, 2022, 'USD', 100)",
        ]
    )
    export_snapshot(site.spark, database.url, site.snapshots, THURSDAY)
    exported_df = Bucket(site.spark, site.snapshots).read_newest()
    assert collect_sorted_rows(exported_df, *CARS.names) == [
        tuple(car_row(1, 100).values())
    ]


def test_replace_is_atomic_across_tables(spark, database):
    long_text_df = spark.range(2).withColumn("text", lit("я" * 40_000))
    database.execute(['CREATE TABLE strict ("id" BIGINT CHECK ("id" < 5))'])
    for _ in range(2):
        database.replace({"texts": long_text_df, "strict": spark.range(3)})
    with pytest.raises(Exception, match="check constraint"):
        database.replace({"texts": long_text_df.limit(1), "strict": spark.range(9)})
    assert collect_sorted_rows(database.read("texts", "id")) == collect_sorted_rows(
        long_text_df
    )
    assert database.read("strict", "id").count() == 3


def test_duplicates_from_task_retry_do_not_reach_target_table(spark, database):
    original_append = database.append
    tables_with_duplicates = []

    def append_with_one_duplicate(table, rows):
        original_append(table, rows)
        if not tables_with_duplicates and not rows.isEmpty():
            tables_with_duplicates.append(table)
            original_append(table, rows.limit(1))

    with mock.patch.object(database, "append", append_with_one_duplicate):
        database.replace({"numbers": spark.range(3)})
    assert tables_with_duplicates and collect_sorted_rows(
        database.read("numbers", "id")
    ) == [(0,), (1,), (2,)]


def get_change_counts(result):
    return [
        result.figures[name]
        for name in ("cars added", "versions closed", "versions added")
    ]
