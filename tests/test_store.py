import pytest
from pyspark.sql.functions import col, floor, lit

from pricetrail.sources.scratch import create_scratch_folder
from pricetrail.sources.store import VersionedStore


def ids(df):
    return sorted(row.id for row in df.collect())


def id_bucket_column():
    return floor(col("id") / 10)


def test_multi_table_publish_is_atomic(spark, tmp_path):
    writer = VersionedStore(spark, tmp_path)
    writer.replace("a", spark.range(1))
    writer.publish()
    writer.replace("a", spark.range(2))
    writer.append("b", spark.range(3))

    reader_before = VersionedStore(spark, tmp_path)
    writer.publish()
    reader_after = VersionedStore(spark, tmp_path)
    assert ids(reader_before.read("a")) == [0] and not reader_before.has("b")
    assert ids(reader_after.read("a")) == [0, 1] and ids(reader_after.read("b")) == [
        0,
        1,
        2,
    ]


def test_second_concurrent_writer_fails_to_publish(spark, tmp_path):
    first = VersionedStore(spark, tmp_path)
    second = VersionedStore(spark, tmp_path)
    first.notes["by"], second.notes["by"] = "first", "second"
    first.publish()
    with pytest.raises(FileExistsError):
        second.publish()
    assert VersionedStore(spark, tmp_path).notes == {"by": "first"}


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    store = VersionedStore(spark, tmp_path)
    store.append("t", spark.range(30).withColumn("tag", lit("old")), id_bucket_column())
    unaffected_files = sorted(store.read("t", ["0", "2"]).inputFiles())

    store.upsert(
        "t",
        spark.range(12, 14).withColumn("tag", lit("new")),
        id_bucket_column(),
        ["id"],
    )
    assert ids(store.read("t")) == list(range(30))
    assert ids(store.read("t").filter("tag = 'new'")) == [12, 13]
    assert sorted(store.read("t", ["0", "2"]).inputFiles()) == unaffected_files
    (unused_folder,) = store.unused_folders()
    assert unused_folder.endswith("/part=1")


def test_append_writes_one_file_per_partition(spark, tmp_path):
    store = VersionedStore(spark, tmp_path)
    store.append("t", spark.range(100).repartition(8), id_bucket_column())
    assert len(store.read("t").inputFiles()) == len(store.parts("t")) == 10


def test_unknown_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(LookupError, match="no table named cars"):
        VersionedStore(spark, tmp_path).read("cars")


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert create_scratch_folder(spark, "test").startswith(
        spark.sparkContext.getCheckpointDir()
    )
