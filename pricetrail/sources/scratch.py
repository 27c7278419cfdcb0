"""Checkpointing of intermediate results to shared storage, so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

from pricetrail.sources.files import Location

_DENSE_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}


def _local_folder() -> str:
    folder = tempfile.mkdtemp(prefix="pricetrail-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def _checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or _local_folder())
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder under ``spark.checkpoint.dir`` that is deleted on application exit."""
    return Location(spark, _checkpoint_folder(spark)).make_temporary_child(prefix).uri


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage with a reliable checkpoint."""
    _checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def pin_as_table(rows: DataFrame, dense: bool = False) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table.

    Unlike :func:`reliable_checkpoint`, later reads get column pruning and accurate size statistics.
    ``dense`` enables delta encoding and zstd, which suit sorted or sequential numbers.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    rows.write.options(**_DENSE_PARQUET if dense else {}).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
