"""Shared helpers for corpus operators: document normalization, sampling and staging tables."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    max_by,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
    zip_with,
)

from pricetrail.operators.sizing import get_shuffle_partitions
from pricetrail.session import settings
from pricetrail.sources.scratch import pin_as_table

_STAGING_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Upstream shuffle files are no longer needed once the table has been written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage, clean up its shuffle files and read it back."""
    with settings(df.sparkSession, _STAGING_CONF):
        return pin_as_table(df)


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = coalesce("text", lit("")).alias("text")
    return documents.select(col("doc_id").cast("long"), text)


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Return one full row per ``doc_id``, for operators that compare documents to each other.

    Rows with a null id cannot be referenced and are dropped. Among rows with the same id, the one
    whose text sorts last is kept. Text is shuffled only if there are duplicate ids.
    """
    documents = documents.filter(col("doc_id").isNotNull())
    if documents.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return documents
    row = max_by(struct("*"), struct("text", to_json(struct("*"))))
    return documents.groupBy("doc_id").agg(row.alias("row")).select("row.*")


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows with the smallest ``doc_id`` hashes.

    The input is prefiltered to a small multiple of the sample size. Otherwise every partition
    would send ``max_rows`` rows to a single task.
    """
    fraction = min((2 * max_rows + 100) / max(df.count(), 1), 1.0)
    id_hash = shiftrightunsigned(xxhash64("doc_id"), 2)
    return (
        df.filter(id_hash < int(fraction * 2**62))
        .orderBy(id_hash, *df.columns)
        .limit(max_rows)
    )


def sample_labelled(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return a deterministic training sample of up to ``max_rows`` (``text``, ``label``) rows.

    ``labels`` has ``doc_id`` and ``label``; labels other than 0 and 1 are ignored. Examples are
    deduplicated by text, and conflicting labels resolve to 1.
    """
    valid_labels = labels.filter(col("label").isin(0, 1))
    sampled_labels = (
        sample_by_hash(
            valid_labels.select(col("doc_id").cast("long"), col("label").cast("int")),
            max_rows,
        )
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    examples = select_texts(documents).join(broadcast(sampled_labels), "doc_id")
    return materialize(examples.groupBy("text").agg(F.max("label").alias("label")))


def get_task_count(df: DataFrame, total_size: float, size_per_task: float) -> int:
    """Return the task count needed for ``total_size``, at least the shuffle partition count."""
    return max(
        get_shuffle_partitions(df.sparkSession), math.ceil(total_size / size_per_task)
    )


def text_digest(text: Column | str) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, for use as a compact key."""
    return unhex(substring(sha2(text, 256), 1, 32))


def remove_byte_ranges(data: Column, starts: Column, stops: Column) -> Column:
    """Remove the byte ranges ``[start, stop)`` from ``data``. They must be sorted and disjoint."""
    retained_segments = zip_with(
        array_prepend(stops, 0),
        array_append(starts, length(data)),
        lambda start, stop: substring(data, start + 1, stop - start).cast("string"),
    )
    return array_join(retained_segments, "").cast("binary")
