"""Incremental exact deduplication of a folder of documents, using Structured Streaming.

Texts are duplicates if they are identical after removing ASCII whitespace. For each digest, RocksDB
stores the row count, the id and locator of the retained row, and the locator of the first row seen
(``witness``). State never expires. A locator is a file path and row index, so the state holds no
text. Later rows with the same digest are compared with the first byte by byte to detect collisions.

The state is a streaming aggregation, so duplicates are partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    current_timestamp,
    length,
    lit,
    lower,
    max_by,
    posexplode,
    replace,
    sha2,
    struct,
    substring,
    unhex,
)
from pyspark.sql.streaming import DataStreamWriter

from pricetrail.llm.corpus import materialize
from pricetrail.operators.joins import lookup_join
from pricetrail.session import settings
from pricetrail.sources.files import LATE_FILE_OPTIONS, Location, to_exact_glob

_DOCUMENTS_SCHEMA = "doc_id long, text string"
_LOCATOR_SCHEMA = "struct<file: string, row: long>"
_DEDUP_PRIORITY_SCHEMA = f"struct<shortness: int, unnamed: boolean, doc_id: long, locator: {_LOCATOR_SCHEMA}>"
_TABLE_SCHEMAS = {
    "arrivals": f"sha256 binary, arrived_at timestamp, claim {_DEDUP_PRIORITY_SCHEMA}",
    "groups": f"digest binary, group_size long, keeper {_DEDUP_PRIORITY_SCHEMA}, witness {_LOCATOR_SCHEMA}",
    "collisions": "digest binary",
}
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise each partition's database preallocates megabytes of disk, even when nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


class ExactDeduplicator:
    """Deduplicates the Parquet files in ``source``, storing state and checkpoints in ``folder``.

    Files may be added to the source, but must not change. State is keyed by the first
    ``digest_bytes`` of the SHA-256 hash. A shorter digest reduces state size without affecting
    results, because hash collisions are detected and resolved.
    """

    def __init__(
        self, spark: SparkSession, source: str, folder: str, digest_bytes: int = 16
    ) -> None:
        self._spark = spark
        self._source = source
        self._folder = Location(spark, folder)
        self._digest = substring("sha256", 1, digest_bytes)

    def update(self, files_per_batch: int | None = None) -> ExactDeduplicator:
        """Ingest files added since the last call. If interrupted, call again to resume."""
        for table in _TABLE_SCHEMAS:
            (self._folder / table).make_folder()
        documents = self._stream(
            to_exact_glob(self._source), _DOCUMENTS_SCHEMA, files_per_batch
        )
        arrivals = documents.select(
            unhex(sha2(_content(), 256)).alias("sha256"),
            current_timestamp().alias("arrived_at"),
            _dedup_priority().alias("claim"),
        )
        sink = arrivals.writeStream.format("parquet").option(
            "path", self._path("arrivals")
        )
        self._run("arrivals", sink)

        arrivals = self._stream(
            self._path("arrivals"), _TABLE_SCHEMAS["arrivals"], files_per_batch
        )
        arrivals = arrivals.withColumn("digest", self._digest)
        first_seen = F.min(struct("arrived_at", "claim.locator"))["locator"]
        groups = arrivals.groupBy("digest").agg(
            *_group_aggregates(), first_seen.alias("witness")
        )
        self._run(
            "groups",
            groups.writeStream.outputMode("update").foreachBatch(self._log_groups),
        )
        self._run("collisions", arrivals.writeStream.foreachBatch(self._check_hits))
        return self

    def verdicts(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row.

        Among duplicates, the row with the most characters is kept. Ties are broken by lowest id
        (nulls last), then by file and row order. Null text is treated as empty and matches any
        whitespace-only text. Every row is counted, even if its id is duplicated or null. An empty
        source produces no rows.
        """
        arrivals = self._read("arrivals").withColumn("digest", self._digest)
        collisions = self._read("collisions").distinct()
        if collisions.isEmpty():
            df = lookup_join(arrivals, self._groups(), ["digest"])
        else:
            non_colliding = lookup_join(
                arrivals, self._groups().join(collisions, "digest", "anti"), ["digest"]
            )
            colliding = lookup_join(arrivals, collisions, ["digest"], "left_semi")
            colliding = self._with_content(
                colliding.withColumn("locator", col("claim.locator"))
            )
            resolved = lookup_join(
                colliding,
                colliding.groupBy("content").agg(*_group_aggregates()),
                ["content"],
            )
            df = non_colliding.unionByName(resolved, allowMissingColumns=True)
        return df.select(
            col("claim.doc_id").alias("doc_id"),
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (col("claim.locator") == col("keeper.locator")).alias("kept"),
            lower(F.hex("sha256")).alias("text_sha256"),
        )

    def _groups(self) -> DataFrame:
        """Return the latest state per digest. Groups only grow, so batch replays are idempotent."""
        latest = max_by(struct("group_size", "keeper", "witness"), "group_size")
        groups = self._read("groups").groupBy("digest").agg(latest.alias("latest"))
        return groups.select("digest", "latest.*")

    def _log_groups(self, updated_groups: DataFrame, _batch_id: int) -> None:
        updated_groups.write.mode("append").parquet(self._path("groups"))

    def _check_hits(self, arrivals: DataFrame, _batch_id: int) -> None:
        """Record hash collisions: digests where a new row's content differs from the first seen."""
        first_seen = (
            self._read("groups").filter("group_size > 1").select("digest", "witness")
        )
        arrivals = arrivals.select("digest", "claim.locator")
        hits = lookup_join(arrivals, first_seen.distinct(), ["digest"]).filter(
            "locator != witness"
        )
        locators = posexplode(array("witness", "locator")).alias("is_hit", "locator")
        df = self._with_content(hits.select("digest", locators).distinct())
        originals = df.filter("is_hit = 0").select(
            "digest", col("content").alias("original")
        )
        pairs = lookup_join(df.filter("is_hit = 1"), originals, ["digest"])
        collisions = pairs.filter("content != original").select("digest").distinct()
        collisions.write.mode("append").parquet(self._path("collisions"))

    def _with_content(self, df: DataFrame) -> DataFrame:
        """Look up each row's ``content`` by ``locator``, reading only the referenced files."""
        df = materialize(df)
        files = [row.file for row in df.select("locator.file").distinct().collect()]
        source = df.sparkSession.read.schema(_DOCUMENTS_SCHEMA).parquet(self._source)
        contents = source.filter(col("_metadata.file_path").isin(files)).select(
            _locator().alias("locator"), "text"
        )
        joined = contents.join(df.hint("shuffle_hash"), "locator")
        return materialize(joined.withColumn("content", _content()).drop("text"))

    def _run(self, name: str, writer: DataStreamWriter) -> None:
        writer = writer.option("checkpointLocation", self._path(f"progress/{name}"))
        with settings(self._spark, _STATE_STORE_CONF):
            writer.trigger(availableNow=True).start().awaitTermination()

    def _stream(self, path: str, schema: str, files_per_batch: int | None) -> DataFrame:
        rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        return self._spark.readStream.load(
            path, "parquet", schema, **LATE_FILE_OPTIONS, **rate_limit
        )

    def _read(self, table: str) -> DataFrame:
        return self._spark.read.schema(_TABLE_SCHEMAS[table]).parquet(self._path(table))

    def _path(self, name: str) -> str:
        return (self._folder / name).uri


def _content() -> Column:
    content = coalesce("text", lit(""))
    for whitespace in " \t\n\v\f\r":
        content = replace(content, lit(whitespace))
    return content


def _locator() -> Column:
    file_path = col("_metadata.file_path")
    row_index = col("_metadata.row_index")
    return struct(file_path.alias("file"), row_index.alias("row"))


def _dedup_priority() -> Column:
    """Build the sort key for ranking duplicates. The row with the lowest key in a group is kept."""
    return struct(
        (-coalesce(length("text"), lit(0))).alias("shortness"),
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        _locator().alias("locator"),
    )


def _group_aggregates() -> list[Column]:
    return [count("*").alias("group_size"), F.min("claim").alias("keeper")]
