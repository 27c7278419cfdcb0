"""Read and write CSV snapshots in a bucket directory.

A snapshot is a full copy of the car table, in one of two forms:

* a single complete file uploaded by an external producer, with any prefix and suffix;
* multiple CSV files under ``_exports/``, written in parallel by :meth:`Bucket.put` and committed
  with a small JSON marker once all are complete. Exports without a commit marker are ignored.

Snapshot names exclude the path prefix so that they sort chronologically. If several snapshots share
a name, the most recently modified one supersedes the others.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, lit, substr, when

from pricetrail.functions.nulls import all_not_null
from pricetrail.operators.aggregates import latest_per_key
from pricetrail.operators.joins import lookup_join
from pricetrail.operators.sizing import fits_broadcast
from pricetrail.schemas import (
    KEY,
    SNAPSHOT,
    SNAPSHOT_FILES,
    SNAPSHOT_ROWS,
    TEXT,
    columns,
)
from pricetrail.sources.csv_records import read_records
from pricetrail.sources.delimited import csv_writer, read_csv
from pricetrail.sources.files import (
    COLON_PATH_OPTIONS,
    BINARY_FILE_SCHEMA,
    LATE_FILE_OPTIONS,
    Location,
)
from pricetrail.sources.literal import literal_dataframe
from pricetrail.sources.scratch import reliable_checkpoint, pin_as_table

EXPORTS_FOLDER = "_exports"

# ``path`` and ``length`` refer to the snapshot file or, for an ``export``, its commit marker.
BUCKET_ENTRY_SCHEMA = columns(SNAPSHOT_FILES, export=TEXT, path=TEXT, length=KEY)
_MARKER_PREFIX = b'{"file_name"'

_log = logging.getLogger("pricetrail")


def get_latest_file(files: DataFrame) -> DataFrame:
    """Return the most recently modified file's listing row, breaking ties by ascending name."""
    return files.orderBy(desc("last_modified"), "file_name").limit(1)


def get_latest_file_rows(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the rows of the latest snapshot from the landed snapshot tables."""
    return rows.filter(
        col("source_filename") == get_latest_file(files).select("file_name").scalar()
    )


class Bucket:
    """A snapshot store rooted at ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.root = Location(spark, location)
        self._exports = f"{self.root.uri}/{EXPORTS_FOLDER}"

    def put(self, name: str, rows: DataFrame) -> None:
        """Write ``rows`` as the snapshot ``name``."""
        safe_name = name.replace(" ", "_").replace(":", "-")
        export_id = f"{safe_name}.{uuid.uuid4().hex[:12]}"
        csv_writer(rows.select(*SNAPSHOT.names)).save(
            f"{self._exports}/export={export_id}"
        )
        now = datetime.now(UTC).replace(tzinfo=None)
        marker = {
            "file_name": name,
            "last_modified": now.isoformat(),
            "export": export_id,
        }
        self.root.create_file(f"{export_id}.json", json.dumps(marker))

    def objects(self) -> DataFrame:
        """List standalone files and exports as :data:`BUCKET_ENTRY_SCHEMA` rows, with UTC times."""
        entries = []
        for file in self.root.files(skipping=EXPORTS_FOLDER):
            file_entry = {
                "file_name": file.path.rpartition("/")[2],
                "export": None,
                **file._asdict(),
            }
            entries += [file_entry | marker for marker in self._markers(file.path)] or [
                file_entry
            ]
        return literal_dataframe(
            self.spark,
            BUCKET_ENTRY_SCHEMA,
            list(map(itemgetter(*BUCKET_ENTRY_SCHEMA.names), entries)),
        )

    def files(self) -> DataFrame:
        """Return the latest :data:`BUCKET_ENTRY_SCHEMA` row for each snapshot name."""
        arrival_order = ["last_modified", "path"]
        return latest_per_key(
            self.objects(), ["file_name"], arrival_order, ["export", "length"]
        )

    def arrivals(self) -> DataFrame:
        """Stream the ``path`` of each new object, so no micro-batch contains a partial snapshot.

        Spark's file source skips zero-byte files and overwrites of files it has already seen, so
        each trigger also emits a null path as a heartbeat to prompt a check for them.
        """
        self.root.make_folder()
        options = {
            "recursiveFileLookup": True,
            **COLON_PATH_OPTIONS,
            **LATE_FILE_OPTIONS,
        }
        file_stream = self.spark.readStream.load(
            self.root.uri, "binaryFile", BINARY_FILE_SCHEMA, **options
        )
        heartbeat_reader = self.spark.readStream.format("rate-micro-batch")
        heartbeats = heartbeat_reader.load(rowsPerBatch=1, numPartitions=1)
        return file_stream.select("path").union(heartbeats.select(lit(None).cast(TEXT)))

    def unjudged(self, batch: DataFrame, processed_files: DataFrame) -> DataFrame:
        """Return unprocessed snapshots from an :meth:`arrivals` batch, plus any the stream skipped.

        ``processed_files`` holds the entries already handled. Files modified since are included again.
        """
        join_keys = ["file_name", "path", "last_modified", "length"]
        pending_files = self.files().join(processed_files, join_keys, "left_anti")
        empty_files = pending_files.filter(col("length") == 0)
        paths = reduce(
            DataFrame.union,
            (df.select("path") for df in (batch, processed_files, empty_files)),
        )
        return pending_files.join(paths, "path", "left_semi")

    def read(self, files: DataFrame, once: bool = False) -> DataFrame:
        """Read only the given :meth:`files` entries, adding a ``source_filename`` column.

        Rows are staged as Parquet so that repeated reads return the same data. If they are consumed
        only once, set ``once`` to read exports directly without staging.
        """
        return self._read(files, col("file_name"), once).toDF(*SNAPSHOT_ROWS.names)

    def read_newest(self) -> DataFrame:
        """Read the latest snapshot, without falling back to an older one if it is empty."""
        latest_file = reliable_checkpoint(get_latest_file(self.files()))
        rows = self.read(latest_file)
        entry = latest_file.first()
        if entry is None:
            _log.warning("%s holds no snapshot", self.root.uri)
        elif rows.isEmpty():
            _log.warning("the newest snapshot, %s, has no rows", entry.file_name)
        return rows

    def read_all(self) -> DataFrame:
        """Read the records of every object, adding its bucket-relative path as ``object_key``.

        Exports use their snapshot name as the key. An object that is empty or is not a snapshot is
        logged and produces a single placeholder row with ``is_empty`` set.
        """
        relative_path = substr("path", lit(len(self.root.absolute().rstrip("/")) + 2))
        object_key = when(all_not_null("export"), col("file_name")).otherwise(
            relative_path
        )
        objects = self.objects()
        rows = self._read(objects, object_key).toDF(*SNAPSHOT.names, "object_key")
        non_empty_keys = rows.select("object_key").distinct()
        empty_keys = reliable_checkpoint(
            objects.select(object_key.alias("object_key")).subtract(non_empty_keys)
        )
        for (name,) in empty_keys.collect():
            _log.warning("%s is empty or holds no snapshot", name)
        records = rows.select(
            "object_key", *SNAPSHOT.names, lit(False).alias("is_empty")
        )
        return records.unionByName(empty_keys.withColumn("is_empty", lit(True)), True)

    def _markers(self, path: str) -> list[dict]:
        """Parse one export per line of a commit marker file. Return an empty list for other files."""
        if not path.endswith(".json"):
            return []
        file = Location(self.spark, path)
        is_marker = file.read_bytes(len(_MARKER_PREFIX)) == _MARKER_PREFIX
        return list(map(json.loads, file.read_text().split("\n"))) if is_marker else []

    def _read(self, entries: DataFrame, label: Column, once: bool = False) -> DataFrame:
        """Read the snapshots in ``entries``, appending each entry's ``label`` as the last column."""
        entry_rows = entries.select(
            "export", "path", "length", label.alias("label")
        ).collect()
        scans = []
        if paths := [
            file.path for file in entry_rows if file.length and not file.export
        ]:
            scans.append(read_records(self.spark, paths, SNAPSHOT))
        if exports := [file for file in entry_rows if file.export]:
            scan = self._scan_exports(exports)
            scans.append(scan if once else pin_as_table(scan))
        if not scans:
            return literal_dataframe(self.spark, SNAPSHOT_ROWS)
        labels = [
            (f.export or Location(self.spark, f.path).encoded(), f.label)
            for f in entry_rows
        ]
        labelled_rows = lookup_join(
            reduce(DataFrame.union, scans).toDF(*SNAPSHOT.names, "stored_as"),
            literal_dataframe(self.spark, columns(stored_as=TEXT, label=TEXT), labels),
            ["stored_as"],
            "left",
            fits_broadcast(
                self.spark,
                2 * len(labels),
                sum(len(key + value) for key, value in labels),
            ),
        )
        return labelled_rows.drop("stored_as")

    def _scan_exports(self, files: Sequence[Row]) -> DataFrame:
        folders = [f"{self._exports}/export={file.export}" for file in files]
        stored_as = col("export").cast(TEXT).alias("stored_as")
        return read_csv(
            self.spark, folders, SNAPSHOT, extra=[stored_as], basePath=self._exports
        )
