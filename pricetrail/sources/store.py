"""Versioned Parquet tables with atomic multi-table commits.

Every write goes to a new folder under ``data/``. It becomes visible when a numbered manifest under
``releases/`` references it, so a job that fails midway leaves readers on the previous release.
A table may be divided into named partitions, which are read and overwritten independently.

A store assumes a single writer and never deletes files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from pricetrail.session import concurrent_output_writers
from pricetrail.sources.files import Location
from pricetrail.sources.literal import literal_dataframe
from pricetrail.sources.scratch import reliable_checkpoint

_DEFAULT_PARTITION = "all"
_PARTITION_COLUMN = "part"
# Each open Parquet file buffers a row group, so limit the number of open writers per task.
_MAX_OPEN_PARTITIONS = 3


class VersionedStore:
    """The latest release at ``location``, plus this instance's uncommitted changes.

    ``notes`` holds metadata committed atomically with the data, such as the last assigned key.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._root = Location(spark, location)
        self._releases = self._root / "releases"
        names = self._releases.names() if self._root.is_folder() else []
        manifests = [name for name in names if name.endswith(".json")]
        manifest = (
            json.loads((self._releases / manifests[-1]).read_text())
            if manifests
            else {}
        )
        self.release: int = manifest.get("release", 0)
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._schemas: dict[str, dict] = manifest.get("schemas", {})
        self._folders: dict[str, dict[str, list[str]]] = manifest.get("folders", {})

    def has(self, table: str) -> bool:
        """Return whether ``table`` exists, even if it is empty."""
        return table in self._schemas

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self._schemas.setdefault(table, schema.toNullable().jsonValue())
        self._folders.setdefault(table, {})

    def schema(self, table: str) -> StructType:
        """Return the schema that ``table`` was created with. Later writes are cast to it."""
        if not self.has(table):
            raise LookupError(f"{self._root.uri} holds no table named {table}")
        return StructType.fromJson(self._schemas[table])

    def parts(self, table: str) -> list[str]:
        """Return the table's partition names in sorted order."""
        return sorted(self._folders.get(table, {}))

    def read(self, table: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or prune the scan to the given partitions."""
        schema = self.schema(table)
        paths = [
            f"{self._root.uri}/{folder}" if folder.startswith("data/") else folder
            for partition in (self.parts(table) if partitions is None else partitions)
            for folder in self._folders[table].get(partition, [])
        ]
        if not paths:
            return literal_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def link(self, table: str, path: str, partition: str = _DEFAULT_PARTITION) -> None:
        """Register existing Parquet files in ``table`` without copying them."""
        self._folders[table].setdefault(partition, []).append(
            Location(self.spark, path).absolute()
        )

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: Column | str = _DEFAULT_PARTITION,
        gather: bool = True,
    ) -> None:
        """Append ``df``. ``partition_by`` is a partition name, or a column giving one per row.

        Partition names consist of letters, digits, ``-`` and ``_``. Rows are first rebalanced by
        partition so that tasks do not each write a small file to every partition. Disable
        ``gather`` to skip that shuffle and a sort when each task already holds few partitions.
        """
        self.create(table, df.schema)
        columns = [col(field.name).cast(field.dataType) for field in self.schema(table)]
        folder = f"data/{table}/{self.release + 1:010d}-{uuid.uuid4().hex[:12]}"
        target = self._root / folder
        if isinstance(partition_by, str):
            df.select(*columns).write.parquet(target.uri)
            partition_paths = {partition_by: folder}
        else:
            output = df.select(*columns, partition_by.alias(_PARTITION_COLUMN))
            if gather:
                output = output.hint("rebalance", _PARTITION_COLUMN)
            with concurrent_output_writers(
                output.sparkSession, 0 if gather else _MAX_OPEN_PARTITIONS
            ):
                output.write.partitionBy(_PARTITION_COLUMN).parquet(target.uri)
            partition_paths = {
                name.removeprefix(f"{_PARTITION_COLUMN}="): f"{folder}/{name}"
                for name in target.names()
                if name.startswith(f"{_PARTITION_COLUMN}=")
            }
        for partition, path in partition_paths.items():
            self._folders[table].setdefault(partition, []).append(path)

    def clear(self, table: str, partitions: Iterable[str] | None = None) -> None:
        """Drop the given partitions, or all of them by default, from the next release."""
        for partition in self.parts(table) if partitions is None else partitions:
            self._folders.get(table, {}).pop(partition, None)

    def replace(
        self, table: str, df: DataFrame, partition_by: Column | str = _DEFAULT_PARTITION
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self.clear(table)
        self.append(table, df, partition_by)

    def merge(
        self,
        table: str,
        df: DataFrame,
        partition_by: Column,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite only the partitions present in ``df`` with ``merge_fn(existing, df)``."""
        self.create(table, df.schema)
        df = reliable_checkpoint(df)
        affected_partitions = collect_partition_names(df, partition_by)
        merged = merge_fn(self.read(table, affected_partitions), df)
        self.clear(table, affected_partitions)
        self.append(table, merged, partition_by)

    def upsert(
        self, table: str, df: DataFrame, partition_by: Column, keys: list[str]
    ) -> None:
        """Upsert ``df`` into the table, replacing existing rows that match on ``keys``."""

        def upsert_rows(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return existing.join(updates, keys, "left_anti").unionByName(updates)

        self.merge(table, df, partition_by, upsert_rows)

    def publish(self) -> None:
        """Commit all changes atomically. Fails if another writer has published in the meantime."""
        manifest = {
            "release": self.release + 1,
            "notes": self.notes,
            "schemas": self._schemas,
            "folders": self._folders,
        }
        self._releases.create_file(
            f"{self.release + 1:010d}.json", json.dumps(manifest)
        )
        self.release += 1

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from earlier releases and failed jobs, for manual cleanup."""
        referenced = {
            folder
            for partitions in self._folders.values()
            for folders in partitions.values()
            for folder in folders
        }

        def find_unreferenced(folder: str) -> list[str]:
            if folder in referenced:
                return []
            if not any(path.startswith(f"{folder}/") for path in referenced):
                return [f"{self._root.uri}/{folder}"]
            children = [
                name for name in (self._root / folder).names() if name[0] not in "._"
            ]
            return [
                path
                for name in children
                for path in find_unreferenced(f"{folder}/{name}")
            ]

        tables = (self._root / "data").names()
        return [path for table in tables for path in find_unreferenced(f"data/{table}")]


def collect_partition_names(df: DataFrame, partition_by: Column) -> list[str]:
    """Collect the distinct partition names in ``df`` to the driver."""
    return [
        row[0] for row in df.select(partition_by.cast("string")).distinct().collect()
    ]
