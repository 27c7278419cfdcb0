"""Parallel JDBC reads and writes for relational databases."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession

_BINS_PER_PROBE = 256
_STAGING_ATTEMPTS = 3


class _KeyRange(NamedTuple):
    low: int
    high: int
    rows: int


class Database:
    """A JDBC database. ``properties`` are Spark's JDBC options, such as ``user``.

    ``num_connections`` caps the connections per write and is the minimum partition count per read.

    Run the JVMs in UTC. For some databases Spark shifts TIMESTAMP_NTZ values by the JVM time zone
    on write and reverses the shift on read, so other clients would see shifted values.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        num_connections: int = 8,
    ) -> None:
        self.spark = spark
        self.url = url
        self._properties = dict(properties or {})
        self._connections = num_connections

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an in-memory Derby test database, visible only to a local session's JVM."""
        system = spark._jvm.java.lang.System
        system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    def read(
        self, table: str, key: str, rows_per_partition: int = 1_000_000
    ) -> DataFrame:
        """Read ``table`` in similarly sized range partitions on the integer column ``key``.

        The predicates cover every possible key exactly once, regardless of key distribution.
        Each partition is read in its own transaction, so avoid concurrent writes to the table.
        """
        column = self.columns(table)[key.lower()]
        bounds = self._cuts(table, column, rows_per_partition)
        if not bounds:
            return self._scan(table)
        predicates = [
            f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
        ]
        edge_predicates = [
            f"{column} < {bounds[0]}",
            f"{column} >= {bounds[-1]}",
            f"{column} IS NULL",
        ]
        return self._scan(table, predicates + edge_predicates)

    def columns(self, table: str) -> dict[str, str]:
        """Map each lowercase column name of ``table`` to its quoted SQL identifier."""
        return {
            name.lower(): quote_identifier(name) for name in self._scan(table).columns
        }

    def has(self, table: str) -> bool:
        """Return whether a readable table or view with this name exists."""
        try:
            return bool(self.columns(table))
        except (Py4JJavaError, PySparkException):
            return False

    def ask(self, query: str) -> list[Row]:
        """Push a query down to the database and collect its result, which should be small."""
        return self._scan(f"({query}) answer").collect()

    def without_endless(self, table: str, column: str) -> str:
        """Return a subquery for :meth:`read` that nulls ``column`` values from the year 9999 on.

        This runs in the database because Spark cannot represent the timestamp ``infinity``.
        """
        select_exprs = self.columns(table)
        time_col = select_exprs[column.lower()]
        finite_expr = (
            f"CASE WHEN {time_col} < '9999-01-01 00:00:00' THEN {time_col} END"
        )
        select_exprs[column.lower()] = f"{finite_expr} AS {time_col}"
        return f"(SELECT {', '.join(select_exprs.values())} FROM {table}) finite_times"

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist. Each task commits independently."""
        options = {"batchsize": "10000", "numPartitions": str(self._connections)}
        df.write.jdbc(self.url, table, "append", {**options, **self._properties})

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Atomically overwrite several tables. List parent tables before their children.

        Targets are created if missing but never dropped, preserving their keys, grants and views.
        """
        with self.transaction() as txn:
            txn.statements += [
                f"DELETE FROM {table}" for table in reversed(list(tables))
            ]
            for table, df in tables.items():
                self.append(table, df.limit(0))
                txn.insert(table, df)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Stage changes in a ``with`` block and commit them atomically on exit."""
        txn = Transaction(self)
        try:
            yield txn
            self.execute(txn.statements)
        finally:
            self.execute([f"DROP TABLE {staging}" for staging in txn.stages])

    def execute(self, statements: Sequence[str]) -> None:
        """Execute statements in a single transaction."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _scan(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        options = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self._properties,
        }
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    def _cuts(self, table: str, column: str, rows_per_partition: int) -> list[int]:
        """Compute partition bounds from database-side counts, subdividing oversized key ranges."""
        pending = self._key_ranges(f"(SELECT {column} AS k FROM {table}) ranged")
        target = max(
            1,
            min(rows_per_partition, sum(r.rows for r in pending) // self._connections),
        )
        bounds, partition_rows = [], 0
        while pending:
            key_range = pending.pop()
            if key_range.rows > target and key_range.low < key_range.high:
                bin_width = (key_range.high - key_range.low) // _BINS_PER_PROBE + 1
                pending += self._key_ranges(
                    f"(SELECT {column} AS k, {column} / {bin_width} AS b FROM {table}"
                    f" WHERE {column} BETWEEN {key_range.low} AND {key_range.high}) ranged GROUP BY b"
                )
                continue
            if partition_rows >= target:
                bounds.append(key_range.low)
                partition_rows = 0
            partition_rows += key_range.rows
        return bounds

    def _key_ranges(self, source: str) -> list[_KeyRange]:
        """Return the key range of each non-empty group in ``source``, in descending key order."""
        rows = self.ask(
            f"SELECT MIN(k) AS lo, MAX(k) AS hi, COUNT(k) AS n FROM {source}"
        )
        key_ranges = [_KeyRange(*map(int, row)) for row in rows if row[2]]
        return sorted(key_ranges, reverse=True)


class Transaction:
    """A staged write: executors load staging tables, then ``statements`` apply them atomically.

    Input DataFrames are evaluated more than once, so they should be materialized or checkpointed.
    """

    def __init__(self, database: Database) -> None:
        self._database = database
        self.statements: list[str] = []
        self.stages: list[str] = []

    def insert(self, table: str, df: DataFrame) -> int:
        """Stage an insert of ``df`` into ``table`` and return the staged row count."""
        if row_count := df.count():
            staging, columns = self._stage(table, df, row_count)
            col_list = ", ".join(columns)
            self.statements.append(
                f"INSERT INTO {table} ({col_list}) SELECT {col_list} FROM {staging}"
            )
        return row_count

    def update(self, table: str, df: DataFrame) -> int:
        """Stage an update keyed on the first column of ``df`` and return the staged row count."""
        if row_count := df.count():
            staging, (key, *columns) = self._stage(table, df, row_count)
            self._database.execute(
                [f"CREATE INDEX k{uuid.uuid4().hex[:16]} ON {staging} ({key})"]
            )
            match_clause = f"FROM {staging} s WHERE s.{key} = t.{key}"
            assignments = ", ".join(
                f"{col} = (SELECT s.{col} {match_clause})" for col in columns
            )
            self.statements.append(
                f"UPDATE {table} t SET {assignments} WHERE {key} IN (SELECT {key} FROM {staging})"
            )
        return row_count

    def _stage(
        self, table: str, df: DataFrame, expected_count: int
    ) -> tuple[str, list[str]]:
        """Write ``df`` to a new staging table and return its name and quoted column names.

        The row count is verified because a task retried after committing writes duplicates.
        """
        database = self._database
        target_columns = database.columns(table)
        columns = [target_columns[name.lower()] for name in df.columns]
        for _ in range(_STAGING_ATTEMPTS):
            staging = f"{table}_{uuid.uuid4().hex[:8]}"
            schema_query = f"SELECT {', '.join(columns)} FROM {table}"
            database.execute([f"CREATE TABLE {staging} AS {schema_query} WITH NO DATA"])
            self.stages.append(staging)
            database.append(staging, df)
            if (
                database.ask(f"SELECT COUNT(*) AS n FROM {staging}")[0][0]
                == expected_count
            ):
                return staging, columns
        raise RuntimeError(f"could not stage exactly {expected_count} rows for {table}")


def quote_identifier(column: str) -> str:
    """Quote a column name as a case-sensitive SQL identifier."""
    return '"' + column.replace('"', '""') + '"'
