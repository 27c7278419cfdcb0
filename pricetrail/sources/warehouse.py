"""Warehouse with an insert-only car dimension and an SCD Type 2 price history, published together.

The history is stored in three tiers. A load reads and rewrites only ``current`` and appends the
versions it closes to ``recent``. Retention moves older closed versions to the monthly ``archive``.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, greatest, lit, when

from pricetrail.functions.dates import month_label
from pricetrail.operators.joins import lookup_join
from pricetrail.operators.sizing import hint_hash_join
from pricetrail.schemas import DIMENSION, HISTORY, TIMESTAMP
from pricetrail.sources.store import VersionedStore

CURRENT, RECENT, ARCHIVE = TIERS = ("current", "recent", "archive")

_DIMENSION, _HISTORY = "dim_cars", "fact_cars"


class Warehouse:
    """The warehouse at ``location``; empty if nothing has been published there yet."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.store = VersionedStore(spark, location)
        self.store.create(_DIMENSION, DIMENSION)
        self.store.create(_HISTORY, HISTORY)

    @classmethod
    def existing(cls, spark: SparkSession, location: str) -> Warehouse:
        """Open a published warehouse or raise, so that a mistyped path is not treated as empty."""
        warehouse = cls(spark, location)
        if not warehouse.store.release:
            raise FileNotFoundError(f"no warehouse has been published at {location}")
        return warehouse

    @property
    def last_key(self) -> int:
        """High-water mark of the surrogate key ``sk``, including rolled-back versions."""
        return self.store.notes.get("last_key", 0)

    @last_key.setter
    def last_key(self, key: int) -> None:
        self.store.notes["last_key"] = key

    @property
    def loads(self) -> dict[str, datetime]:
        """Effective time of each loaded snapshot by name, including those that changed nothing."""
        load_log = self.store.notes.get("loads", {})
        return {name: datetime.fromisoformat(ts) for name, ts in load_log.items()}

    @loads.setter
    def loads(self, loads: Mapping[str, datetime]) -> None:
        self.store.notes["loads"] = {name: ts.isoformat() for name, ts in loads.items()}

    @property
    def last_file(self) -> str | None:
        """The loaded snapshot name that sorts last. Snapshots that sort before it are stale."""
        return max(self.loads, default=None)

    @property
    def rewrites(self) -> int:
        """Number of history rewrites. Each rewrite invalidates data derived from the history."""
        return self.store.notes.get("rewrites", 0)

    def dimension(self) -> DataFrame:
        """Return the car dimension, with one row per car ever loaded."""
        return self.store.read(_DIMENSION)

    def tier(self, name: str) -> DataFrame:
        """Return the versions in one of :data:`TIERS`."""
        partitions = self._archive_parts() if name == ARCHIVE else [name]
        return self._versions(partitions, is_current=name == CURRENT)

    def history(self, since: datetime = datetime.min) -> DataFrame:
        """Return all versions, pruning archive partitions for months before ``since``."""
        closed = self._versions([RECENT, *self._archive_parts(since)], is_current=False)
        return self.tier(CURRENT).unionByName(closed)

    def named_history(self) -> DataFrame:
        """Return all versions joined with their car's make and model."""
        return with_mark_and_model(self.history(), self.dimension())

    def adopt_dimension(self, path: str) -> None:
        """Register an existing Parquet dimension. It is read in place and must not be moved."""
        self.store.link(_DIMENSION, path)

    def adopt_history(self, path: str) -> None:
        """Register an existing Parquet history. It is read in place and must not be moved."""
        self.store.link(_HISTORY, path, CURRENT)
        self.store.link(_HISTORY, path, RECENT)
        self._recover_loads(self.store.read(_HISTORY, [RECENT]))

    def copy_history(self, versions: DataFrame) -> None:
        """Import an existing history by copying it into the warehouse."""
        self.replace_history(versions)
        self._recover_loads(self.history())

    def add_cars(self, cars: DataFrame) -> None:
        """Append dimension rows, whose keys must be new."""
        self.store.append(_DIMENSION, cars)

    def replace_dimension(self, cars: DataFrame) -> None:
        """Overwrite the dimension with ``cars``. Intended only for repairing historical data."""
        self.store.replace(_DIMENSION, cars)

    def replace_current(self, versions: DataFrame) -> None:
        """Replace the current tier with ``versions``, which may be open or newly closed."""
        self._replace([CURRENT], versions)

    def replace_history(
        self, versions: DataFrame, since: datetime = datetime.min
    ) -> None:
        """Replace the rows that :meth:`history` returns for ``since`` with ``versions``."""
        self._replace([CURRENT, RECENT, *self._archive_parts(since)], versions)
        self.store.notes["rewrites"] = self.rewrites + 1

    def archive_closed_before(self, cutoff: datetime) -> None:
        """Move versions closed before ``cutoff`` to the append-only archive."""
        self.store.notes["archive_before"] = cutoff.isoformat()
        self._replace(
            [CURRENT, RECENT], self.tier(CURRENT).unionByName(self.tier(RECENT))
        )

    def start_over(self) -> None:
        """Clear both tables and reset the load state, so that the next release starts empty."""
        self.store.clear(_DIMENSION)
        self.store.clear(_HISTORY)
        self.last_key, self.loads = 0, {}
        self.store.notes["rewrites"] = self.rewrites + 1

    def publish(self) -> None:
        """Atomically publish the changes to the dimension and the history."""
        self.store.publish()

    def _recover_loads(self, history: DataFrame) -> None:
        per_file = history.groupBy("source_filename").agg(
            F.min("effective_from"), F.max("sk")
        )
        file_stats = per_file.collect()
        self.loads = {name: loaded_at for name, loaded_at, _ in file_stats}
        self.last_key = max((key for _, _, key in file_stats), default=0)

    def _replace(self, partitions: list[str], versions: DataFrame) -> None:
        self.store.clear(_HISTORY, partitions)
        self.store.append(_HISTORY, versions, self._part(), gather=False)

    def _part(self) -> Column:
        cutoff = lit(self.store.notes.get("archive_before")).cast(TIMESTAMP)
        last_month = month_label(greatest("effective_from", "effective_to"))
        return (
            when(col("is_current"), CURRENT)
            .when(col("effective_to") < cutoff, concat(lit(f"{ARCHIVE}-"), last_month))
            .otherwise(RECENT)
        )

    def _versions(self, partitions: list[str], is_current: bool) -> DataFrame:
        # A history registered in place backs both the current and recent tiers until rewritten.
        return self.store.read(_HISTORY, partitions).filter(
            col("is_current") == is_current
        )

    def _archive_parts(self, since: datetime = datetime.min) -> list[str]:
        min_partition = f"{ARCHIVE}-{since.year:04d}-{since.month:02d}"
        partitions = self.store.parts(_HISTORY)
        return [
            name
            for name in partitions
            if name.startswith(ARCHIVE) and name >= min_partition
        ]


def with_mark_and_model(history: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add ``mark`` and ``model`` to each version; null if the car is not in the dimension."""
    lookup = hint_hash_join(dimension.select("car_sk", "mark", "model"))
    return lookup_join(history, lookup, ["car_sk"], "left").select(
        *history.columns, "mark", "model"
    )
