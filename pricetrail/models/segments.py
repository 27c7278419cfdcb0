"""Market segments: k-means on log price, year of manufacture and engine volume."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    log,
    stddev_pop,
)

from pricetrail.operators.aggregates import latest_per_key
from pricetrail.plans.dynamics import join_car_attributes
from pricetrail.plans.history import VERSION_ORDER
from pricetrail.sources.scratch import reliable_checkpoint
from pricetrail.sources.store import VersionedStore

_CARS_PER_TASK = 100_000

# In standard deviations. Smaller centroid shifts change very few cluster assignments.
_CONVERGENCE_TOLERANCE = 0.01


def get_latest_offers(history: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return each car's latest offer if its price is positive and its engine volume is numeric."""
    latest = latest_per_key(history, ["car_sk"], VERSION_ORDER, ["price_rub"])
    valid_cars = dimension.filter(col("engine_volume").rlike(r"\A\d+(\.\d+)?\z"))
    valid_offers = latest.filter(col("price_rub") > 0)
    return join_car_attributes(
        valid_offers, valid_cars, ["year_of_manufacture", "engine_volume"]
    )


def _feature_columns() -> list[Column]:
    price, year, engine = (
        col(name).cast("double")
        for name in ("price_rub", "year_of_manufacture", "engine_volume")
    )
    return [log(price), year, engine]


@dataclass(frozen=True)
class Segmentation:
    """Feature scaling parameters and cluster centroids, ordered by ascending mean price."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def learn(cls, cars: DataFrame, segments: int) -> Segmentation:
        """Fit on checkpointed :func:`get_latest_offers` output. Too few distinct cars yield fewer segments."""
        n_cars, means, stddevs = cars.agg(
            count("*"),
            array(*(F.round(avg(feature), 6) for feature in _feature_columns())),
            array(*(F.round(stddev_pop(feature), 6) for feature in _feature_columns())),
        ).first()
        single_cluster = cls(
            means=[mean or 0.0 for mean in means],
            scales=[1 / stddev if stddev else 0.0 for stddev in stddevs],
            centres=[[0.0] * len(means)],
        )
        if n_cars < 2 or segments < 2:
            return single_cluster

        # K-means initialization samples by row position, so partition and sort deterministically.
        vectors = reliable_checkpoint(
            cars.repartition(math.ceil(n_cars / _CARS_PER_TASK), "car_sk")
            .sortWithinPartitions("car_sk")
            .select(array_to_vector(array(*single_cluster._point())).alias("features"))
        )
        model = KMeans(k=segments, seed=1, maxIter=100, tol=_CONVERGENCE_TOLERANCE).fit(
            vectors
        )
        segmentation = replace(
            single_cluster,
            centres=[c.round(6).tolist() for c in model.clusterCenters()],
        )
        mean_prices = (
            segmentation.place(cars)
            .groupBy("segment")
            .agg(avg("price_rub").alias("mean_price"))
        )
        ranked = sorted(
            mean_prices.collect(), key=lambda row: (row.mean_price, row.segment)
        )
        return replace(
            segmentation,
            centres=[segmentation.centres[row.segment - 1] for row in ranked],
        )

    @classmethod
    def load(cls, store: VersionedStore) -> Segmentation:
        """Load the most recently saved model from ``store``."""
        return cls(**store.notes["segmentation"])

    def save(self, store: VersionedStore) -> None:
        """Save the model to ``store``. The caller is responsible for publishing it."""
        store.notes["segmentation"] = asdict(self)

    def place(self, cars: DataFrame) -> DataFrame:
        """Add ``segment``: the 1-based index of the nearest centroid."""
        features = self._point()
        squared_distances = array(
            *(
                sum(
                    (feature - coord) * (feature - coord)
                    for feature, coord in zip(features, centroid, strict=True)
                )
                for centroid in self.centres
            )
        )
        nearest = array_position(squared_distances, array_min(squared_distances))
        return cars.withColumn("segment", nearest.cast("int"))

    def _point(self) -> list[Column]:
        scaling = zip(_feature_columns(), self.means, self.scales, strict=True)
        return [(feature - mean) * scale for feature, mean, scale in scaling]
