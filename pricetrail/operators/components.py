"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each
step is an aggregation and a join, never increases the edge count and never collects a node's
neighbours in one task. Path lengths shrink geometrically across iterations.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from pricetrail.operators.joins import lookup_join
from pricetrail.sources.scratch import pin_as_table


def with_connected_component(
    nodes: DataFrame, key: str, raw_edges: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the minimum ``key`` in each node's connected component.

    ``raw_edges`` has two key columns. Edge direction, duplicates and self-loops are ignored.
    """
    src, dst = map(col, raw_edges.columns)
    edges = pin_as_table(
        raw_edges.filter(src != dst)
        .select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
        .distinct()
    )
    steps = cycle((_large_star, _small_star))
    while not _is_star_forest(edges):
        edges = pin_as_table(next(steps)(edges))
    components = edges.select(col("high").alias(key), col("low").alias(output_col))
    return nodes.join(components, key, "left").withColumn(
        output_col, coalesce(output_col, key)
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = lookup_join(edges, _min_neighbours(edges), ["high"])
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()
