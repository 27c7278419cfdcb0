"""Normalization and fuzzy matching of manually entered make and model names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from pricetrail.functions.names import normalize_name
from pricetrail.functions.nulls import all_not_null
from pricetrail.operators.components import with_connected_component
from pricetrail.operators.joins import lookup_join, with_group_aggregates
from pricetrail.operators.sizing import is_broadcastable
from pricetrail.operators.spelling import find_one_edit_edges
from pricetrail.sources.scratch import reliable_checkpoint

NAME = ("mark_key", "model_key")

# Shorter names, such as X3 and X5, can differ by one character and still be distinct models.
_MIN_FUZZY_MATCH_LENGTH = 5


def with_name_keys(cars: DataFrame) -> DataFrame:
    """Add ``mark_key`` and ``model_key``, normalized for case and surrounding spaces."""
    return cars.withColumns(
        {"mark_key": normalize_name("mark"), "model_key": normalize_name("model")}
    )


def match_catalog(cars: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each car's best catalog match level: ``variant``, ``model``, ``mark`` or ``none``."""
    variant_keys = [*NAME, "engine_volume", "year_of_manufacture"]
    entries = with_name_keys(catalog.filter(all_not_null("id")))
    variants = reliable_checkpoint(
        entries.groupBy(*variant_keys).agg(F.min("id").alias("catalog_id"))
    )
    can_broadcast = is_broadcastable(variants)
    matched = lookup_join(
        with_name_keys(cars).select("id", *variant_keys),
        variants,
        variant_keys,
        "left",
        can_broadcast,
    )
    for level, join_keys in {"model": NAME, "mark": ["mark_key"]}.items():
        level_lookup = variants.select(*join_keys, lit(level).alias(level)).distinct()
        matched = lookup_join(matched, level_lookup, join_keys, "left", can_broadcast)
    variant_match = when(col("catalog_id").isNotNull(), "variant")
    match_level = coalesce(variant_match, "model", "mark", lit("none"))
    return matched.select("id", match_level.alias("match_level"), "catalog_id")


def model_name_clusters(df: DataFrame) -> DataFrame:
    """Cluster each make's model names linked by single edits; the most frequent is canonical."""
    spelling_counts = (
        df.filter(all_not_null("mark", "model")).groupBy("mark", "model").count()
    )
    names = reliable_checkpoint(
        with_name_keys(spelling_counts)
        .groupBy(*NAME)
        .agg(F.sum("count").alias("n_rows"))
        .withColumn("name_id", monotonically_increasing_id())
    )
    fuzzy_candidates = names.filter(length("model_key") >= _MIN_FUZZY_MATCH_LENGTH)
    edges = find_one_edit_edges(fuzzy_candidates, "name_id", "model_key", ["mark_key"])
    clusters = with_group_aggregates(
        with_connected_component(names, "name_id", edges, "group_id"),
        ["group_id"],
        min_by("model_key", struct(-col("n_rows"), "model_key")).alias("usual_model"),
        count("*").alias("n_names"),
    )
    return clusters.select(*NAME, "n_rows", "usual_model", "n_names")
