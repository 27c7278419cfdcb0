"""Fuzzy matching of strings at edit distance 1, without pairwise comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cbrt,
    col,
    explode,
    floor,
    left,
    lit,
    sequence,
    substr,
    substring,
    xxhash64,
)

from pricetrail.operators.joins import lookup_join
from pricetrail.operators.sizing import repartition_for_fanout
from pricetrail.sources.scratch import reliable_checkpoint


def find_one_edit_edges(
    df: DataFrame, key: str, text_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return edges connecting the distinct strings in each group that are one edit apart.

    An edit inserts, deletes or replaces a code point. Two strings are one edit apart if and only if
    both have the form "prefix, at most one code point, suffix" for the same prefix and suffix. Each
    string is bucketed by every such pair and linked to the bucket's minimum key, so the edge count
    grows with the total string length. Bucket size is bounded by the number of code points.

    Strings are first blocked on the context before and after each segment, and bucketed only within
    segments whose context another string shares. This keeps the work nearly linear even for very
    long strings.
    """
    segments = reliable_checkpoint(
        _windows(repartition_for_fanout(df, key), key, text_col, group_cols)
    )
    blocking_keys = ["before", "after"]
    shared_contexts = segments.groupBy(*blocking_keys).count().filter(col("count") > 1)
    split_pos, segment = col("cut"), col("window")
    bucketed = (
        lookup_join(segments, shared_contexts, blocking_keys, "left_semi")
        .withColumn(
            "cut", explode(sequence(lit(0), F.length(segment) - col("skipped")))
        )
        .select(
            key,
            xxhash64("before", left(segment, split_pos)).alias("head"),
            xxhash64("after", substr(segment, split_pos + col("skipped") + 1)).alias(
                "tail"
            ),
        )
    )
    return bucketed.select(
        key, F.min(key).over(Window.partitionBy("head", "tail")).alias("partner")
    )


def _windows(
    df: DataFrame, key: str, text_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Split each string into segments, once as is and once allowing a ``skipped`` code point."""
    skipped = col("skipped")
    length = col("length")
    segment_index = col("block")
    num_segments = floor(cbrt(2 * length)) + 1

    def segment_offset(index: Column) -> Column:
        return floor(length * index / num_segments).cast("int")

    start = segment_offset(segment_index)
    stop = segment_offset(segment_index + 1) + skipped
    return (
        df.withColumn("skipped", explode(lit([0, 1])))
        .withColumn("length", F.length(text_col) - skipped)
        .filter(length >= 0)
        .withColumn("block", explode(sequence(lit(0), num_segments - 1)))
        .select(
            key,
            skipped,
            xxhash64(*group_cols, length, left(text_col, start)).alias("before"),
            substring(text_col, start + 1, stop - start).alias("window"),
            xxhash64(*group_cols, length, substr(text_col, stop + 1)).alias("after"),
        )
    )
