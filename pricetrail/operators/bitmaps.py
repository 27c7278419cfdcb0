"""Exact operations on integer IDs using 64-bit bitmaps.

Each word holds 64 consecutive IDs, and words are partially aggregated before the shuffle. This
greatly reduces shuffle size for sequential IDs, while sparse IDs cost no more than usual.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    bit_xor,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    sequence,
    shiftleft,
    shiftright,
    when,
)

from pricetrail.functions.nulls import all_not_null
from pricetrail.operators.joins import auto_broadcast_lookup_join, split_by_key_match
from pricetrail.operators.sizing import is_broadcastable
from pricetrail.sources.scratch import reliable_checkpoint, pin_as_table

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
Measure = tuple[Callable[[Column | str], Column], Column | str]

_LOG_WORD_SIZE = 6
_LAST_BIT = 2**_LOG_WORD_SIZE - 1


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` modulo 64 set."""
    shift = position.bitwiseAND(_LAST_BIT).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), shift)


def _word_index(id_col: str) -> Column:
    return shiftright(id_col, _LOG_WORD_SIZE).alias("_word")


def count_distinct_ids(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    output_col: str,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Count distinct non-null IDs per key as ``output_col``, and aggregate ``measures``."""
    bitmaps = df.groupBy(*keys, _word_index(id_col)).agg(
        bit_or(bit_mask(col(id_col))).alias(output_col),
        *(agg_fn(value).alias(column) for column, (agg_fn, value) in measures.items()),
    )
    return bitmaps.groupBy(*keys).agg(
        coalesce(F.sum(bit_count(output_col)), lit(0)).alias(output_col),
        *(agg_fn(column).alias(column) for column, (agg_fn, _) in measures.items()),
    )


def bitmap_semi_join(
    df: DataFrame, filter_df: DataFrame, group_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Semi join a stored or pinned ``df`` to ``filter_df`` on ``group_cols`` and ``id_col``.

    Bitmap encoding fits far more IDs into a broadcast, which avoids shuffling ``df``.
    """
    bitmaps = filter_df.groupBy(*group_cols, _word_index(id_col)).agg(
        bit_or(bit_mask(col(id_col))).alias("_wanted")
    )
    joined = auto_broadcast_lookup_join(
        df.select("*", _word_index(id_col)),
        pin_as_table(bitmaps),
        [*group_cols, "_word"],
    )
    return joined.filter(col("_wanted").bitwiseAND(bit_mask(col(id_col))) != 0).select(
        *df.columns
    )


def _find_duplicate_candidates(
    df: DataFrame, group_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Return every non-null ID duplicated within its group, possibly with false positives.

    An ID that occurs twice cancels out of its word's XOR. If such IDs account for all of a word's
    extra rows, they are exactly its duplicates; otherwise every ID in the word is a candidate.
    """
    mask = bit_mask(col(id_col))
    seen_bits = col("seen")
    count = col("count")
    bitmaps = (
        df.filter(all_not_null(id_col))
        .groupBy(*group_cols, _word_index(id_col))
        .agg(
            bit_or(mask).alias("seen"),
            bit_xor(mask).alias("odd"),
            F.count("*").alias("count"),
        )
        .filter(count > bit_count(seen_bits))
    )
    even_bits = seen_bits.bitwiseXOR(col("odd"))
    candidate_bits = when(
        count == bit_count(seen_bits) + bit_count(even_bits), even_bits
    ).otherwise(seen_bits)
    return (
        bitmaps.withColumn("bit", explode(sequence(lit(0), lit(_LAST_BIT))))
        .filter(bit_get(candidate_bits, "bit") == 1)
        .select(
            *group_cols, (shiftleft("_word", _LOG_WORD_SIZE) + col("bit")).alias(id_col)
        )
    )


def split_duplicate_candidates(
    df: DataFrame, group_cols: Sequence[str], id_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ID is known to be unique in its group, and duplicate candidates.

    ``df`` should be stored or pinned. Only the candidates need a shuffle to detect duplicates or
    conflicts. Null IDs are treated as a single ID.
    """
    keyed = df.withColumn("_id", coalesce(id_col, lit(0)))
    candidate_ids = reliable_checkpoint(
        _find_duplicate_candidates(keyed, group_cols, "_id")
    )
    can_broadcast = is_broadcastable(candidate_ids)
    if can_broadcast or not group_cols:
        unique, candidates = split_by_key_match(keyed, candidate_ids, can_broadcast)
    else:
        # Too many candidates to broadcast, but groups without any can still skip the shuffle.
        affected_groups = reliable_checkpoint(
            candidate_ids.select(*group_cols).distinct()
        )
        unaffected, affected = split_by_key_match(
            keyed, affected_groups, is_broadcastable(affected_groups)
        )
        non_candidates, candidates = split_by_key_match(
            affected, candidate_ids, small=False
        )
        unique = unaffected.unionByName(non_candidates)
    return unique.drop("_id"), candidates.drop("_id")


def find_keys_with_overlaps(
    df: DataFrame, key: str, low: Column, high: Column
) -> DataFrame:
    """Return the keys that have overlapping integer ranges, from ``low`` to ``high`` inclusive."""
    word_indices = sequence(
        shiftright(low, _LOG_WORD_SIZE), shiftright(high, _LOG_WORD_SIZE)
    )
    base = shiftleft("_word", _LOG_WORD_SIZE)
    ones, zero = lit(-1).cast("bigint"), lit(0)
    low_mask = call_function("shiftleft", ones, greatest(low - base, zero))
    high_mask = call_function(
        "shiftrightunsigned", ones, greatest(base + _LAST_BIT - high, zero)
    )
    range_mask = low_mask.bitwiseAND(high_mask)
    return (
        df.withColumn("_word", explode(word_indices))
        .groupBy(key, "_word")
        .agg(
            (F.sum(bit_count(range_mask)) > bit_count(bit_or(range_mask))).alias(
                "overlaps"
            )
        )
        .filter(col("overlaps"))
        .select(key)
        .distinct()
    )
