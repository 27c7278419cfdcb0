"""Pack tokenized documents into fixed-length sequences with few splits and little padding.

Each document is split into full-length chunks and a shorter tail. Tails are grouped into sequences
by solving a cutting-stock problem on their length histogram. Tails of each length are then ranked,
and each tail's sequence and offset are computed from its rank, so no task has to hold all tails of
one length. Full chunks are numbered within their partition, so their token ids are never shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    least,
    lit,
    make_valid_utf8,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
)

from pricetrail.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    segment_ids,
    expand_ranges,
    slice_batches,
)
from pricetrail.llm.corpus import deduplicate_by_id, materialize, select_texts
from pricetrail.llm.cutting_stock import Pattern, plan_patterns
from pricetrail.llm.tokens import Encoder
from pricetrail.operators.keys import with_row_number
from pricetrail.operators.sizing import broadcast_if, fits_broadcast
from pricetrail.schemas import KEY, columns
from pricetrail.sources.literal import literal_dataframe

ID_BYTES = 4
_TEXT_BYTES_PER_BATCH = 4 * 1024 * 1024

# A slot assigns `count` tails, starting at row number `first`, to consecutive sequences with
# `copies` tails each. `position` is its starting token offset, relative to the first tail sequence.
_SLOTS_SCHEMA = columns(length=KEY, first=KEY, count=KEY, copies=KEY, position=KEY)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    sequence_length: int = 1024,
    eos_id: int = 0,
    max_padding_ratio: float = 0.02,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its assigned position.

    The columns are ``doc_id``, ``start``, ``length``, ``ids`` (little-endian, 32 bits each),
    ``doc_tokens``, ``sequence_id`` and ``offset``. ``eos_id`` is appended to every document, so
    null or empty text yields just that token. Sequences are numbered from 0 and have no gaps. Tails
    left over from rounding, or whose pattern would exceed ``max_padding_ratio``, are concatenated
    and split again at sequence boundaries. Only the final sequence can exceed the padding limit.

    Tails of equal length are ranked by document id. Null and duplicate ids are handled by
    :func:`deduplicate_by_id`. Empty input returns an empty DataFrame.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    chunks = materialize(
        _tokenize_into_chunks(
            deduplicate_by_id(select_texts(documents)),
            tokenizer_json,
            sequence_length,
            eos_id,
        )
    )
    is_full = col("length") == sequence_length
    full_chunks, full_count = _assign_full_chunks(
        chunks.filter(is_full), sequence_length
    )
    tails = _assign_tail_chunks(
        chunks.filter(~is_full), sequence_length, max_padding_ratio, full_count
    )
    assigned_chunks = full_chunks.unionByName(tails, allowMissingColumns=True)
    return _split_at_sequence_boundaries(assigned_chunks, sequence_length)


def assemble_sequences(
    chunks: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Assemble packed chunks into one row per sequence.

    Returns ``sequence_id``, ``ids``, ``doc_ids``, ``offsets`` and ``padding``. A sequence is padded
    to ``sequence_length`` unless its length is already a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts"), F.sum("length").alias("length")
    )
    pad_length = when(bit_count("length") == 1, 0).otherwise(
        sequence_length - col("length")
    )
    pad_tokens = array_repeat(
        lit(pad_id.to_bytes(ID_BYTES, "little")), pad_length.cast("int")
    )
    ids = aggregate(
        concat("parts.ids", pad_tokens), lit(b""), lambda acc, x: concat(acc, x)
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        pad_length.alias("padding"),
    )


def _tokenize_into_chunks(
    documents: DataFrame, tokenizer_json: str, sequence_length: int, eos_id: int
) -> DataFrame:
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast.value)
        full_counts = [0]
        for batch in slice_batches(batches, _TEXT_BYTES_PER_BATCH):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            chunk_counts = -(-doc_lengths // sequence_length)
            rows = segment_ids(sizes_to_offsets(chunk_counts))
            starts = (
                expand_ranges(np.zeros_like(chunk_counts), chunk_counts)
                * sequence_length
            )
            lengths = np.minimum(doc_lengths[rows] - starts, sequence_length)
            full_counts = full_counts[-1] + sizes_to_offsets(lengths == sequence_length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": starts,
                    "length": lengths,
                    "ids": to_binary_array(ids, sizes_to_offsets(lengths)),
                    "doc_tokens": doc_lengths[rows],
                    "full_before": full_counts[:-1],
                }
            )

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, full_before long"
    chunks = documents.withColumn("text", make_valid_utf8("text")).mapInArrow(
        tokenize, schema
    )
    return chunks.withColumn("task", spark_partition_id().cast(KEY))


def _assign_full_chunks(
    chunks: DataFrame, sequence_length: int
) -> tuple[DataFrame, int]:
    """Assign full chunks to the first sequences in partition order; return them and their count."""
    partition_counts = dict(sorted(chunks.groupBy("task").count().collect()))
    offsets = list(
        zip(
            partition_counts,
            accumulate(partition_counts.values(), initial=0),
            strict=False,
        )
    )
    offsets = literal_dataframe(
        chunks.sparkSession, columns(task=KEY, first=KEY), offsets
    )
    can_broadcast = fits_broadcast(chunks.sparkSession, 2 * len(partition_counts))
    position = (col("first") + col("full_before")) * sequence_length
    assigned_chunks = chunks.join(
        broadcast_if(can_broadcast, offsets), "task"
    ).withColumn("position", position)
    return assigned_chunks, sum(partition_counts.values())


def _assign_tail_chunks(
    tails: DataFrame,
    sequence_length: int,
    max_padding_ratio: float,
    first_sequence_id: int,
) -> DataFrame:
    histogram = dict(tails.groupBy("length").count().collect())
    min_tokens = (1 - max_padding_ratio) * sequence_length
    patterns = [
        pattern
        for pattern in plan_patterns(histogram, sequence_length)
        if sum(pattern.lengths) >= min_tokens
    ]
    # There are fewer patterns than lengths, so sequence length alone bounds the broadcast size.
    slots = literal_dataframe(
        tails.sparkSession,
        _SLOTS_SCHEMA,
        _build_slots(histogram, patterns, sequence_length),
    )
    sort_keys = ["length", "doc_id"]
    rank = col("number") - col("first")
    sequence_offset = first_sequence_id + call_function("div", rank, col("copies"))
    position = (
        col("position")
        + sequence_offset * sequence_length
        + rank % col("copies") * col("length")
    )
    positions = (
        with_row_number(tails.select(*sort_keys), sort_keys, "number")
        .join(broadcast(slots), "length")
        .filter((rank >= 0) & (rank < col("count")))
        .select("doc_id", position.alias("position"))
    )
    return tails.join(positions.hint("shuffle_hash"), "doc_id")


def _build_slots(
    histogram: dict[int, int], patterns: list[Pattern], sequence_length: int
) -> list[tuple]:
    """Build :data:`_SLOTS_SCHEMA` rows covering all tails, which are numbered in length order."""
    lengths = sorted(histogram)
    start_rows = dict(
        zip(lengths, accumulate(map(histogram.get, lengths), initial=1), strict=False)
    )
    assigned_counts = Counter()
    slots = []
    sequence_idx = 0
    for pattern in patterns:
        position = sequence_idx * sequence_length
        for length, copies in Counter(pattern.lengths).items():
            count = copies * pattern.uses
            slots.append(
                (
                    length,
                    start_rows[length] + assigned_counts[length],
                    count,
                    copies,
                    position,
                )
            )
            assigned_counts[length] += count
            position += copies * length
        sequence_idx += pattern.uses
    position = sequence_idx * sequence_length
    for length in lengths:
        if count := histogram[length] - assigned_counts[length]:
            slots.append(
                (
                    length,
                    start_rows[length] + assigned_counts[length],
                    count,
                    count,
                    position,
                )
            )
            position += count * length
    return slots


def _split_at_sequence_boundaries(chunks: DataFrame, sequence_length: int) -> DataFrame:
    remaining_capacity = sequence_length - col("position") % sequence_length
    split_offsets = when(
        col("length") > remaining_capacity, array(lit(0), remaining_capacity)
    ).otherwise(array(lit(0)))
    position = col("position") + col("skip")
    length = least(
        col("length") - col("skip"), sequence_length - position % sequence_length
    )
    first_byte = col("skip") * ID_BYTES + 1
    byte_count = length * ID_BYTES
    return chunks.withColumn("skip", explode(split_offsets)).select(
        "doc_id",
        (col("start") + col("skip")).alias("start"),
        length.alias("length"),
        substring("ids", first_byte.cast("int"), byte_count.cast("int")).alias("ids"),
        "doc_tokens",
        call_function("div", position, lit(sequence_length)).alias("sequence_id"),
        (position % sequence_length).alias("offset"),
    )
