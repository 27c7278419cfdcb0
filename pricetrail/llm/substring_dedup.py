"""Exact substring deduplication with suffix arrays: remove passages found in an earlier document.

1. A prefilter excludes text that provably shares no window with another document.
2. The candidates are partitioned into shards, co-locating related documents. In each shard, suffix
   and LCP arrays identify equal windows, and all but those of the earliest document are marked.
3. Unmarked spans (remnants) may still have duplicates in other shards. They are bucketed by
   content, and each bucket's sorted shards are merged by binary search, earliest documents first.

However many duplicates a passage has, step 2 spreads them across tasks and leaves one per shard.
Hashes are only used to route text; every removal is verified by a byte comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lag,
    lead,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from pricetrail.llm import arrays
from pricetrail.llm.corpus import (
    deduplicate_by_id,
    materialize,
    get_task_count,
    select_texts,
    remove_byte_ranges,
)
from pricetrail.llm.screening import find_candidate_spans
from pricetrail.llm.shards import Shard, iter_shards
from pricetrail.llm.suffix_array import MAX_BYTES
from pricetrail.operators.sizing import find_hot_keys

_SPANS_SCHEMA = "doc_id long, start long, stop long"
_REMNANTS_PER_BUCKET = 80_000


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, shard_bytes: int = 1024 * 1024
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs under a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (``start`` and ``stop`` of each maximal removed range)
    and the ``kept`` bytes, which may begin or end mid-character. Windows are matched against the
    original input and never cross documents; duplicates within one document are kept. Null, empty
    and shorter-than-window texts are unchanged, and texts longer than a shard are split into
    overlapping chunks. Null and duplicate ids are handled by :func:`deduplicate_by_id`. Empty input
    produces empty output.
    """
    if not 8 <= window <= shard_bytes <= MAX_BYTES:
        raise ValueError(f"need 8 <= window <= shard_bytes <= {MAX_BYTES}")
    documents = deduplicate_by_id(select_texts(documents)).withColumn(
        "text", col("text").cast("binary")
    )
    shard_spans = materialize(
        find_candidate_spans(documents, window, shard_bytes)
        .hint("rebalance", "kin")
        .sortWithinPartitions("kin", length("text"))
        .mapInArrow(
            lambda batches: _mark_within_shards(
                iter_shards(batches, window, shard_bytes)
            ),
            f"{_SPANS_SCHEMA}, anchor long, text binary",
        )
    )
    is_remnant = col("anchor").isNotNull()
    cross_shard_spans = _repartition_remnants(
        shard_spans.filter(is_remnant).drop("stop"), window
    ).mapInArrow(
        lambda batches: _merge_shards(iter_shards(batches, window, shard_bytes)),
        _SPANS_SCHEMA,
    )
    removed_spans = _merge_overlapping_spans(
        shard_spans.filter(~is_remnant)
        .select(*cross_shard_spans.columns)
        .union(cross_shard_spans)
    )

    spans = coalesce("spans", array())
    return documents.join(removed_spans.hint("shuffle_hash"), "doc_id", "left").select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        remove_byte_ranges(col("text"), spans["start"], spans["stop"]).alias("kept"),
    )


def _mark_within_shards(shards: Iterator[Shard]) -> Iterator[pa.RecordBatch]:
    """Yield each shard's duplicate spans, then its remnants with ``anchor`` and ``text`` set."""
    for shard in shards:
        groups = shard.equal_windows()
        duplicate_positions = groups.later_than(groups.earliest())
        spans = _windows_to_spans(shard, duplicate_positions)
        spans = spans.append_column("anchor", pa.nulls(len(spans), pa.int64()))
        yield spans.append_column("text", pa.nulls(len(spans), pa.binary()))

        is_remnant = shard.whole()
        is_remnant[duplicate_positions] = False
        starts, counts, anchors = shard.anchored(is_remnant)
        (doc_ids, doc_starts), sizes = shard.locate(starts), counts + shard.window - 1
        text = arrays.to_binary_array(
            shard.data[arrays.expand_ranges(starts, sizes)],
            arrays.sizes_to_offsets(sizes),
        )
        yield pa.record_batch(
            [doc_ids, doc_starts, doc_starts + sizes, anchors.view(np.int64), text],
            ["doc_id", "start", "stop", "anchor", "text"],
        )


def _repartition_remnants(remnants: DataFrame, window: int) -> DataFrame:
    """Co-locate remnants that may contain equal windows, sorting each partition by ``doc_id``.

    To avoid skew, remnants with a hot anchor are exploded into single windows, each partitioned by
    its own hash.
    """
    num_buckets = get_task_count(remnants, remnants.count(), _REMNANTS_PER_BUCKET)
    if hot_keys := find_hot_keys(remnants, ["anchor"]):
        window_offsets = explode(sequence(lit(0), length("text") - window))
        text = substring("text", col("skip") + 1, window)
        hot_windows = (
            remnants.filter(hot_keys.holds)
            .withColumn("skip", window_offsets)
            .select("doc_id", col("start") + col("skip"), xxhash64(text), text)
        )
        remnants = remnants.filter(~hot_keys.holds).union(hot_windows)
    by_anchor = Window.partitionBy("bucket").orderBy("anchor")
    adjacent_anchors = lag("anchor").over(by_anchor), lead("anchor").over(by_anchor)
    return (
        remnants.withColumn("bucket", pmod("anchor", lit(num_buckets)).cast("int"))
        .repartitionById(num_buckets, "bucket")
        .withColumn("contested", col("anchor").isin(*adjacent_anchors))
        .filter("contested")
        .select("doc_id", "start", "text")
        .sortWithinPartitions("doc_id")
    )


def _merge_shards(shards: Iterator[Shard]) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans while merging each shard's windows into a sorted index of earlier ones."""
    seen_windows = np.empty(0, "S1")
    seen_doc_ids = np.empty(0, np.int64)
    for shard in shards:
        groups = shard.equal_windows()
        distinct_windows = shard.strings(groups.positions[groups.firsts])
        min_doc_ids = groups.earliest()
        seen_windows = seen_windows.astype(distinct_windows.dtype, copy=False)
        indices = np.searchsorted(seen_windows, distinct_windows)
        found = indices < len(seen_windows)
        found[found] = seen_windows[indices[found]] == distinct_windows[found]
        min_doc_ids[found] = seen_doc_ids[indices[found]]
        yield _windows_to_spans(shard, groups.later_than(min_doc_ids))
        seen_windows = np.insert(
            seen_windows, indices[~found], distinct_windows[~found]
        )
        seen_doc_ids = np.insert(seen_doc_ids, indices[~found], min_doc_ids[~found])


def _windows_to_spans(shard: Shard, positions: np.ndarray) -> pa.RecordBatch:
    """Convert the windows at ``positions`` to byte spans within their documents."""
    mask = np.zeros(len(shard.data), bool)
    mask[positions] = True
    starts, stops = arrays.runs(mask)
    doc_ids, doc_starts = shard.locate(starts)
    doc_stops = doc_starts + stops - starts + shard.window - 1
    return pa.record_batch({"doc_id": doc_ids, "start": doc_starts, "stop": doc_stops})


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    by_start = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = struct(F.min("start").alias("start"), F.max("stop").alias("stop"))
    return (
        spans.withColumn("opens", col("start") > prev_max_stop)
        .withColumn("run", count_if("opens").over(by_start))
        .groupBy("doc_id", "run")
        .agg(span.cast("struct<start: int, stop: int>").alias("span"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )
