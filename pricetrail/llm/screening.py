"""Prefilter for substring deduplication: find spans that may share a window with another document.

Equal windows have equal anchors (minimizer hashes), so a window whose anchor occurs in only one
document cannot occur in another. There is about one anchor per 14 bytes, and anchors are shuffled
in compressed blocks. To avoid skew, a frequent anchor is detected map-side and emitted once per
shard, so no bucket receives all of its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, octet_length

from pricetrail.llm import arrays
from pricetrail.llm.corpus import get_task_count
from pricetrail.llm.shards import iter_shards

# A run of `count` windows with the same anchor. A count of 0 only marks the anchor as shared.
_RUN_DTYPE = np.dtype(
    [("anchor", "<u8"), ("doc_id", "<i8"), ("start", "<i4"), ("count", "<i4")]
)
_PACKED_RUNS_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "shared": pa.bool_(), "runs": pa.binary()}
)
_TEXT_BYTES_PER_BUCKET = 8 * 1024 * 1024
_RUNS_AT_ONCE = 1_000_000
_LOW_32_BITS_MASK = 0xFFFFFFFF


def find_candidate_spans(
    documents: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``text`` (bytes) of spans covering every shared window.

    ``kin`` is the document's minimum shared anchor, which tends to be the same for its duplicates.
    """
    total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = get_task_count(documents, total_bytes, _TEXT_BYTES_PER_BUCKET)

    def emit_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_shards(batches, window, shard_bytes):
            starts, counts, anchors = shard.anchored(shard.whole())
            runs = np.rec.fromarrays(
                (anchors, *shard.locate(starts), counts), _RUN_DTYPE
            )
            shared_runs, pending_runs = _split_shared_runs(np.asarray(runs))
            yield _pack_runs(
                shared_runs,
                arrays.mix64(shared_runs["doc_id"].view("u8")) % num_buckets,
                shared=True,
            )
            yield _pack_runs(
                pending_runs, pending_runs["anchor"] % num_buckets, shared=False
            )

    candidates = (
        documents.withColumn("start", lit(0))
        .mapInArrow(emit_runs, "bucket int, shared boolean, runs binary")
        .repartitionById(num_buckets, "bucket")
        .mapInArrow(_reduce_bucket, "doc_id long, anchor long, run long")
        .groupBy("doc_id")
        .agg(F.min("anchor").alias("kin"), collect_list("run").alias("runs"))
    )
    return documents.join(candidates.hint("shuffle_hash"), "doc_id").mapInArrow(
        lambda batches: (
            _extract_spans(batch, window) for batch in arrays.slice_batches(batches)
        ),
        "doc_id long, kin long, start long, text binary",
    )


def _split_shared_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the runs with a known shared anchor, and the rest plus one marker per shared anchor."""
    order = np.argsort(runs["anchor"])
    group_starts = np.flatnonzero(arrays.run_start_mask(runs["anchor"][order]))
    doc_ids = runs["doc_id"][order]
    is_shared = np.minimum.reduceat(doc_ids, group_starts) != np.maximum.reduceat(
        doc_ids, group_starts
    )
    is_shared |= np.minimum.reduceat(runs["count"][order], group_starts) == 0
    shared_mask = np.empty(len(runs), bool)
    shared_mask[order] = np.repeat(is_shared, np.diff(group_starts, append=len(runs)))
    markers = np.zeros(is_shared.sum(), _RUN_DTYPE)
    markers["anchor"] = runs["anchor"][order[group_starts[is_shared]]]
    pending_runs = np.concatenate((runs.compress(~shared_mask), markers))
    return runs.compress(shared_mask & (runs["count"] > 0)), pending_runs


def _pack_runs(runs: np.ndarray, buckets: np.ndarray, shared: bool) -> pa.RecordBatch:
    order = np.argsort(buckets, kind="stable")
    runs, buckets = runs.take(order), buckets[order]
    # 32 bits are enough within a bucket: a hash collision only adds a false-positive candidate.
    runs["anchor"] >>= 32
    bucket_starts = np.flatnonzero(arrays.run_start_mask(buckets))
    run_bytes = runs.view(np.uint8).reshape(-1, _RUN_DTYPE.itemsize)
    compressor = zstandard.ZstdCompressor(1)
    packed = [
        compressor.compress(part.T.tobytes())
        for part in np.split(run_bytes, bucket_starts)[1:]
    ]
    return pa.record_batch(
        [buckets[bucket_starts].tolist(), [shared] * len(packed), packed],
        _PACKED_RUNS_SCHEMA,
    )


def _unpack_runs(blocks: list[bytes]) -> np.ndarray:
    byte_planes = [
        np.frombuffer(block, np.uint8).reshape(_RUN_DTYPE.itemsize, -1)
        for block in blocks
    ]
    return np.frombuffer(
        b"".join(planes.T.tobytes() for planes in byte_planes), _RUN_DTYPE
    )


def _reduce_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's shared runs chunk by chunk, keeping only unresolved runs in memory."""
    pending_runs = np.empty(0, _RUN_DTYPE)
    for known_shared, incoming_runs in _iter_run_chunks(batches):
        newly_shared, pending_runs = _split_shared_runs(
            np.concatenate((pending_runs, incoming_runs))
        )
        runs = np.concatenate((known_shared, newly_shared))
        packed = runs["start"].astype(np.int64) << 32 | runs["count"]
        anchors = runs["anchor"].astype(np.int64)
        yield pa.record_batch(
            {"doc_id": runs["doc_id"], "anchor": anchors, "run": packed}
        )


def _iter_run_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(shared, pending)`` runs in chunks of about :data:`_RUNS_AT_ONCE`."""
    shared_blocks = []
    pending_blocks = []
    buffered_bytes = 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        block = zstandard.decompress(row["runs"])
        (shared_blocks if row["shared"] else pending_blocks).append(block)
        buffered_bytes += len(block)
        if buffered_bytes >= _RUNS_AT_ONCE * _RUN_DTYPE.itemsize:
            yield _unpack_runs(shared_blocks), _unpack_runs(pending_blocks)
            shared_blocks = []
            pending_blocks = []
            buffered_bytes = 0
    yield _unpack_runs(shared_blocks), _unpack_runs(pending_blocks)


def _extract_spans(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, offsets = arrays.to_utf8_buffer(batch["text"])
    packed = batch["runs"].flatten().to_numpy()
    starts = np.repeat(offsets[:-1], batch["runs"].value_lengths().to_numpy()) + (
        packed >> 32
    )
    # Exclude each span's last byte so that it cannot merge with a span of the next document.
    starts, stops = arrays.merge_intervals(
        starts, starts + (packed & _LOW_32_BITS_MASK) + window - 2
    )
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    sizes = stops + 1 - starts
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "kin": batch["kin"].take(row_indices),
            "start": starts - offsets[row_indices],
            "text": arrays.to_binary_array(
                data[arrays.expand_ranges(starts, sizes)],
                arrays.sizes_to_offsets(sizes),
            ),
        }
    )
