"""Word shingle sets stored as sorted 64-bit hashes, and a sketch of shingle frequencies."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricetrail.llm import arrays
from pricetrail.llm.corpus import materialize

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SKETCH_COUNTERS = 1 << 21
_SKETCH_SECTIONS = 32


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of ``shingle_words`` words.

    A shorter text with at least one word produces a single shingle. Words are split on ASCII
    whitespace, and only A to Z are lowercased.
    """
    words = arrays.split_words(texts, arrays.NON_WHITESPACE)
    padded = np.insert(
        _hash_words(words.spelling), np.repeat(words.bounds[1:], shingle_words), 0
    )
    shingles = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for offset in range(shingle_words):
        shingles = shingles * _MULTIPLIER + padded[offset : offset + len(shingles)]
    shingles, word_counts = arrays.mix64(shingles), np.diff(words.bounds)
    starts = words.bounds[:-1] + np.arange(len(texts)) * shingle_words
    stops = starts + np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    sorted_hashes = (
        np.sort(shingles[a:b])
        for a, b in zip(starts.tolist(), stops.tolist(), strict=True)
    )
    return [hashes[arrays.run_start_mask(hashes)] for hashes in sorted_hashes]


def _hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = arrays.to_utf8_buffer(words)
    chunk_counts = (np.diff(offsets) + 7) // 8
    chunk_offsets = arrays.sizes_to_offsets(chunk_counts)
    word_indices = arrays.segment_ids(chunk_offsets)
    offsets_in_word = (
        arrays.expand_ranges(np.zeros_like(chunk_counts), chunk_counts) * 8
    )
    starts = offsets[word_indices] + offsets_in_word
    sizes = np.minimum(offsets[word_indices + 1] - starts, 8)
    values = arrays.sliding_uint64(data)[starts] << (64 - 8 * sizes).view(np.uint64)
    chunk_hashes = arrays.mix64(
        arrays.mix64(values) + (offsets_in_word + sizes).view(np.uint64)
    )
    return np.add.reduceat(chunk_hashes, chunk_offsets[:-1])


def build_frequency_sketch(documents: DataFrame, shingle_words: int) -> np.ndarray:
    """Estimate shingle document frequencies in a fixed-size sketch (8 MB for any corpus)."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(_SKETCH_COUNTERS, np.float32)
        for batch in arrays.slice_batches(batches):
            shingles = np.concatenate(build_shingle_sets(batch["text"], shingle_words))
            np.add.at(counters, _counter_index(shingles), np.float32(1))
        if counters.any():
            yield _split_sketch(dict(enumerate(np.split(counters, _SKETCH_SECTIONS))))

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(
            lambda: np.zeros(_SKETCH_COUNTERS // _SKETCH_SECTIONS, np.float32)
        )
        for batch in batches:
            for section, counts in zip(
                batch["section"].to_pylist(), batch["counts"], strict=True
            ):
                totals[section] += np.frombuffer(counts.as_buffer(), np.float32)
        yield _split_sketch(totals)

    schema = "section int, counts binary"
    partial_counts = documents.select("text").mapInArrow(count_shingles, schema)
    totals = partial_counts.repartitionById(_SKETCH_SECTIONS, "section").mapInArrow(
        merge_counts, schema
    )
    sketch = np.zeros(
        (_SKETCH_SECTIONS, _SKETCH_COUNTERS // _SKETCH_SECTIONS), np.float32
    )
    for section, counts in materialize(totals).collect():
        sketch[section] = np.frombuffer(counts, np.float32)
    return sketch.ravel()


def select_rarest_shingles(
    shingles: np.ndarray, sketch: np.ndarray, count: int
) -> np.ndarray:
    """Return a set's first ``count`` shingles in global order: by estimated frequency, then hash."""
    return shingles[np.argsort(sketch[_counter_index(shingles)], kind="stable")[:count]]


def _counter_index(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & _SKETCH_COUNTERS - 1


def _split_sketch(counters: dict[int, np.ndarray]) -> pa.RecordBatch:
    columns = [list(counters), [counts.tobytes() for counts in counters.values()]]
    return pa.record_batch(
        columns, pa.schema({"section": pa.int32(), "counts": pa.binary()})
    )
