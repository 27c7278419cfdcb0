"""Vectorised helpers for processing Arrow text batches as flat NumPy arrays inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Limits task memory: intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2 * 1024 * 1024

_ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offsets that delimit each text."""
    has_large_offsets = pa.types.is_large_string(
        texts.type
    ) or pa.types.is_large_binary(texts.type)
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if has_large_offsets else np.int32,
        texts.offset + len(texts) + 1,
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert :func:`to_utf8_buffer`. ``offsets`` are in elements of ``data``, not bytes."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of the maximal runs of true values in ``mask``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort intervals and merge those that overlap or are adjacent."""
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > max_stops[:-1]
    return starts[is_new_interval], max_stops[np.roll(is_new_interval, -1)]


def chunk_segments(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Group segments into chunks of at most ``max_size``; an oversized one gets its own chunk."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``text``, or one oversized row."""
    for batch in batches:
        for row_slice in chunk_segments(to_utf8_buffer(batch["text"])[1], max_bytes):
            yield batch[row_slice]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the 8-byte sliding window at each position as a uint64, zero-padded at the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


class WordBatch(NamedTuple):
    """A batch of texts tokenised into words."""

    spelling: pa.Array
    """The bytes of each word, with ASCII letters lowercased."""
    starts: np.ndarray
    """The start offset of each word in the batch's byte buffer."""
    stops: np.ndarray
    bounds: np.ndarray
    """Word offsets per text: text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""


def split_words(texts: pa.Array, word_byte_mask: np.ndarray) -> WordBatch:
    """Tokenise each text into maximal runs of bytes matching a :func:`build_byte_mask` mask."""
    data, text_offsets = to_utf8_buffer(texts)
    is_word_byte = word_byte_mask[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    words = to_binary_array(
        _ASCII_LOWER[data[is_word_byte]], sizes_to_offsets(stops - starts)
    )
    return WordBatch(words, starts, stops, np.searchsorted(starts, text_offsets))


# ASCII letters and digits, plus every byte of a non-ASCII character.
ALPHANUMERIC = build_byte_mask(
    byte for byte in range(256) if byte > 127 or chr(byte).isalnum()
)
NON_WHITESPACE = ~build_byte_mask(b" \t\n\v\f\r")
