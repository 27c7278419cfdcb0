"""Shards of concatenated document segments, and fixed-size sliding byte windows over them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pricetrail.llm.arrays import (
    run_start_mask,
    mix64,
    sliding_uint64,
    expand_ranges,
    slice_batches,
    to_utf8_buffer,
)
from pricetrail.llm.suffix_array import build_lcp_array, build_suffix_array

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WindowGroups(NamedTuple):
    """A shard's windows, sorted lexicographically and grouped by identical content."""

    positions: np.ndarray
    doc_ids: np.ndarray
    firsts: np.ndarray
    """Start index of each group."""

    def earliest(self) -> np.ndarray:
        """Return the minimum ``doc_id`` of each group."""
        return np.minimum.reduceat(self.doc_ids, self.firsts)

    def later_than(self, min_doc_ids: np.ndarray) -> np.ndarray:
        """Return the positions whose ``doc_id`` exceeds their group's entry in ``min_doc_ids``."""
        group_sizes = np.diff(self.firsts, append=len(self.positions))
        return self.positions[self.doc_ids > np.repeat(min_doc_ids, group_sizes)]


class Shard(NamedTuple):
    data: np.ndarray
    bounds: np.ndarray
    doc_ids: np.ndarray
    origins: np.ndarray
    """Start offset of each segment within its document."""
    window: int

    def whole(self) -> np.ndarray:
        """Return a mask of the start positions whose window fits within a single segment."""
        mask = np.ones(len(self.data), bool)
        tail_sizes = np.minimum(np.diff(self.bounds), self.window - 1)
        mask[expand_ranges(self.bounds[1:] - tail_sizes, tail_sizes)] = False
        return mask

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map shard positions to document ids and offsets within those documents."""
        segments = np.searchsorted(self.bounds, positions, "right") - 1
        return (
            self.doc_ids[segments],
            positions - self.bounds[segments] + self.origins[segments],
        )

    def equal_windows(self) -> WindowGroups:
        suffix_array = build_suffix_array(self.data, self.window)
        group_ids = np.cumsum(
            build_lcp_array(self.data, suffix_array, self.window) < self.window
        )
        is_valid = self.whole()[suffix_array]
        doc_ids = np.repeat(self.doc_ids, np.diff(self.bounds))[suffix_array[is_valid]]
        return WindowGroups(
            suffix_array[is_valid],
            doc_ids,
            np.flatnonzero(run_start_mask(group_ids[is_valid])),
        )

    def strings(self, positions: np.ndarray) -> np.ndarray:
        """Return the windows at ``positions`` as fixed-width byte strings."""
        num_windows = max(len(self.data) - self.window + 1, 0)
        return np.ndarray(num_windows, f"S{self.window}", self.data, strides=(1,))[
            positions
        ]

    def anchored(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, window count and anchor of each same-anchor run selected by ``mask``.

        A window's anchor is its minimizer: the minimum hash of its substrings of about half its
        length. Equal windows always have equal anchors, and adjacent windows usually do.
        """
        anchors = self._least_hashes()
        mask = mask[: len(anchors)]
        starts = np.flatnonzero(run_start_mask(anchors, mask))
        counts = np.diff(starts, append=len(anchors))
        is_selected = mask[starts]
        return (
            starts[is_selected],
            counts[is_selected],
            mix64(anchors[starts[is_selected]]),
        )

    def _least_hashes(self) -> np.ndarray:
        ngram_size = max(self.window // 16, 1) * 8
        words = sliding_uint64(self.data).copy()
        num_ngrams = max(len(self.data) - ngram_size + 1, 0)
        hashes = np.zeros(num_ngrams, np.uint64)
        for offset in range(0, ngram_size, 8):
            hashes ^= hashes >> 29
            hashes += words[offset : offset + num_ngrams]
            hashes *= _MULTIPLIER
        covered = 1
        ngrams_per_window = self.window - ngram_size + 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return hashes


def iter_shards(
    batches: Iterable[pa.RecordBatch], window: int, max_bytes: int
) -> Iterator[Shard]:
    """Group rows of ``doc_id``, ``start`` and ``text`` into shards of at most ``max_bytes``.

    An oversized row is split into overlapping chunks so that each window falls in exactly one.
    """
    for batch in slice_batches(batches, max_bytes):
        data, offsets = to_utf8_buffer(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        doc_offsets = batch["start"].to_numpy()
        for start in range(0, len(data) - window + 1, max_bytes - window + 1):
            chunk = data[start : start + max_bytes]
            yield Shard(
                chunk,
                np.minimum(offsets, len(chunk)),
                doc_ids,
                doc_offsets + start,
                window,
            )
