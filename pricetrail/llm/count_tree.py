"""An R-tree over count vectors, used to generate candidates for set similarity search.

Tokens are hashed into buckets, and each set is represented by its vector of per-bucket token
counts. The overlap of two sets is at most the sum of the element-wise minimum of their vectors.
The same sum with a bounding box's upper corner bounds the overlap with every point in that box.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

_TOKENS_PER_GROUP = 8
_FAN_OUT = 16


def count_vector(hashes: np.ndarray) -> np.ndarray:
    """Count hashes by leading bits. The bucket count is a power of two that grows with the set."""
    bits = max((len(hashes) // _TOKENS_PER_GROUP).bit_length(), 3)
    buckets = (hashes >> 64 - bits).view(np.int64)
    return np.bincount(buckets, minlength=1 << bits).astype(np.int32)


class CountTree:
    """A packed R-tree. Each level stores its nodes' upper corners and minimum set sizes."""

    def __init__(self, points: np.ndarray) -> None:
        self._order = _packing_order(points, np.arange(len(points)))
        corners = points[self._order]
        self._levels = [(corners, sizes := corners.sum(axis=1))]
        while len(corners) > _FAN_OUT:
            offsets = np.arange(0, len(corners), _FAN_OUT)
            corners = np.maximum.reduceat(corners, offsets)
            sizes = np.minimum.reduceat(sizes, offsets)
            self._levels.insert(0, (corners, sizes))

    def search(self, point: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return indices of points whose Jaccard upper bound with ``point`` meets ``threshold``."""
        size, nodes = point.sum(), np.zeros(1, np.int64)
        for corners, min_sizes in self._levels:
            nodes = np.add.outer(nodes * _FAN_OUT, np.arange(_FAN_OUT))
            nodes = nodes[nodes < len(corners)]
            overlap = np.minimum(corners[nodes], point).sum(axis=1)
            union = size + np.maximum(min_sizes[nodes] - overlap, 0)
            nodes = nodes[
                overlap * threshold.denominator >= union * threshold.numerator
            ]
        return self._order[nodes]


def _packing_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order ``indices`` by recursively splitting the widest dimension at a subtree boundary."""
    if len(indices) <= _FAN_OUT:
        return indices
    subtree_size = _FAN_OUT
    while subtree_size * _FAN_OUT < len(indices):
        subtree_size *= _FAN_OUT
    split_dim = np.ptp(points[indices], axis=0).argmax()
    indices = indices[np.argsort(points[indices, split_dim], kind="stable")]
    halves = np.split(
        indices, [max(len(indices) // subtree_size // 2, 1) * subtree_size]
    )
    return np.concatenate([_packing_order(points, half) for half in halves])


def find_candidate_pairs(
    vectors: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(index, candidate_indices)`` for pairs that may meet ``threshold``, each pair once.

    Sets are first partitioned wherever a size gap rules out a match. Each partition gets its own
    tree, with longer vectors reduced to the shortest length by summing adjacent buckets.
    """
    size_order = np.argsort(sizes, kind="stable")
    sorted_sizes = sizes[size_order]
    gaps = (
        sorted_sizes[:-1] * threshold.denominator
        < sorted_sizes[1:] * threshold.numerator
    )
    for partition in np.split(size_order, np.flatnonzero(gaps) + 1):
        if len(partition) < 2:
            continue
        n_buckets = len(vectors[partition[0]])
        points = np.array(
            [vectors[idx].reshape(n_buckets, -1).sum(axis=1) for idx in partition]
        )
        tree = CountTree(points)
        for position, point in enumerate(points[:-1]):
            matches = tree.search(point, threshold)
            if len(candidates := matches[matches > position]):
                yield partition[position], partition[candidates]
