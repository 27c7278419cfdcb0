"""Suffix array and longest common prefix (LCP) array construction for one shard, in NumPy.

Suffixes are compared only up to a given depth, as if the text were padded with zero bytes.
"""

from __future__ import annotations

import numpy as np

from pricetrail.llm.arrays import run_start_mask, sliding_uint64

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_BYTES = 1 << _POSITION_BITS
_INITIAL_DEPTH = 5
_LANE_BYTES = 64


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return all positions, sorted by at least the first ``depth`` bytes of their suffixes.

    Uses Larsson-Sadakane prefix doubling: each pass sorts only the groups that are still tied,
    by the rank of the suffix that follows their common prefix.
    """
    if len(data) > MAX_BYTES:
        raise ValueError(f"a shard holds at most {MAX_BYTES} bytes")
    suffix_array = np.empty(len(data), np.int64)
    ranks = np.zeros(len(data) + depth, np.uint32)
    slots = suffixes = np.arange(len(data))
    keys = sliding_uint64(data, ">")[:-1] >> 8 * (8 - _INITIAL_DEPTH)
    sorted_depth = _INITIAL_DEPTH
    while len(slots):
        packed = np.sort(keys << _POSITION_BITS | suffixes.view(np.uint64))
        suffix_array[slots] = suffixes = (packed & MAX_BYTES - 1).view(np.int64)
        if sorted_depth >= depth:
            break
        is_group_start = run_start_mask(packed >> _POSITION_BITS)
        group_starts = np.maximum.accumulate(slots * is_group_start)
        ranks[suffixes] = group_starts + 1
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = (
            group_starts[is_tied].view(np.uint64) << _POSITION_BITS + 1
            | ranks[suffixes + sorted_depth]
        )
        sorted_depth *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffix_array``, capped at ``depth``.

    Uses Kasai's algorithm, vectorized over many short lanes of the text. The LCP drops by at most
    one byte from one text position to the next, so comparison resumes from that lower bound.
    """
    padded_size = -(-len(data) // _LANE_BYTES) * _LANE_BYTES
    words = sliding_uint64(
        np.concatenate((data, np.zeros(padded_size - len(data) + depth, np.uint8)))
    )
    predecessors, lcp = np.zeros((2, padded_size), np.int64)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    match_len = expected_previous = np.zeros(padded_size // _LANE_BYTES, np.int64)
    for step in range(_LANE_BYTES):
        current = np.arange(step, padded_size, _LANE_BYTES)
        previous = predecessors[step::_LANE_BYTES].copy()
        # Suffixes tied at the full depth are in arbitrary order, so the lower bound may not hold.
        match_len = np.maximum(match_len - 1, 0) * (
            (match_len < depth) | (previous == expected_previous)
        )
        match_len[current == suffix_array[:1].sum() + 1] = 0
        lanes = np.arange(len(current))
        while len(lanes):
            diff_bits = (
                words[current[lanes] + match_len[lanes]]
                ^ words[previous[lanes] + match_len[lanes]]
            )
            match_len[lanes] += np.bitwise_count(~diff_bits & diff_bits - 1) >> 3
            lanes = lanes[(diff_bits == 0) & (match_len[lanes] < depth)]
        lcp[step::_LANE_BYTES] = match_len = np.minimum(match_len, depth)
        expected_previous = previous + 1
    lcp[suffix_array[:1]] = 0
    return lcp[suffix_array]
