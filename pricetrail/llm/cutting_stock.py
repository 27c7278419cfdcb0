"""Cutting-stock solver using Gilmore-Gomory column generation.

The input is a histogram of lengths below the capacity, so the cost is independent of corpus size.
A pattern is a vector holding the number of items of each length packed into one sequence.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_EPSILON = 1e-9
_MIN_PIVOTS = 200


class Pattern(NamedTuple):
    lengths: tuple[int, ...]
    """Lengths of the items in one sequence, in descending order."""
    uses: int
    """Number of sequences packed with this pattern."""


def plan_patterns(
    histogram: dict[int, int], capacity: int, gap: float = 3e-3
) -> list[Pattern]:
    """Return patterns with integer use counts that do not exceed the demand for any length.

    The LP solution is rounded down, then up where enough items remain, largest fractional part
    first. Any unassigned items fill fewer sequences than there are distinct lengths.
    """
    if not histogram:
        return []
    lengths, demand = np.array(sorted(histogram.items(), reverse=True), np.int64).T
    columns, amounts = solve_relaxation(lengths, demand, capacity, gap)
    uses = np.zeros(len(columns), np.int64)
    remaining = demand.copy()
    for target in (np.floor(amounts + 1e-6), np.ceil(amounts - 1e-6)):
        for idx in np.argsort(-(amounts % 1), kind="stable"):
            extra_uses = min(
                int(target[idx]) - uses[idx],
                _max_pattern_repeats(columns[idx], remaining),
            )
            uses[idx] += extra_uses
            remaining -= extra_uses * columns[idx]
    return [
        Pattern(tuple(np.repeat(lengths, column).tolist()), int(count))
        for column, count in zip(columns, uses, strict=True)
        if count > 0
    ]


def solve_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (one per row) and their fractional amounts that meet ``demand`` exactly.

    ``lengths`` must be in descending order. Uses the revised simplex method with a knapsack pricing
    subproblem. Stops within ``gap`` of a proven lower bound, or at a pivot limit that grows
    linearly with the number of lengths. Every intermediate basis is feasible.
    """
    basis = _greedy_basis(lengths, demand, capacity)
    lower_bound = (lengths * demand).sum() / capacity
    for _ in range(_MIN_PIVOTS + len(lengths)):
        objective = basis.amounts.sum()
        prices = basis.inverse.sum(axis=0)
        column = find_best_pattern(lengths, prices, capacity)
        # Farley's bound: dividing the prices by the best pattern's value makes them dual feasible.
        lower_bound = max(lower_bound, objective / (column * prices).sum())
        if objective <= lower_bound * (1 + gap + _EPSILON):
            break
        direction = basis.expressed(column)
        eligible = np.flatnonzero(direction > 1e-7)
        leaving = eligible[
            np.argmin((basis.amounts[eligible] + _EPSILON) / direction[eligible])
        ]
        amount = basis.amounts[leaving] / direction[leaving]
        basis.amounts = np.maximum(basis.amounts - amount * direction, 0)
        basis.replace(leaving, column, amount)
    return basis.columns, basis.amounts


def find_best_pattern(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-priced pattern by solving an unbounded knapsack with dynamic programming."""
    price_by_length = np.zeros(capacity + 1)
    price_by_length[lengths] = np.maximum(prices, 0)
    best_value = np.zeros(capacity + 1)
    last_length = np.zeros(capacity + 1, np.int64)
    for space in range(1, capacity + 1):
        totals = best_value[:space] + price_by_length[space:0:-1]
        remainder = totals.argmax()
        best_value[space], last_length[space] = totals[remainder], space - remainder
    counts = np.zeros(capacity + 1, np.int64)
    space = capacity
    while space:
        # A length with a price of zero represents unused capacity.
        counts[last_length[space]] += price_by_length[last_length[space]] > 0
        space -= last_length[space]
    return counts[lengths]


class _Basis:
    """A simplex basis: one pattern per distinct length, their amounts and the inverse matrix."""

    def __init__(self, size: int) -> None:
        self.columns = np.eye(size, dtype=np.int32)
        self.inverse = np.eye(size)
        self.amounts = np.zeros(size)

    def expressed(self, column: np.ndarray) -> np.ndarray:
        """Express ``column`` as a linear combination of the basis patterns."""
        nonzero = np.flatnonzero(column)
        return (self.inverse[:, nonzero] * column[nonzero]).sum(axis=1)

    def replace(self, idx: int, column: np.ndarray, amount: float) -> None:
        direction = self.expressed(column)
        pivot_row = self.inverse[idx] / direction[idx]
        affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
        self.inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
        self.columns[idx], self.amounts[idx], self.inverse[idx] = (
            column,
            amount,
            pivot_row,
        )


def _greedy_basis(lengths: np.ndarray, demand: np.ndarray, capacity: int) -> _Basis:
    """Build a first-fit decreasing basis. Each pattern exhausts a length, ensuring independence."""
    basis = _Basis(len(lengths))
    remaining = demand.astype(float)
    active = np.ones(len(lengths), bool)
    while active.any():
        column = np.zeros(len(lengths), np.int64)
        space = capacity
        while (fits := active & (lengths <= space)).any():
            item = fits.argmax()
            column[item], space = divmod(space, lengths[item])
        nonzero = np.flatnonzero(column)
        limiting_item = nonzero[np.argmin(remaining[nonzero] / column[nonzero])]
        amount = remaining[limiting_item] / column[limiting_item]
        basis.replace(limiting_item, column, amount)
        remaining, active[limiting_item] = (
            np.maximum(remaining - amount * column, 0),
            False,
        )
    return basis


def _max_pattern_repeats(column: np.ndarray, supply: np.ndarray) -> int:
    return (supply[column > 0] // column[column > 0]).min()
