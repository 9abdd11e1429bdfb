"""Bin packing from a histogram of item sizes, using column generation (Gilmore and Gomory, 1961).

A pattern specifies how many items of each size share a bin. A linear program chooses how often to use each pattern,
and a knapsack problem over its dual prices finds improving patterns. The cost depends on the number of distinct
sizes, not on the number of items.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

TOLERANCE = 1e-4

_PIVOTS_PER_SIZE = 20
_PATTERNS_PER_PRICING = 16
_EPSILON = 1e-7


class Pattern(NamedTuple):
    """A packing pattern used for ``repeats`` bins, each holding ``counts[size]`` items of each size."""

    counts: dict[int, int]
    repeats: int


def plan_patterns(
    demand: Mapping[int, int], capacity: int, tolerance: float = TOLERANCE
) -> list[Pattern]:
    """Return patterns with exactly ``demand[size]`` slots for each size. Sizes must be from 1 to ``capacity``.

    The frequencies from the LP relaxation are rounded down. The remaining items, less than one bin per size, are
    packed greedily, longest first.
    """
    if not demand:
        return []
    sizes = np.array(sorted(demand))
    remaining = np.array([demand[size] for size in sizes])
    basis, frequencies = solve_relaxation(sizes, remaining, capacity, tolerance)
    plan = []

    def add_pattern(counts: np.ndarray, max_repeats: float) -> None:
        nonzero = np.flatnonzero(counts)
        if (
            repeats := int(
                min(max_repeats, (remaining[nonzero] // counts[nonzero]).min())
            )
        ) > 0:
            remaining[nonzero] -= repeats * counts[nonzero]
            plan.append(
                Pattern(
                    dict(zip(sizes[nonzero].tolist(), counts[nonzero].tolist())),
                    repeats,
                )
            )

    for counts, frequency in zip(basis.T, frequencies):
        add_pattern(counts, frequency + _EPSILON)
    while remaining.any():
        add_pattern(_fill_longest_first(sizes, remaining, capacity), np.inf)
    return plan


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float = TOLERANCE
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation for ascending ``sizes``, returning patterns as columns and their fractional frequencies.

    Uses the revised simplex method. Stops once the bin count is provably within the relative ``tolerance``, plus half
    a bin, of the optimum, or after 20 pivots per size. The solution meets the demand after every pivot.
    """
    basis, inverse, frequencies = _build_initial_basis(sizes, demand, capacity)
    lower_bound = sizes @ demand.astype(float) / capacity
    pivots_left = _PIVOTS_PER_SIZE * len(sizes)
    while pivots_left > 0:
        dual_prices = inverse.sum(axis=0)
        candidates = _best_patterns(sizes, dual_prices, capacity)
        best_value = dual_prices @ candidates[0]
        lower_bound = max(lower_bound, frequencies.sum() / best_value)
        if (
            best_value <= 1 + _EPSILON
            or frequencies.sum() <= lower_bound * (1 + tolerance) + 0.5
        ):
            break
        for pattern in candidates:
            nonzero = np.flatnonzero(pattern)
            direction = inverse[:, nonzero] @ pattern[nonzero]
            if direction.sum() > 1 + _EPSILON / 2:
                basis[:, _pivot(inverse, frequencies, direction)] = pattern
                pivots_left -= 1
    return basis, frequencies


def _pivot(inverse: np.ndarray, frequencies: np.ndarray, direction: np.ndarray) -> int:
    """Apply a simplex pivot to ``inverse`` and ``frequencies`` in place, and return the leaving column's index."""
    eligible = np.flatnonzero(direction > _EPSILON)
    ratios = frequencies[eligible] / direction[eligible]
    leaving = eligible[np.lexsort((-direction[eligible], ratios))[0]]
    step = ratios.min()
    pivot_row = inverse[leaving] / direction[leaving]
    nonzero = np.flatnonzero(np.abs(direction) > _EPSILON**2)
    inverse[nonzero] -= np.outer(direction[nonzero], pivot_row)
    np.maximum(frequencies - step * direction, 0, out=frequencies)
    inverse[leaving], frequencies[leaving] = pivot_row, step
    return leaving


def _best_patterns(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> list[np.ndarray]:
    """Solve the unbounded knapsack: return the optimal pattern, then the best patterns that include other sizes."""
    best_values = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for free_capacity, num_fitting in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), "right").tolist()
    ):
        if num_fitting:
            values = (
                dual_prices[:num_fitting]
                + best_values[free_capacity - sizes[:num_fitting]]
            )
            if values[item := values.argmax()] > 0:
                best_values[free_capacity], last_item[free_capacity] = (
                    values[item],
                    item,
                )

    def backtrack_pattern(item: int) -> np.ndarray:
        counts = np.zeros(len(sizes), np.int64)
        free_capacity = capacity
        while item >= 0:
            counts[item] += 1
            free_capacity -= sizes[item]
            item = last_item[free_capacity]
        return counts

    return [
        backtrack_pattern(item)
        for item in np.argsort(-(dual_prices + best_values[capacity - sizes]))[
            :_PATTERNS_PER_PRICING
        ]
    ]


def _build_initial_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return an initial feasible basis, its inverse and its frequencies.

    Starts from one bin per item, then pivots in greedy patterns that each cover the remaining demand for one size.
    """
    basis = np.eye(len(sizes), dtype=np.int64)
    inverse = np.eye(len(sizes))
    frequencies = demand.astype(float)
    available = np.full(len(sizes), capacity)
    while available.any():
        pattern = _fill_longest_first(sizes, available, capacity)
        leaving = _pivot(inverse, frequencies, pattern.astype(float))
        basis[:, leaving], available[leaving] = pattern, 0
    return basis, inverse, frequencies


def _fill_longest_first(
    sizes: np.ndarray, available: np.ndarray, free_capacity: int
) -> np.ndarray:
    counts = np.zeros(len(sizes), np.int64)
    while len(
        candidates := np.flatnonzero((sizes <= free_capacity) & (available > counts))
    ):
        item = candidates[-1]
        counts[item] = min(available[item], free_capacity // sizes[item])
        free_capacity -= counts[item] * sizes[item]
    return counts
