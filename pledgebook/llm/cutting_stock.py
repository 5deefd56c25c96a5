"""Solve the cutting-stock problem for a size histogram using Gilmore-Gomory column generation.

Runtime depends on the number of distinct sizes, which is bounded by the bin capacity, rather than
on the number of items.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_EPSILON = 1e-9


class Pattern(NamedTuple):
    """A packing pattern: the item count per size in one bin, and the number of bins that use it."""

    items: dict[int, int]
    bins: int


def plan_patterns(
    histogram: Mapping[int, int], capacity: int, tolerance: float = 5e-4
) -> list[Pattern]:
    """Return near-optimal packing patterns with exactly one slot per item in ``{size: count}``.

    The LP relaxation is solved to within ``tolerance`` of its optimum and rounded down. The
    remaining items, less than one bin per size, are packed using first-fit decreasing.
    """
    if not histogram:
        return []
    sizes = np.array(sorted(histogram, reverse=True))
    if sizes[0] > capacity or sizes[-1] < 1:
        raise ValueError(f"sizes must lie between 1 and {capacity}")
    remaining = np.array([histogram[size] for size in sizes])
    patterns = []

    def fill_bins(column: np.ndarray, max_bins: float) -> None:
        used = np.flatnonzero(column)
        bins = int(min(max_bins, (remaining[used] // column[used]).min()))
        if bins > 0:
            remaining[used] -= bins * column[used]
            patterns.append(
                Pattern(dict(zip(sizes[used].tolist(), column[used].tolist())), bins)
            )

    for column, bin_count in zip(
        *solve_relaxation(sizes, remaining, capacity, tolerance)
    ):
        fill_bins(column, bin_count + 1e-3)
    while remaining.any():
        fill_bins(_first_fit(sizes, remaining, capacity), np.inf)
    return patterns


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, returning patterns (one per row) and their fractional bin counts.

    Uses the revised simplex method to meet the demand in the fewest bins. A knapsack over the dual
    prices generates candidate patterns, which enter the basis while their value exceeds their cost
    of one bin. The best candidate also gives Farley's lower bound, used as the stopping criterion.
    """
    # Perturb the demand to avoid ties in the ratio test, which prevents cycling.
    demand = demand + np.random.default_rng(0).uniform(1e-6, 1e-5, len(sizes))
    basis, bin_counts = _build_greedy_basis(sizes, demand, capacity)
    inverse = np.linalg.inv(basis.T)
    lower_bound = sizes @ demand / capacity
    while True:
        prices = inverse.sum(axis=0)
        candidates = solve_pricing_knapsack(sizes, prices, capacity).astype(float)
        max_value = (candidates @ prices).max()
        lower_bound = max(lower_bound, bin_counts.sum() / max_value)
        if bin_counts.sum() <= lower_bound * (1 + tolerance + _EPSILON):
            return basis, bin_counts
        while (values := candidates @ prices).max() > 1 + (max_value - 1) / 4:
            entering = candidates[values.argmax()]
            used = np.flatnonzero(entering)
            direction = inverse[:, used] @ entering[used]
            decreasing = np.flatnonzero(direction > _EPSILON)
            leaving = decreasing[
                (bin_counts[decreasing] / direction[decreasing]).argmin()
            ]

            pivot_row, step = (
                old[leaving] / direction[leaving] for old in (inverse, bin_counts)
            )
            changed = np.flatnonzero(np.abs(direction) > _EPSILON**1.5)
            inverse[changed] -= np.outer(direction[changed], pivot_row)
            bin_counts = np.maximum(bin_counts - step * direction, 0)
            prices -= (values.max() - 1) * pivot_row
            basis[leaving], inverse[leaving], bin_counts[leaving] = (
                entering,
                pivot_row,
                step,
            )


def solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, solving one unbounded knapsack."""
    price_by_size = np.zeros(capacity + 1)
    price_by_size[sizes] = np.maximum(prices, 0)
    best_values = np.zeros(capacity + 1)
    last_step = np.zeros(capacity + 1, int)
    for limit in range(1, capacity + 1):
        values = best_values[:limit] + price_by_size[limit:0:-1]
        remainder = values.argmax()
        best_values[limit], last_step[limit] = values[remainder], limit - remainder

    index_by_size = np.zeros(capacity + 1, int)
    index_by_size[sizes] = np.arange(len(sizes))
    patterns = np.eye(len(sizes), dtype=int)
    remaining_capacity = capacity - sizes
    while remaining_capacity.any():
        steps = last_step[remaining_capacity]
        # A zero-price step represents unused capacity.
        rows_to_update = np.flatnonzero(price_by_size[steps])
        patterns[rows_to_update, index_by_size[steps[rows_to_update]]] += 1
        remaining_capacity = remaining_capacity - steps
    return patterns


def _build_greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a feasible basis. Each pattern exhausts one size, ensuring linear independence."""
    remaining = demand.copy()
    is_active = np.ones(len(sizes), bool)
    basis, bin_counts = [], []
    while is_active.any():
        column = _first_fit(sizes, is_active * capacity, capacity)
        used = np.flatnonzero(column)
        limiting_index = used[(remaining[used] / column[used]).argmin()]
        basis.append(column)
        bin_counts.append(max(remaining[limiting_index], 0) / column[limiting_index])
        remaining -= bin_counts[-1] * column
        is_active[limiting_index] = False
    return np.array(basis), np.array(bin_counts)


def _first_fit(sizes: np.ndarray, remaining: np.ndarray, capacity: int) -> np.ndarray:
    column = np.zeros_like(remaining)
    while len(candidates := np.flatnonzero((column < remaining) & (sizes <= capacity))):
        largest = candidates[0]
        column[largest] = min(remaining[largest], capacity // sizes[largest])
        capacity -= column[largest] * sizes[largest]
    return column
