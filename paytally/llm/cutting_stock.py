"""Solve the cutting-stock problem for a histogram of lengths by column generation.

See Gilmore and Gomory, "A Linear Programming Approach to the Cutting-Stock Problem" (1961). The
runtime depends on the number of distinct lengths, not the number of items. A *pattern* specifies
how many items of each length go into one bin. Lengths are always in ascending order.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np

# Column generation stops at this relative optimality gap, or after MAX_ROUNDS pricing rounds.
TOLERANCE = 1e-4
MAX_ROUNDS = 100
_EPSILON = 1e-6


def choose_length_classes(
    lengths: np.ndarray, counts: np.ndarray, max_classes: int
) -> np.ndarray:
    """Choose up to ``max_classes`` lengths so that rounding the rest up adds little padding."""
    lengths, counts = lengths.copy(), counts.copy()
    while len(lengths) > max_classes:
        merge_index = np.argmin(counts[:-1] * np.diff(lengths))
        counts[merge_index + 1] += counts[merge_index]
        lengths = np.delete(lengths, merge_index)
        counts = np.delete(counts, merge_index)
    return lengths


def plan_bins(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, bin count) pairs that together meet the demand exactly.

    The solution of the LP relaxation is rounded down. The remainder, less than one bin per
    pattern, is packed with first-fit decreasing.
    """
    plan, remaining = [], demand.copy()

    def allocate_bins(pattern: np.ndarray, max_bins: float) -> None:
        num_bins = int(
            min(max_bins, (remaining[pattern > 0] // pattern[pattern > 0]).min())
        )
        if num_bins > 0:
            plan.append((pattern, num_bins))
            remaining[:] -= num_bins * pattern

    for pattern, num_bins in zip(*solve_relaxation(lengths, demand, capacity)):
        allocate_bins(pattern, num_bins + 1e-3)
    while remaining.any():
        allocate_bins(_fill_bin_longest_first(lengths, remaining, capacity), np.inf)
    return plan


def solve_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation and return the patterns (as rows) and their fractional bin counts.

    The objective is to meet the demand with the fewest bins. Each round solves a knapsack over the
    dual prices, adds the patterns whose value exceeds their cost of one bin, and re-solves the
    master problem over all patterns generated so far.
    """
    master = _RestrictedMasterProblem(capacity // lengths, demand)
    lower_bound = lengths @ demand / capacity
    for _ in range(MAX_ROUNDS):
        if master.bins.sum() <= max(
            lower_bound * (1 + TOLERANCE), np.ceil(lower_bound)
        ):
            break
        candidates = list(_find_best_patterns(lengths, master.prices, capacity))
        lower_bound = max(
            lower_bound, master.bins.sum() / max(value for value, _ in candidates)
        )
        master.solve_with(
            [items for value, items in candidates if value > 1 + _EPSILON]
        )
    return master.patterns, master.bins


class _RestrictedMasterProblem:
    """The linear program over the generated patterns, reoptimized by the revised simplex method.

    Attributes:
        patterns: The basis, as rows. Each initial pattern holds items of a single length.
        bins: The primal solution: the number of bins that use each basis pattern.
        prices: The dual solution: the value of an item of each length, measured in bins.
    """

    def __init__(self, items_per_bin: np.ndarray, demand: np.ndarray):
        self.patterns = np.diag(items_per_bin)
        self._inverse = np.diag(1 / items_per_bin)
        # Perturb the demand slightly to prevent cycling on degenerate pivots.
        self.bins = (
            demand - np.random.default_rng(0).uniform(0, 1e-5, len(demand))
        ) / items_per_bin
        self.prices = 1 / items_per_bin
        self._known = [[item] for item in range(len(demand))]

    def solve_with(self, new_patterns: list[list[int]]) -> None:
        """Add patterns, given as lists of items, and pivot until none reduces the bin count."""
        self._known += new_patterns
        items = np.fromiter(chain.from_iterable(self._known), np.int64)
        sizes = np.array([len(pattern) for pattern in self._known])
        starts = np.cumsum(sizes) - sizes
        while True:
            gains = np.add.reduceat(self.prices[items], starts) - 1 - _EPSILON
            entering = np.argmax(gains / sizes)
            if gains[entering] <= 0:
                return
            self._enter(self._known[entering])

    def _enter(self, items: list[int]) -> None:
        direction = self._inverse[:, items].sum(axis=1)
        candidates = np.flatnonzero(direction > _EPSILON / len(direction))
        leaving = candidates[np.argmin(self.bins[candidates] / direction[candidates])]
        pivot_row = self._inverse[leaving] / direction[leaving]
        step = self.bins[leaving] / direction[leaving]
        affected_rows = np.flatnonzero(np.abs(direction) > _EPSILON**2)
        self._inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
        self.bins = np.maximum(self.bins - step * direction, 0)
        self.prices = self.prices - (self.prices[items].sum() - 1) * pivot_row
        self._inverse[leaving], self.bins[leaving] = pivot_row, step
        self.patterns[leaving] = np.bincount(items, minlength=len(direction))


def _find_best_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> Iterator[tuple[float, list[int]]]:
    """For each length, yield the value and items of the best pattern in which it is the shortest.

    Solves the unbounded knapsack by dynamic programming, processing lengths in descending order.
    For each capacity, it tracks the maximum value and the last item added, for backtracking.
    """
    max_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in reversed(range(len(lengths))):
        length, price = lengths[item], prices[item]
        while length <= capacity and price > 0:
            value_with_item = max_value[:-length] + price
            last_item[length:][value_with_item > max_value[length:]] = item
            np.maximum(max_value[length:], value_with_item, out=max_value[length:])
            length, price = 2 * length, 2 * price
        items = [item]
        free_capacity = capacity - lengths[item]
        total_value = prices[item] + max_value[free_capacity]
        while last_item[free_capacity] >= 0:
            items.append(last_item[free_capacity])
            free_capacity -= lengths[items[-1]]
        yield total_value, items


def _fill_bin_longest_first(
    lengths: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros_like(remaining)
    free_capacity = capacity
    while (
        candidates := np.flatnonzero((remaining > pattern) & (lengths <= free_capacity))
    ).size:
        item = candidates[-1]
        pattern[item] = min(remaining[item], free_capacity // lengths[item])
        free_capacity -= pattern[item] * lengths[item]
    return pattern
