"""Bin-packing planner based on linear grouping (Fernandez de la Vega and Lueker, 1981).

The plan is built from a histogram of chunk lengths and represents identical sequences as a single
range. Its size and cost therefore depend only on the capacity, not on the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# The LP solver stops once the solution is provably within this relative gap of the optimum.
_OPTIMALITY_GAP = 1e-4
_EPSILON = 1e-9


class Placement(NamedTuple):
    """Consecutive sequences that each hold ``copies`` chunks of one length, from ``offset`` on."""

    length: int
    first_sequence: int
    sequences: int
    copies: int
    offset: int


class _SequenceRange(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first_sequence: int
    sequences: int


class _ChunkPool:
    """Chunk counts by length, consumed in descending order of length."""

    def __init__(self, counts: Mapping[int, int]):
        self.left = deque(sorted(counts.items(), reverse=True))
        self.longest = max(counts, default=0)
        self.total = sum(counts.values())

    def take(self, num_chunks: int) -> Iterator[tuple[int, int]]:
        while num_chunks:
            length, count = self.left.popleft()
            if count > num_chunks:
                self.left.appendleft((length, count - num_chunks))
            yield length, min(count, num_chunks)
            num_chunks -= min(count, num_chunks)


def plan_packing(
    counts: Mapping[int, int], capacity: int, groups: int, large_share: float
) -> list[Placement]:
    """Assign ``counts[length]`` chunks of each length to sequences numbered from 0.

    Chunks longer than ``large_share`` of the capacity are split into ``groups`` groups of equal
    cardinality and rounded up to their group's maximum length. The best mix of configurations for
    these rounded sizes is then filled with the actual chunks. All remaining chunks are placed by
    best-fit decreasing.
    """
    large_counts = {
        size: n
        for size, n in counts.items()
        if large_share * capacity < size < capacity
    }
    pools = _split_into_equal_groups(_ChunkPool(large_counts), groups)
    placements, open_ranges, num_opened = [], [], 0
    for configuration, num_sequences in _generate_configurations(pools, capacity):
        ranges = [_SequenceRange(capacity, num_opened, num_sequences)]
        for group in configuration:
            ranges = list(
                _assign_group_chunks(ranges, pools[group], capacity, placements)
            )
        open_ranges += ranges
        num_opened += num_sequences

    remaining_counts = Counter(
        {size: count for size, count in counts.items() if size not in large_counts}
    )
    for pool in pools:
        remaining_counts.update(dict(pool.left))
    unopened_range = _SequenceRange(capacity, num_opened, remaining_counts.total())
    return placements + list(
        _best_fit_decreasing(
            remaining_counts, sorted([*open_ranges, unopened_range]), capacity
        )
    )


def _split_into_equal_groups(pool: _ChunkPool, num_groups: int) -> list[_ChunkPool]:
    """Split a pool by length into groups whose counts differ by at most one, shortest first."""
    sizes = ((pool.total + group) // num_groups for group in range(num_groups))
    return [_ChunkPool(dict(pool.take(size))) for size in sizes if size][::-1]


def _generate_configurations(
    pools: list[_ChunkPool], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield each configuration of rounded chunks, as a list of group indices, and its usage count.

    Solves the LP relaxation by the simplex method with column generation (Gilmore and Gomory,
    1961) and rounds the solution down.
    """
    if not pools:
        return
    sizes = np.array([pool.longest for pool in pools])
    remaining = np.array([pool.total for pool in pools])
    # Perturb the demands to break ties that could make the simplex method cycle.
    demand = remaining + np.random.default_rng(0).uniform(1e-5, 1e-4, len(remaining))
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    usage = basis_inverse @ demand
    while True:
        dual_prices = basis_inverse.sum(axis=0)
        column = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ column <= 1 + _OPTIMALITY_GAP:
            break
        direction = basis_inverse[:, column > 0] @ column[column > 0]
        candidates = np.flatnonzero(direction > _EPSILON)
        leaving = candidates[np.argmin(usage[candidates] / direction[candidates])]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        step = usage[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        usage -= direction * step
        basis[:, leaving], basis_inverse[leaving], usage[leaving] = (
            column,
            pivot_row,
            step,
        )

    for column, fractional_count in zip(basis.T, usage, strict=True):
        used_groups = np.flatnonzero(column)
        if (
            num_sequences := min(
                int(fractional_count + 0.01),
                int((remaining[used_groups] // column[used_groups]).min()),
            )
        ) > 0:
            remaining -= column * num_sequences
            yield np.repeat(used_groups, column[used_groups])[
                ::-1
            ].tolist(), num_sequences


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the chunk count per size that maximizes one sequence's total price.

    ``sizes`` must be in ascending order.
    """
    max_smaller_price = np.maximum.accumulate(np.append(0, prices[:-1]))
    non_dominated = np.flatnonzero(prices > max_smaller_price + _EPSILON)
    best_value = np.zeros(capacity + 1)
    for size, price in zip(
        sizes[non_dominated].tolist(), prices[non_dominated].tolist(), strict=True
    ):
        while size <= capacity:
            np.maximum(
                best_value[size:], best_value[:-size] + price, out=best_value[size:]
            )
            size, price = 2 * size, 2 * price
    column = np.zeros(len(sizes), int)
    free_space = capacity
    while len(feasible := non_dominated[sizes[non_dominated] <= free_space]):
        best_index = feasible[
            np.argmax(best_value[free_space - sizes[feasible]] + prices[feasible])
        ]
        column[best_index] += 1
        free_space -= sizes[best_index]
    return column


def _assign_group_chunks(
    ranges: list[_SequenceRange],
    pool: _ChunkPool,
    capacity: int,
    placements: list[Placement],
) -> Iterator[_SequenceRange]:
    """Add one chunk from ``pool`` to each sequence, appending the result to ``placements``."""
    for free_space, first_sequence, num_sequences in ranges:
        for length, count in pool.take(num_sequences):
            placements.append(
                Placement(length, first_sequence, count, 1, capacity - free_space)
            )
            yield _SequenceRange(free_space - length, first_sequence, count)
            first_sequence += count


def _best_fit_decreasing(
    counts: Mapping[int, int], sorted_ranges: list[_SequenceRange], capacity: int
) -> Iterator[Placement]:
    """Place each chunk, longest first, into the fullest sequence that has space for it."""
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            free_space, first_sequence, num_sequences = sorted_ranges.pop(
                bisect_left(sorted_ranges, (length,))
            )
            copies = min(free_space // length, count)
            num_filled = min(num_sequences, count // copies)
            yield Placement(
                length, first_sequence, num_filled, copies, capacity - free_space
            )
            count -= num_filled * copies
            insort(
                sorted_ranges,
                _SequenceRange(
                    free_space - copies * length, first_sequence, num_filled
                ),
            )
            if num_filled < num_sequences:
                insort(
                    sorted_ranges,
                    _SequenceRange(
                        free_space,
                        first_sequence + num_filled,
                        num_sequences - num_filled,
                    ),
                )
