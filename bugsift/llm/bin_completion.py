"""Bin completion (Korf, 2003): branch and bound over whole bins, with best fit as the initial incumbent.

Items of the same size are interchangeable, so the search only tracks the item count per size.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from typing import NamedTuple

BinPattern = tuple[int, ...]


class BranchOrder(NamedTuple):
    """Ordering heuristic for bin patterns. Small items fill gaps, so the best order depends on their scarcity.

    ``item_price`` is the penalty for each additional item in a bin, in units of waste. ``even_first``
    breaks ties by trying patterns with similarly sized items either first or last.
    """

    item_price: int
    even_first: bool


# A search that exhausts its step budget restarts with the next branch order, keeping its incumbent.
BRANCH_ORDERS = (BranchOrder(1, True), BranchOrder(16, True), BranchOrder(96, False))


def best_fit_decreasing(size_counts: Sequence[int], capacity: int) -> list[BinPattern]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins_by_residual: dict[int, list[list[int]]] = defaultdict(list)
    residuals: list[int] = []
    for size in range(len(size_counts) - 1, 0, -1):
        for _ in range(size_counts[size]):
            residual, items, idx = capacity, [], bisect_left(residuals, size)
            if idx < len(residuals):
                residual, items = residuals[idx], bins_by_residual[residuals[idx]].pop()
                if not bins_by_residual[residual]:
                    del residuals[idx]
            items.append(size)
            if not bins_by_residual[residual - size]:
                insort(residuals, residual - size)
            bins_by_residual[residual - size].append(items)
    return [tuple(items) for bins in bins_by_residual.values() for items in bins]


def waste_lower_bound(size_counts: Sequence[int], capacity: int) -> int:
    """Return the unavoidable waste in bins with an item over half the capacity, even if smaller items were split."""
    waste = surplus = 0
    for residual in range(1, (capacity + 1) // 2):
        surplus += residual * (size_counts[residual] - size_counts[capacity - residual])
        waste = waste + max(0, -surplus)
        surplus = max(0, surplus)
    return waste


class _BinCompletionSearch:
    """Depth-first search for a packing with fewer bins than the incumbent, limited by a step budget."""

    def __init__(
        self,
        size_counts: Sequence[int],
        capacity: int,
        max_steps: int,
        order: BranchOrder,
    ):
        self.stock = list(size_counts)
        self.capacity = capacity
        self.steps = max_steps
        self.order = order

    def _move(self, pattern: BinPattern, delta: int) -> None:
        for size in pattern:
            self.stock[size] += delta

    def _sums(
        self, sizes: list[int], available: list[int], total: int, count: int, stop: int
    ) -> Iterator[BinPattern]:
        """Yield combinations of ``count`` items from ``sizes[:stop]`` that sum to ``total``, each sorted descending."""
        min_size = -(-total // count)
        max_size = total - (count - 1) * sizes[0]
        indices = range(
            bisect_left(sizes, min_size), min(stop, bisect_right(sizes, max_size))
        )
        for idx in indices if self.order.even_first else reversed(indices):
            size = sizes[idx]
            if self.steps <= 0:
                return
            for repeats in range(min(available[size], count, total // size), 0, -1):
                self.steps -= 1
                tail_sum, tail_len = total - repeats * size, count - repeats
                if tail_sum == tail_len == 0:
                    yield (size,) * repeats
                elif (
                    tail_len
                    and idx
                    and tail_len * sizes[0] <= tail_sum <= tail_len * sizes[idx - 1]
                ):
                    yield from (
                        (size,) * repeats + tail
                        for tail in self._sums(
                            sizes, available, tail_sum, tail_len, idx
                        )
                    )

    @staticmethod
    def _dominated(
        items: BinPattern, sizes: list[int], available: list[int], waste: int
    ) -> bool:
        """Return whether an excluded item could be added, or replace a subset of ``items`` without more waste."""
        excluded_mask = sum(
            1 << size for size in sizes if available[size] > items.count(size)
        )
        single_item_sums = multi_item_sums = 0
        for size in items:
            multi_item_sums |= (multi_item_sums | single_item_sums) << size
            single_item_sums |= 1 << size
        replacement_mask = multi_item_sums
        for gain in range(1, waste + 1):
            replacement_mask |= (multi_item_sums | single_item_sums | 1) << gain
        return bool(replacement_mask & excluded_mask)

    def _completions(self, max_waste: int) -> Iterator[BinPattern]:
        """Yield the undominated bin patterns that contain the largest item and waste at most ``max_waste``."""
        self.steps -= self.capacity // 16
        if waste_lower_bound(self.stock, self.capacity) > max_waste:
            return
        available = self.stock.copy()
        largest = next(size for size in range(self.capacity, 0, -1) if available[size])
        available[largest] -= 1
        residual = self.capacity - largest
        sizes = [size for size in range(1, residual + 1) if available[size]]
        if not sizes:
            yield (largest,)
        subset_sums, residual_mask = 1, (2 << residual) - 1
        for size in sizes:
            for _ in range(min(available[size], residual // size)):
                subset_sums |= (subset_sums << size) & residual_mask
        totals = [
            total
            for total in range(residual, max(0, residual - max_waste - 1), -1)
            if subset_sums >> total & 1
        ]
        for total, count in self._cheapest_first(totals, sizes):
            for items in self._sums(sizes, available, total, count, len(sizes)):
                self.steps -= 1 + len(sizes) // 4
                if not self._dominated(items, sizes, available, residual - total):
                    yield (largest, *items)

    def _cheapest_first(
        self, totals: list[int], sizes: list[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield (total, item count) pairs ordered by waste plus item penalty. ``totals`` must be descending."""
        heap = [(0, 1, 0)] if totals else []
        while heap and self.steps > 0:
            self.steps -= 1
            cost, count, idx = heappop(heap)
            yield totals[idx], count
            if idx + 1 < len(totals) and totals[idx + 1] >= count * sizes[0]:
                heappush(heap, (cost + totals[idx] - totals[idx + 1], count, idx + 1))
            if idx == 0 and totals[0] >= (count + 1) * sizes[0]:
                heappush(heap, (cost + self.order.item_price, count + 1, 0))

    def _branches(self, previous: BinPattern, max_waste: int) -> Iterator[BinPattern]:
        """Yield patterns for the next bin, trying the previous one first, if still feasible, to avoid enumeration."""
        if previous and all(
            self.stock[size] >= previous.count(size) for size in set(previous)
        ):
            yield previous
        yield from (
            pattern for pattern in self._completions(max_waste) if pattern != previous
        )

    def improve(self, incumbent: list[BinPattern]) -> list[BinPattern]:
        unpacked_size, bins = sum(map(sum, incumbent)), []

        def get_max_waste() -> int:
            """Return how much the remaining bins can waste while still improving on the incumbent."""
            return (len(incumbent) - 1 - len(bins)) * self.capacity - unpacked_size

        branch_stack = [self._branches((), get_max_waste())]
        while branch_stack and self.steps > 0:
            pattern = next(branch_stack[-1], None) if get_max_waste() >= 0 else None
            if pattern:
                self._move(pattern, -1)
                bins.append(pattern)
                unpacked_size -= sum(pattern)
                if not unpacked_size:
                    incumbent = bins.copy()
                branch_stack.append(self._branches(pattern, get_max_waste()))
            else:
                branch_stack.pop()
                removed_bin = bins.pop() if bins else ()
                self._move(removed_bin, 1)
                unpacked_size += sum(removed_bin)
        return incumbent


def solve_bin_packing(
    size_counts: Sequence[int], capacity: int, max_steps: int
) -> list[BinPattern]:
    """Pack ``size_counts[size]`` items of each size from 1 to ``capacity`` and return the item sizes in each bin.

    The packing is optimal if a search finishes within ``max_steps``, and never worse than best fit decreasing.
    """
    incumbent = best_fit_decreasing(size_counts, capacity)
    for order in BRANCH_ORDERS:
        search = _BinCompletionSearch(size_counts, capacity, max_steps, order)
        incumbent = search.improve(incumbent)
        if search.steps > 0:
            break
    return incumbent
