"""Bin packing within a single task, using the bin completion algorithm.

Best-fit decreasing gives the initial incumbent. The search then tries to use one fewer bin: it
opens a bin with the largest remaining item, branches on its undominated completions, and backtracks
as soon as wasted space exceeds the slack for the target bin count. See Korf, "An Improved Algorithm
for Optimal Bin Packing" (IJCAI 2003).

Items of equal length are interchangeable, so bins hold lengths and sets of lengths are bit masks.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

Bin = list[int]

STEPS_PER_ITEM = 50
_MIN_STEPS = 20_000


def pack(
    lengths: list[int], capacity: int, steps_per_item: int = STEPS_PER_ITEM
) -> list[Bin]:
    """Pack ``lengths`` into bins. Each length must be between 1 and ``capacity``.

    The bin count is optimal unless the search exhausts its step budget. In that case, the best
    packing found so far is returned, which is never worse than best-fit decreasing.
    """
    best = best_fit(lengths, capacity)
    min_bins = lower_bound(lengths, capacity)
    steps = _MIN_STEPS + steps_per_item * len(lengths)
    while len(best) > min_bins and steps > 0:
        search = _BinCompletionSearch(lengths, capacity, steps)
        candidate = search.run(len(best) - 1)
        if len(candidate) >= len(best):
            break
        best, steps = candidate, search.steps
    return best


def best_fit(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Pack by best-fit decreasing: put each item, longest first, in the fullest bin it fits."""
    bins, open_bins = [], []
    for length in sorted(lengths, reverse=True):
        position = bisect_left(open_bins, (length, 0))
        if position == len(open_bins):
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        else:
            free_space, bin_index = open_bins.pop(position)
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return bins


def lower_bound(lengths: list[int], capacity: int) -> int:
    """Return a lower bound on the bin count from total length plus waste forced by long items."""
    short_lengths = sorted(
        (length for length in lengths if 2 * length <= capacity), reverse=True
    )
    waste = carry = 0
    for free_space in sorted(
        capacity - length for length in lengths if 2 * length > capacity
    ):
        while short_lengths and short_lengths[-1] <= free_space:
            carry += short_lengths.pop()
        waste += max(0, free_space - carry)
        carry = max(0, carry - free_space)
    return -(-(sum(lengths) + waste) // capacity)


class _BinCompletionSearch:
    """Depth-first search. Its generators reserve yielded items and release them on backtracking."""

    def __init__(self, lengths: list[int], capacity: int, steps: int):
        self.steps = steps
        self._lengths, self._capacity = lengths, capacity
        self._stock = Counter(lengths)
        self._in_stock = sum(1 << length for length in self._stock)
        self._total = sum(lengths)

    def run(self, n_bins: int) -> list[Bin]:
        """Find a packing into ``n_bins`` bins, or else complete the deepest branch by best fit."""
        path, deepest_path, branches = [], [], []
        while self._total > self._capacity and self.steps > 0:
            if len(branches) == len(path):
                slack = (n_bins - len(path)) * self._capacity - self._total
                branches.append(self._completions(slack))
            if completion := next(branches[-1], None):
                path.append(completion)
                continue
            if not path:
                break
            if len(path) > len(deepest_path):
                deepest_path = path.copy()
            branches.pop()
            path.pop()
        if self._total > self._capacity:
            path = max(path, deepest_path, key=len)
        remaining = Counter(self._lengths) - Counter(chain.from_iterable(path))
        return path + best_fit(remaining.elements(), self._capacity)

    def _completions(self, slack: int) -> Iterator[Bin]:
        """Yield undominated bins with the largest item and waste up to ``slack``, tighter first."""
        largest = self._largest(self._capacity)
        free_space = self._capacity - largest
        self._take(largest, 1)
        min_waste = 0
        while min_waste <= min(slack, free_space):
            max_waste = min(slack, 2 * min_waste)
            for subset in self._fillings(free_space, largest, max_waste):
                waste = free_space - sum(subset)
                if waste >= min_waste and not self._is_dominated(subset, waste):
                    yield [largest, *subset]
            min_waste = max_waste + 1
        self._take(largest, -1)

    def _fillings(
        self, free_space: int, max_length: int, max_waste: int
    ) -> Iterator[Bin]:
        """Yield subsets that fit ``free_space`` within the given limits, longest items first."""
        length = self._largest(min(free_space, max_length))
        while length and self.steps > 0:
            for count in range(min(self._stock[length], free_space // length), 0, -1):
                self.steps -= 1
                self._take(length, count)
                for rest in self._fillings(
                    free_space - count * length, length - 1, max_waste
                ):
                    yield [length] * count + rest
                self._take(length, -count)
            length = self._largest(length - 1)
        if free_space <= max_waste:
            yield []

    def _is_dominated(self, subset: Bin, waste: int) -> bool:
        """Check whether an available item could be added, or replace items without more waste."""
        if self._largest(waste) or any(
            self._largest(n + waste) > n for n in subset if waste
        ):
            return True
        subset_sums = multi_item_sums = 0
        for length in subset:
            multi_item_sums |= subset_sums << length
            subset_sums |= (subset_sums | 1) << length
        total_shift = 0
        while total_shift < waste:
            shift = min(total_shift + 1, waste - total_shift)
            multi_item_sums |= multi_item_sums << shift
            total_shift += shift
        return bool(multi_item_sums & self._in_stock)

    def _largest(self, limit: int) -> int:
        """Return the largest available length up to ``limit``, or 0 if there is none."""
        return max(0, (self._in_stock & (2 << limit) - 1).bit_length() - 1)

    def _take(self, length: int, count: int) -> None:
        previous_count = self._stock[length]
        self._stock[length] = previous_count - count
        self._total -= count * length
        if previous_count in (0, count):
            self._in_stock ^= 1 << length
