"""Bin packing on a histogram of lengths.

Items of equal length are interchangeable, so a packing is a list of patterns, each with a bin
count. Time and memory usage depend on the bin capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import chain, islice, repeat
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A pattern shared by ``bins`` bins, whose contents are (length, count) pairs in ``items``."""

    items: tuple[tuple[int, int], ...]
    bins: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Apply the optimality-preserving reduction, then pack the remainder by best-fit decreasing."""
    fixed_patterns, remainder = reduce_by_dominance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remainder, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return the bins fixed by the Martello-Toth reduction and a histogram of the remaining items.

    A completion is a set of items that share a bin with a given item. Completion A dominates B if
    B can be partitioned into subsets that each fit in place of a distinct item of A. A completion
    that dominates all others can be fixed without increasing the optimal bin count ("Lower bounds
    and reduction procedures for the bin packing problem", 1990). Removing items only eliminates
    alternatives, so the completion stays dominant for as many bins as it can fill.
    """
    remaining = _RemainingItems(histogram)
    fixed_patterns = []
    while True:
        previous_count = len(fixed_patterns)
        for length in remaining.lengths[::-1]:
            while remaining.counts[length] and (
                dominant_set := _find_dominant_set(remaining, length, capacity)
            ):
                item_counts = Counter(dominant_set)
                num_bins = min(
                    remaining.counts[size] // count
                    for size, count in item_counts.items()
                )
                for size, count in item_counts.items():
                    remaining.change(size, -count * num_bins)
                fixed_patterns.append(BinPattern(tuple(item_counts.items()), num_bins))
        if len(fixed_patterns) == previous_count:
            return fixed_patterns, {
                length: remaining.counts[length] for length in remaining.lengths
            }


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Assign each item, longest first, to the fullest bin with enough residual capacity.

    A bin that receives an item remains the best fit for that length until no more fit, so items
    are assigned in bulk and bins with the same pattern are filled together.
    """
    patterns_by_residual: dict[int, list[BinPattern]] = defaultdict(list)
    residuals: list[int] = []

    def add_pattern(pattern: BinPattern, residual: int) -> None:
        if not patterns_by_residual[residual]:
            insort(residuals, residual)
        patterns_by_residual[residual].append(pattern)

    for length, num_unpacked in sorted(histogram.items(), reverse=True):
        while num_unpacked:
            index = bisect_left(residuals, length)
            if index < len(residuals):
                residual = residuals[index]
                items, available_bins = patterns_by_residual[residual].pop()
                if not patterns_by_residual[residual]:
                    del residuals[index]
            else:
                residual, items, available_bins = capacity, (), num_unpacked
            items_per_bin = min(residual // length, num_unpacked)
            num_bins = min(available_bins, num_unpacked // items_per_bin)
            add_pattern(
                BinPattern((*items, (length, items_per_bin)), num_bins),
                residual - items_per_bin * length,
            )
            if items and num_bins < available_bins:
                add_pattern(BinPattern(items, available_bins - num_bins), residual)
            num_unpacked -= items_per_bin * num_bins
    return [
        pattern for residual in residuals for pattern in patterns_by_residual[residual]
    ]


class _RemainingItems:
    """A multiset of unpacked items, with a sorted list of their distinct lengths."""

    def __init__(self, histogram: Mapping[int, int]) -> None:
        self.counts = +Counter(histogram)
        self.lengths = sorted(self.counts)

    def change(self, length: int, delta: int) -> None:
        if not self.counts[length]:
            insort(self.lengths, length)
        self.counts[length] += delta
        if not self.counts[length]:
            del self.lengths[bisect_left(self.lengths, length)]

    def longest(self, capacity: int, beside: int = 0) -> int:
        """Return the largest item length that fits in ``capacity``, or 0 if there is none.

        One item of length ``beside`` is excluded from the search.
        """
        index = bisect_right(self.lengths, capacity) - 1
        if index >= 0 and self.lengths[index] == beside and self.counts[beside] == 1:
            index -= 1
        return self.lengths[index] if index >= 0 else 0

    def ascending(self, above: int = 0) -> Iterator[int]:
        lengths = islice(self.lengths, bisect_right(self.lengths, above), None)
        return chain.from_iterable(
            repeat(length, self.counts[length]) for length in lengths
        )

    def fit(self, count: int, capacity: int, above: int = 0) -> bool:
        """Check whether ``count`` items longer than ``above`` fit together in ``capacity``."""
        shortest = list(islice(self.ascending(above), count))
        return len(shortest) == count and sum(shortest) <= capacity


def _find_dominant_set(
    remaining: _RemainingItems, length: int, capacity: int
) -> list[int]:
    """Return ``length`` plus its dominant completion of up to two items, or ``[]`` if not found."""
    remaining.change(length, -1)
    completion = _find_dominant_completion(remaining, capacity - length)
    remaining.change(length, 1)
    return [] if completion is None else [length, *completion]


def _find_dominant_completion(
    remaining: _RemainingItems, residual: int
) -> list[int] | None:
    longest = remaining.longest(residual)
    if not longest:
        return []
    if longest == residual or not remaining.fit(2, residual):
        return [longest]
    if remaining.fit(3, residual):
        return None
    # Only pairs remain to be checked. One item of any pair fits in place of the longest item.
    if second := remaining.longest(residual - longest, beside=longest):
        return None if remaining.fit(2, residual, above=second) else [longest, second]
    short_lengths = remaining.lengths[: bisect_right(remaining.lengths, residual // 2)]
    pairs = (
        (length, remaining.longest(residual - length, beside=length))
        for length in short_lengths
    )
    return (
        None if any(length + other > longest for length, other in pairs) else [longest]
    )
