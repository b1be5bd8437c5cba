"""Bin packing on a size histogram, using dominance reduction followed by best-fit decreasing.

Items of the same size are interchangeable, so the running time and output size depend on the
capacity rather than the number of items. The reduction is procedure MTRP of Martello and Toth,
"Lower bounds and reduction procedures for the bin packing problem" (1990).
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from operator import itemgetter
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A group of ``bins`` identical bins, each holding ``contents`` as (size, count) pairs."""

    contents: tuple[tuple[int, int], ...]
    bins: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack all items into bins, given a ``histogram`` that maps item size to item count."""
    if any(size is None or not 1 <= size <= capacity for size in histogram):
        raise ValueError(f"Every length must be between 1 and {capacity}.")
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed_patterns, remaining = fix_dominant_sets(counts)
    return [*fixed_patterns, *best_fit_decreasing(remaining)]


def fix_dominant_sets(counts: np.ndarray) -> tuple[list[BinPattern], np.ndarray]:
    """Return the bin patterns guaranteed to be in some optimal packing, and the remaining counts.

    ``counts`` is indexed by item size, from 0 to the capacity.
    """
    remaining = counts.copy()
    patterns = []
    prev_num_patterns = -1
    while prev_num_patterns < len(patterns):
        prev_num_patterns = len(patterns)
        for size in np.flatnonzero(remaining)[::-1].tolist():
            while (
                remaining[size]
                and (dominant_sizes := _find_dominant_sizes(size, remaining))
                is not None
            ):
                contents = Counter([size, *dominant_sizes])
                # Removing items adds no feasible sets, so this one dominates until it is exhausted.
                num_bins = int(
                    min(
                        remaining[item_size] // per_bin
                        for item_size, per_bin in contents.items()
                    )
                )
                for item_size, per_bin in contents.items():
                    remaining[item_size] -= per_bin * num_bins
                patterns.append(BinPattern(tuple(contents.items()), num_bins))
    return patterns, remaining


def _find_dominant_sizes(size: int, counts: np.ndarray) -> list[int] | None:
    """Return up to two sizes that dominate all other ways to fill a bin holding ``size``, or None."""
    free_space = len(counts) - 1 - size
    other_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == size)
    # Cap at four items per size, since more cannot affect the checks below.
    items = np.repeat(np.arange(free_space + 1), np.minimum(other_counts, 4))
    if not len(items):
        return []
    largest = int(items[-1])
    if largest == free_space or len(items) == 1 or items[:2].sum() > free_space:
        return [largest]
    if len(items) > 2 and items[:3].sum() <= free_space:
        return None
    # At most two more items fit. Pair each item with the largest preceding one that fits with it.
    pair_idx = (
        np.minimum(
            np.searchsorted(items, free_space - items, "right"), np.arange(len(items))
        )
        - 1
    )
    high = items[pair_idx >= 0]
    low = items[pair_idx[pair_idx >= 0]]
    exceeds_largest = high + low > largest
    if not exceeds_largest.any():
        return [largest]
    if high[-1] == largest and low[exceeds_largest].max() <= low[-1]:
        return [largest, int(low[-1])]
    return None


def best_fit_decreasing(counts: np.ndarray) -> list[BinPattern]:
    """Place each item, largest first, into the fullest bin that has room for it."""
    capacity = len(counts) - 1
    sort_key = itemgetter(0)
    open_bins = [(capacity, BinPattern((), int(counts.sum())))]
    for size in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[size])
        while remaining:
            free_space, (contents, num_bins) = open_bins.pop(
                bisect_left(open_bins, size, key=sort_key)
            )
            # The chosen bin remains the best fit until it has no room for another item of this size.
            per_bin = min(free_space // size, remaining)
            used_bins = min(num_bins, remaining // per_bin)
            new_pattern = BinPattern((*contents, (size, per_bin)), used_bins)
            insort(open_bins, (free_space - size * per_bin, new_pattern), key=sort_key)
            if used_bins < num_bins:
                insort(
                    open_bins,
                    (free_space, BinPattern(contents, num_bins - used_bins)),
                    key=sort_key,
                )
            remaining -= per_bin * used_bins
    return [pattern for _, pattern in open_bins if pattern.contents]
