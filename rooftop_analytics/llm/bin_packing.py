"""Bin packing on a histogram of sizes: Martello and Toth's reduction, then best fit decreasing.

Items of the same size are interchangeable, so identical bins are filled in bulk. Running time and
output size are bounded by the capacity, regardless of the number of items.
"""

import bisect
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class Pattern(NamedTuple):
    """``n_bins`` identical bins, each holding ``contents`` as (size, count) pairs."""

    contents: tuple[tuple[int, int], ...]
    n_bins: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack ``histogram[size]`` items of each size from 1 to ``capacity``, in under ``7 * capacity`` patterns."""
    fixed_patterns, remainder = reduce_by_dominance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remainder, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[Pattern], dict[int, int]]:
    """Return bins of up to three items that belong to an optimal packing, and the remaining histogram.

    A set dominates another if the other can be partitioned into subsets that each fit in place of one of
    its items. If one set containing an item dominates all others containing it, some optimal packing uses it
    (Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem", 1990).
    Removing items only removes alternatives, so a set is fixed as many times as the remaining counts allow.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    for size, count in histogram.items():
        if not 1 <= size <= capacity:
            raise ValueError(f"sizes must be from 1 to {capacity}, not {size}")
        remaining[size] = count

    fixed_patterns = []
    for size in range(capacity, 0, -1):
        while remaining[size]:
            available = remaining[: capacity - size + 1].copy()
            available[size : size + 1] -= 1
            completion = _find_dominant_completion(available)
            if completion is None:
                break
            contents = Counter([size, *completion])
            n_bins = min(
                int(remaining[item_size]) // count
                for item_size, count in contents.items()
            )
            for item_size, count in contents.items():
                remaining[item_size] -= count * n_bins
            fixed_patterns.append(Pattern(tuple(contents.items()), n_bins))
    return fixed_patterns, {
        size: count for size, count in enumerate(remaining.tolist()) if count
    }


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack items in decreasing size order, placing each in the fullest bin that can hold it."""
    open_bins: list[tuple[int, Pattern]] = []  # Sorted by free space.
    for size, count in sorted(histogram.items(), reverse=True):
        while count:
            best_index = bisect.bisect_left(open_bins, (size,))
            is_new = best_index == len(open_bins)
            free_space, (contents, n_bins) = (
                (capacity, Pattern((), count)) if is_new else open_bins.pop(best_index)
            )
            # The chosen bin remains the best fit for items of this size until it runs out of space.
            per_bin = min(free_space // size, count)
            n_filled = min(n_bins, count // per_bin)
            count -= per_bin * n_filled
            bisect.insort(
                open_bins,
                (
                    free_space - per_bin * size,
                    Pattern((*contents, (size, per_bin)), n_filled),
                ),
            )
            if n_filled < n_bins and not is_new:
                bisect.insort(
                    open_bins, (free_space, Pattern(contents, n_bins - n_filled))
                )
    return [pattern for _, pattern in open_bins]


def _find_dominant_completion(counts: np.ndarray) -> tuple[int, ...] | None:
    """Return the dominant item sizes for ``len(counts) - 1`` of free space, or None if dominance is unproven."""
    free_space = len(counts) - 1
    items = np.repeat(np.arange(len(counts)), np.minimum(counts, 3))
    if not len(items):
        return ()
    largest = int(items[-1])
    max_items = np.searchsorted(np.cumsum(items[:3]), free_space, "right")
    if largest == free_space or max_items == 1:
        return (largest,)
    if max_items > 2:
        return None

    # Pair each item with the largest preceding item that fits alongside it.
    pair_indices = (
        np.minimum(
            np.searchsorted(items, free_space - items, "right"), np.arange(len(items))
        )
        - 1
    )
    if largest >= (items + items[pair_indices])[pair_indices >= 0].max():
        return (largest,)
    if pair_indices[-1] < 0:
        return None
    second = int(items[pair_indices[-1]])
    larger_items = items[items > second][:2]
    return (
        (largest, second)
        if len(larger_items) < 2 or larger_items.sum() > free_space
        else None
    )
