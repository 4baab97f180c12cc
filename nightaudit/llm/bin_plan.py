"""Bin packing on a histogram of item sizes.

Items of the same size are interchangeable, so bins with identical contents are run-length encoded.
Running time and plan size are therefore bounded by the capacity, regardless of the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class Placement(NamedTuple):
    """An assignment of ``items`` items of the same ``length`` to consecutive bins.

    Items are numbered from ``first_item`` and bins from ``first_bin``. Each bin holds ``per_bin``
    items, starting at offset ``base``.
    """

    length: int
    first_item: int
    items: int
    first_bin: int
    per_bin: int
    base: int


class BinPlan:
    """A packing plan built by Martello-Toth dominance reduction, then best-fit decreasing.

    Bins 0 to ``fixed_bins - 1`` come from the reduction: some optimal packing contains all of them.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        if not all(size is not None and 0 < size <= capacity for size in histogram):
            raise ValueError(f"lengths must lie between 1 and {capacity}")
        self._capacity = capacity
        self._total = np.zeros(capacity + 1, np.int64)
        self._total[list(histogram)] = list(histogram.values())
        self._left = self._total.copy()
        self.placements: list[Placement] = []
        self.bins = 0
        self._fix_dominant_sets()
        self.fixed_bins = self.bins
        self._best_fit()

    def _place(
        self, size: int, first_bin: int, num_bins: int, per_bin: int, offset: int
    ) -> None:
        first_item = int(self._total[size] - self._left[size])
        self.placements.append(
            Placement(size, first_item, num_bins * per_bin, first_bin, per_bin, offset)
        )
        self._left[size] -= num_bins * per_bin

    def _sizes_left(self) -> list[int]:
        return np.flatnonzero(self._left)[::-1].tolist()

    def _fix_dominant_sets(self) -> None:
        for size in self._sizes_left():
            while (
                self._left[size]
                and (partner_sizes := self._dominant_partners(size)) is not None
            ):
                # Removing items only removes alternatives, so the set stays dominant until one of
                # its sizes runs out.
                size_counts = Counter([size, *partner_sizes])
                num_bins = min(
                    int(self._left[item]) // count
                    for item, count in size_counts.items()
                )
                offset = 0
                for item, count in size_counts.items():
                    self._place(item, self.bins, num_bins, count, offset)
                    offset += item * count
                self.bins += num_bins

    def _dominant_partners(self, size: int) -> list[int] | None:
        """Return a dominant set of up to two items to pack with an item of ``size``, or None.

        A set dominates if every other feasible set can be partitioned into subsets that each fit in
        place of one of its items. Swapping the two sets then never requires an extra bin.
        """
        residual = self._capacity - size
        available_counts = self._left[: residual + 1] - (
            np.arange(residual + 1) == size
        )
        items = np.repeat(np.arange(residual + 1), np.minimum(available_counts, 3))
        if not len(items):
            return []
        largest = int(items[-1])
        if largest == residual:
            return [largest]
        if len(items) > 2 and items[:3].sum() <= residual:
            return None
        # For each item, find the largest preceding item that fits in the bin with it.
        pair_idx = (
            np.minimum(
                np.searchsorted(items, residual - items, "right"), np.arange(len(items))
            )
            - 1
        )
        larger = items[pair_idx >= 0]
        smaller = items[pair_idx[pair_idx >= 0]]
        if largest >= (larger + smaller).max(initial=0):
            return [largest]
        if larger[-1] == largest and smaller[-1] == smaller.max():
            return [largest, int(smaller[-1])]
        return None

    def _best_fit(self) -> None:
        """Pack the remaining items with best-fit decreasing.

        Equal-sized items are placed in bulk: the best-fit bin stays the same until no more fit.
        """
        open_runs: list[tuple[int, int, int]] = []
        for size in self._sizes_left():
            while remaining := int(self._left[size]):
                best_fit_idx = bisect_left(open_runs, (size,))
                if best_fit_idx < len(open_runs):
                    residual, first_bin, num_bins = open_runs.pop(best_fit_idx)
                else:
                    residual, first_bin = self._capacity, self.bins
                    num_bins = max(remaining // (residual // size), 1)
                    self.bins += num_bins
                per_bin = min(residual // size, remaining)
                num_filled = min(num_bins, remaining // per_bin)
                self._place(
                    size, first_bin, num_filled, per_bin, self._capacity - residual
                )
                insort(open_runs, (residual - per_bin * size, first_bin, num_filled))
                if num_filled < num_bins:
                    insort(
                        open_runs,
                        (residual, first_bin + num_filled, num_bins - num_filled),
                    )
