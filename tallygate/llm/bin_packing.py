"""Best-fit decreasing bin packing and lower bounds on the bin count, for integer lengths.

A dual-feasible function maps each length to a weight such that the weights in any feasible bin sum
to at most 1. The total weight, rounded up, is therefore a lower bound on the number of bins. This
module uses the family of Fekete and Schepers (Mathematical Programming 91, 2001).
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

_MAX_STEPS = 20


@dataclass(frozen=True)
class DualFeasibleFunction:
    """Maps a length ``n`` to the weight ``weights[n] / scale``, as a fraction of a bin."""

    weights: np.ndarray
    scale: int

    def total(self, histogram: np.ndarray) -> Fraction:
        """Return the exact total weight, given ``histogram[n]`` items of each length ``n``."""
        return Fraction(int(self.weights @ histogram), self.scale)

    def bound(self, lengths: np.ndarray) -> int:
        """Return a lower bound on the number of bins needed to pack these lengths."""
        return -(-int(self.weights[lengths].sum()) // self.scale)


def dual_feasible_functions(capacity: int) -> Iterator[DualFeasibleFunction]:
    """Yield functions that snap extreme lengths to 0 or the capacity, then round down in steps."""
    lengths = np.arange(capacity + 1)
    for margin in np.unique(np.linspace(0, (capacity + 1) // 2, 513).astype(int)):
        snapped = np.where(
            lengths > capacity - margin, capacity, lengths * (lengths >= margin)
        )
        yield DualFeasibleFunction(snapped, capacity)
        for steps in range(1, _MAX_STEPS + 1):
            quotient, remainder = np.divmod((steps + 1) * snapped, capacity)
            step_weights = np.where(
                remainder == 0, steps * snapped, quotient * capacity
            )
            yield DualFeasibleFunction(step_weights, steps * capacity)


def select_tightest_function(histogram: np.ndarray) -> DualFeasibleFunction:
    """Return the function with the highest lower bound for a histogram of lengths 0 to capacity."""
    candidates = dual_feasible_functions(len(histogram) - 1)
    return max(candidates, key=lambda candidate: candidate.total(histogram))


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id (the index of the bin's first item) and its offset in that bin."""
    bin_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    open_bins: list[tuple[int, int]] = []
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        best_fit = bisect_left(open_bins, (length, 0))
        free, bin_id = (
            open_bins.pop(best_fit) if best_fit < len(open_bins) else (capacity, item)
        )
        bin_ids[item], offsets[item] = bin_id, capacity - free
        if free > length:
            insort(open_bins, (free - length, bin_id))
    return bin_ids, offsets
