"""Per-partition bin packing: best-fit decreasing, with lower bounds from dual feasible functions."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

# The lower bound tries staircase functions with step counts from 1 up to this limit.
_MAX_STAIRCASES = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign items, longest first, to the fullest bin they fit in. Return zero-based bin ids."""
    bin_ids = np.empty(len(lengths), np.int64)
    num_bins = 0
    residuals: list[int] = []
    bins_by_residual: dict[int, list[int]] = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        index = bisect_left(residuals, length)
        if index == len(residuals):
            residual = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        else:
            residual = residuals[index]
            bin_id = bins_by_residual[residuals[index]].pop()
            if not bins_by_residual[residual]:
                del residuals[index]
        if not bins_by_residual[residual - length]:
            insort(residuals, residual - length)
        bins_by_residual[residual - length].append(bin_id)
        bin_ids[item] = bin_id
    return bin_ids


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the number of bins required (Fekete and Schepers, 2001).

    A dual feasible function maps lengths so that any items that fit in a bin still fit, which makes
    the mapped total a lower bound on the bin count. Two families are composed here using exact
    integer arithmetic. The first drops items below a threshold and rounds up items whose residual
    capacity is below that threshold. The second consists of staircase functions.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    large_counts = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    functions = [(sizes, capacity)]
    for steps in range(1, _MAX_STAIRCASES + 1):
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        functions.append(
            (
                np.where(remainder == 0, sizes * steps, quotient * capacity),
                capacity * steps,
            )
        )
    best_bound = 0
    for mapped_sizes, mapped_capacity in functions:
        totals = np.cumsum(counts * mapped_sizes)
        medium_totals = totals[capacity - thresholds] - totals[thresholds - 1]
        best_bound = max(
            best_bound, int((large_counts - (-medium_totals // mapped_capacity)).max())
        )
    return best_bound
