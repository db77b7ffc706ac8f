"""Bin packing within a partition, and lower bounds on the number of bins required."""

from collections import defaultdict
from dataclasses import dataclass
from typing import Self

import numpy as np

from topicmill.llm.support.arrays import lengths_to_bounds

_MAX_STEPS = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin ID (the index of the bin's first item) and its offset in that bin.

    Items are placed in decreasing order of length, each into the fullest bin that can hold it.
    """
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    bins_by_free_space = defaultdict(list)
    # Bit r is set while some bin has a remaining capacity of exactly r.
    free_space_mask = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, free_space = item, capacity
        if candidate_mask := free_space_mask >> length:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bin_ids, offsets


@dataclass(frozen=True)
class DualFeasibleFunction:
    """Maps lengths so that items that fit in one bin still fit (Fekete and Schepers, 2001).

    The mapped total is therefore a lower bound on the bin count. Items shorter than ``shortest``
    map to zero, and items longer than ``capacity - shortest`` map to a full bin. The rest are
    rounded down in units of 1 / ``steps`` of a bin, or left unchanged if ``steps`` is 0.
    """

    capacity: int
    shortest: int = 0
    steps: int = 0

    @classmethod
    def strongest(cls, lengths: np.ndarray, counts: np.ndarray, capacity: int) -> Self:
        """Return the function with the tightest bound for a histogram of ascending lengths."""
        thresholds = np.minimum(lengths, capacity - lengths + 1)
        thresholds = np.append(0, thresholds[2 * thresholds <= capacity + 1])
        start = np.searchsorted(lengths, thresholds)
        end = np.searchsorted(lengths, capacity - thresholds, "right")
        full_bins = counts.sum() - lengths_to_bounds(counts)[end]
        totals = []
        for steps in range(_MAX_STEPS + 1):
            weights, scaled_capacity = cls(capacity, 0, steps)._mapped(lengths)
            prefix_sums = lengths_to_bounds(weights * counts)
            totals.append(
                full_bins + (prefix_sums[end] - prefix_sums[start]) / scaled_capacity
            )
        steps, threshold_index = divmod(int(np.argmax(totals)), len(thresholds))
        return cls(capacity, int(thresholds[threshold_index]), steps)

    def bound(self, lengths: np.ndarray) -> int:
        """Return a lower bound on the number of bins needed to pack these items."""
        weights, scaled_capacity = self._mapped(lengths)
        return -(-int(weights.sum()) // scaled_capacity)

    def _mapped(self, lengths: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the mapped lengths as integers, and the bin capacity on the same scale."""
        adjusted = np.where(lengths < self.shortest, 0, lengths)
        adjusted = np.where(
            lengths > self.capacity - self.shortest, self.capacity, adjusted
        )
        if not self.steps:
            return adjusted, self.capacity
        quotient, remainder = np.divmod(adjusted * (self.steps + 1), self.capacity)
        weights = np.where(
            remainder == 0, adjusted * self.steps, quotient * self.capacity
        )
        return weights, self.steps * self.capacity
