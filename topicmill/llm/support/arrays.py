"""NumPy helpers for ragged arrays, stored as flat ``items`` plus row offsets (``bounds``).

Row ``i`` is ``items[bounds[i]:bounds[i + 1]]``, as in Arrow list and string arrays.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row bounds."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_in_row(bounds: np.ndarray) -> np.ndarray:
    """Return each item's position within its row."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def row_sums(items: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or zero for an empty row."""
    sums = np.zeros(len(bounds) - 1, float if items.dtype.kind == "f" else np.int64)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(items, bounds[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of runs of consecutive items that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def row_slices(bounds: np.ndarray, max_items: int) -> Iterator[slice]:
    """Yield row slices of at most ``max_items`` items. An oversized row gets its own slice."""
    start = 0
    while start < len(bounds) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_items, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def argsort_columns(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the indices that sort rows lexicographically by non-negative columns.

    Needs only one sort when the columns fit in an int64 composite key.
    """
    key = columns[0].astype(np.int64)
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(key.max(initial=0)) + 1) * radix >= 2**63:
            key = np.unique(key, return_inverse=True)[1]
        key = key * radix + column
    return np.argsort(key)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_columns(*columns: np.ndarray) -> np.ndarray:
    """Return one 64-bit hash per row of the given 64-bit columns."""
    hashes = np.full(len(columns[0]), _GOLDEN_GAMMA)
    for column in columns:
        hashes *= _GOLDEN_GAMMA
        hashes += column.view(np.uint64)
    return mix64(hashes)


def hash_windows(
    items: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each row's sliding windows of ``width`` items, and return the hashes and their bounds.

    A row shorter than ``width`` is zero-padded to one window. An empty row has no windows.
    """
    lengths = np.diff(bounds)
    padded_lengths = np.maximum(lengths, width)
    total = int(padded_lengths.sum())
    padded = np.zeros(total + width, np.uint64)
    padded[:total][_prefix_mask(lengths, padded_lengths)] = items
    hashes = hash_columns(*(padded[shift : shift + total] for shift in range(width)))
    window_counts = np.where(lengths > 0, padded_lengths - width + 1, 0)
    return hashes[_prefix_mask(window_counts, padded_lengths)], lengths_to_bounds(
        window_counts
    )


def to_list_array(items: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items)


def _prefix_mask(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first ``counts`` items of rows with the given lengths."""
    run_lengths = np.column_stack([counts, lengths - counts]).ravel()
    return np.repeat(np.tile([True, False], len(counts)), run_lengths)
