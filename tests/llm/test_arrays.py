"""Test the vectorised array helpers against a per-window reference implementation."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from topicmill.llm.support.arrays import lengths_to_bounds, hash_columns, hash_windows


@given(
    st.lists(st.lists(st.integers(0, 2**64 - 1), max_size=20), max_size=5),
    st.integers(1, 13),
)
def test_hash_windows_matches_per_window_hashing(rows, width):
    def hash_each_window(row):
        padded = np.array(row + [0] * (width - len(row)), np.uint64)
        starts = range(len(padded) - width + 1 if row else 0)
        return [
            hash_columns(*padded[start : start + width, None])[0] for start in starts
        ]

    items = np.array([item for row in rows for item in row], np.uint64)
    hashes, bounds = hash_windows(
        items, lengths_to_bounds(np.array(list(map(len, rows)), int)), width
    )
    actual = [list(hashes[bounds[i] : bounds[i + 1]]) for i in range(len(rows))]
    assert actual == [hash_each_window(row) for row in rows]
