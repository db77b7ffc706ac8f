"""A trie with Elias-Fano encoded levels, queried in place (Pibiri and Venturini, 2017)."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from topicmill.llm.support.arrays import lengths_to_bounds, run_bounds
from topicmill.llm.support.bits import build_bitmap, pack_ints, unpack_flags, read_ints


class EliasFano:
    """A non-decreasing sequence encoded in about 2 + log2(mean gap) bits per value.

    The low bits are bit-packed. The high bits are unary-coded: a one per value and a zero per
    increment of the high part. The constructor builds an index over those ones and zeros.
    """

    @staticmethod
    def encode(values: np.ndarray) -> list[bytes]:
        low_bits = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        ones = (values >> low_bits) + np.arange(len(values))
        lows = pack_ints(values & ((1 << low_bits) - 1))
        return [bytes([low_bits]), lows, build_bitmap(ones, ones[-1] + 2)]

    def __init__(self, sections: Iterator[memoryview]):
        self._low_bits = next(sections)[0]
        self._lows = next(sections)
        unary = unpack_flags(next(sections))
        ones = np.flatnonzero(unary)
        zeros = np.flatnonzero(~unary)
        self._highs = ones - np.arange(len(ones))
        self._first_with_high = np.concatenate(
            [[0], zeros - np.arange(len(zeros)), [len(ones)]]
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._highs[indices] << self._low_bits) | read_ints(self._lows, indices)

    def successors(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value greater than or equal to each target."""
        highs = np.minimum(targets >> self._low_bits, len(self._first_with_high) - 2)
        indices = self._first_with_high[highs]
        ends = self._first_with_high[highs + 1]
        active = np.flatnonzero(indices < ends)
        start, end = indices[active], ends[active]
        lows = targets[active] & ((1 << self._low_bits) - 1)
        while len(active):
            middle = (start + end) >> 1
            too_low = read_ints(self._lows, middle) < lows
            start = start + too_low * (middle + 1 - start)
            end = middle + too_low * (end - middle)
            indices[active] = start
            pending = np.flatnonzero(start < end)
            active = active[pending]
            start = start[pending]
            end = end[pending]
            lows = lows[pending]
        return indices


class TrieLevel:
    """One trie level: nodes ordered by parent, each with a word id and an integer value.

    ``pointers`` holds the range of each parent's children. Each word id is offset by the stored
    value preceding its range, so the whole level forms a single increasing sequence.
    """

    @staticmethod
    def encode(
        pointers: np.ndarray, word_ids: np.ndarray, values: np.ndarray
    ) -> list[bytes]:
        gaps = np.diff(word_ids, prepend=0)
        first_children = pointers[:-1][np.diff(pointers) > 0]
        gaps[first_children] = word_ids[first_children] + 1
        min_value = values.min(initial=0)
        sequences = [
            *EliasFano.encode(pointers),
            *EliasFano.encode(lengths_to_bounds(gaps)),
        ]
        return [
            *sequences,
            np.array(min_value, "<i8").tobytes(),
            pack_ints(values - min_value),
        ]

    def __init__(self, sections: Iterator[memoryview]):
        self._pointers = EliasFano(sections)
        self._words = EliasFano(sections)
        self._lowest = np.frombuffer(next(sections), "<i8")[0]
        self._values = next(sections)

    def find(
        self, parents: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the (parent, word id) queries that match, and their child nodes."""
        targets = self._words[self._pointers[parents]] + word_ids + 1
        positions = self._words.successors(targets)
        hits = np.flatnonzero(positions <= self._pointers[parents + 1])
        hits = hits[self._words[positions[hits]] == targets[hits]]
        return hits, positions[hits] - 1

    def values(self, nodes: np.ndarray) -> np.ndarray:
        return read_ints(self._values, nodes) + self._lowest


class Trie:
    """A trie over word id sequences, with an integer value at every node."""

    @staticmethod
    def encode(paths: Sequence[np.ndarray], values: Sequence[np.ndarray]) -> bytes:
        """Serialise sorted, distinct paths (one column per level) and each level's node values."""
        sections = []
        parents = np.array([0, len(paths[0])])
        for depth, (word_ids, level_values) in enumerate(zip(paths, values), start=1):
            nodes = run_bounds(*paths[:depth])
            pointers = np.searchsorted(nodes, parents)
            sections += TrieLevel.encode(pointers, word_ids[nodes[:-1]], level_values)
            parents = nodes
        header = np.array([len(paths), len(sections), *map(len, sections)], "<i8")
        return b"".join([header.tobytes(), *sections])

    def __init__(self, buffer):
        """Open a trie from any buffer, such as a memory-mapped file, without copying it."""
        buffer = memoryview(buffer).cast("B")
        depth, count = np.frombuffer(buffer, "<i8", 2)
        bounds = (
            lengths_to_bounds(np.frombuffer(buffer, "<i8", count, offset=16))
            + 16
            + 8 * count
        )
        sections = (buffer[start:end] for start, end in pairwise(bounds))
        self._levels = [TrieLevel(sections) for _ in range(depth)]

    def longest_matches(
        self, paths: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and node value of each path's longest matching prefix."""
        depths, values, nodes = np.zeros((3, len(paths[0])), np.int64)
        active = np.arange(len(depths))
        for depth, (level, word_ids) in enumerate(zip(self._levels, paths), start=1):
            hits, nodes = level.find(nodes, word_ids[active])
            active = active[hits]
            depths[active], values[active] = depth, level.values(nodes)
        return depths, values
