"""Vectorized byte and word operations on text columns, avoiding per-value Python objects."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicmill.llm.support.arrays import (
    lengths_to_bounds,
    hash_columns,
    positions_in_row,
    row_slices,
)

WHITESPACE = b" \t\n\v\f\r"


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and bounds of ``texts``, which must be non-null."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        data[bounds[0] : bounds[-1]].to_pybytes() if data else b""
    ), bounds - bounds[0]


def from_utf8_buffer(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.StringArray:
    """Build a string array from UTF-8 bytes and bounds; the inverse of ``to_utf8_buffer``."""
    offsets = pa.py_buffer(bounds.astype(np.int32))
    return pa.StringArray.from_buffers(len(bounds) - 1, offsets, pa.py_buffer(data))


def isin_bytes(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a mask of the bytes in ``data`` that occur in ``byte_set``."""
    return np.frombuffer(
        data.translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices with at most ``max_bytes`` of text. An oversized text gets its own slice."""
    return row_slices(lengths_to_bounds(pc.binary_length(texts).to_numpy()), max_bytes)


@dataclass(frozen=True)
class Words:
    """The byte ranges of all words in a text column, grouped into texts by ``bounds``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> "Words":
        """Split texts into non-empty words on ASCII ``separators``."""
        data, text_bounds = to_utf8_buffer(texts)
        in_word = ~isin_bytes(data, separators)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, ends - starts, np.searchsorted(starts, text_bounds))

    def strings(self) -> pa.StringArray:
        offsets = np.column_stack([self.starts, self.starts + self.lengths]).ravel()
        words_and_separators = from_utf8_buffer(
            self.data, np.append(offsets, len(self.data))
        )
        return words_and_separators.take(np.arange(0, len(offsets), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, computed in eight-byte chunks."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=1
        )
        chunk_counts = (self.lengths + 7) // 8
        chunk_bounds = lengths_to_bounds(chunk_counts)
        chunk_offsets = positions_in_row(chunk_bounds) * 8
        remaining_bytes = np.repeat(self.lengths, chunk_counts) - chunk_offsets
        excess_bits = (np.maximum(8 - remaining_bytes, 0) * 8).astype(np.uint64)
        chunks = (
            uint64_view[np.repeat(self.starts, chunk_counts) + chunk_offsets]
            << excess_bits
        )
        return np.add.reduceat(hash_columns(remaining_bytes, chunks), chunk_bounds[:-1])
