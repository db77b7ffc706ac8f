"""A counting quotient filter over 64-bit fingerprints, built in bulk (Pandey et al., 2017)."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from topicmill.llm.support.arrays import row_sums, run_bounds
from topicmill.llm.support.bits import (
    MAX_WIDTH,
    build_bitmap,
    pack_ints,
    unpack_flags,
    read_ints,
)

FILTER_SCHEMA = "remainder_bits BIGINT, occupied BINARY, run_ends BINARY, remainders BINARY, counts BINARY"


class CountingQuotientFilter(NamedTuple):
    """Counts fingerprints, using the high bits as the quotient and storing only the remainder.

    The remainders of one quotient form a sorted run of slots, each with a counter. The n-th set bit
    of ``occupied`` is the quotient whose run ends at the n-th set bit of ``run_ends``. The encoding
    is lossless, so filters of different sizes merge exactly.
    """

    remainder_bits: int
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    counts: bytes

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> "CountingQuotientFilter":
        """Build a filter from unsigned fingerprints, which need not be sorted."""
        return cls._of_sorted(
            np.sort(fingerprints), np.ones(len(fingerprints), np.int64)
        )

    @classmethod
    def merge(
        cls, filters: Iterable["CountingQuotientFilter"]
    ) -> "CountingQuotientFilter":
        """Merge filters, summing their counts. The stable sort only has to merge presorted runs."""
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.entries() for cqf in filters))
        )
        order = np.argsort(fingerprints, kind="stable")
        return cls._of_sorted(fingerprints[order], counts[order])

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        run_lengths = np.diff(np.flatnonzero(unpack_flags(self.run_ends)), prepend=-1)
        quotients = np.repeat(np.flatnonzero(unpack_flags(self.occupied)), run_lengths)
        slots = np.arange(len(quotients))
        fingerprints = (quotients << self.remainder_bits) | read_ints(
            self.remainders, slots
        )
        return fingerprints.view(np.uint64), read_ints(self.counts, slots)

    @classmethod
    def _of_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray
    ) -> "CountingQuotientFilter":
        bounds = run_bounds(fingerprints)
        distinct = fingerprints[bounds[:-1]]
        # Allocate between one and two quotients per fingerprint to keep the runs short.
        remainder_bits = min(64 - len(distinct).bit_length(), MAX_WIDTH)
        quotients, remainders = np.divmod(distinct, np.uint64(2**remainder_bits))
        return cls(
            remainder_bits,
            occupied=build_bitmap(quotients, 2 ** (64 - remainder_bits)),
            run_ends=build_bitmap(run_bounds(quotients)[1:] - 1, len(distinct)),
            remainders=pack_ints(remainders),
            counts=pack_ints(row_sums(counts, bounds)),
        )
