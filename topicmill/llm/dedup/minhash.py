"""Shingling, Jaccard similarity and MinHash signatures for finding candidate pairs."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicmill.llm.support.arrays import (
    lengths_to_bounds,
    hash_columns,
    hash_windows,
    mix64,
)
from topicmill.llm.support.texts import Words, to_utf8_buffer

HASHES_PER_BATCH = 64


@dataclass(frozen=True)
class WordShingles:
    """N-grams of ``width`` words, split on ASCII whitespace, with A-Z lowercased."""

    width: int = 5
    # Sized so that a slice's shingles stay in the CPU cache while every hash function is applied.
    slice_bytes = 2**19

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(pc.ascii_lower(texts))
        return hash_windows(words.hashes(), words.bounds, self.width)


@dataclass(frozen=True)
class CharacterShingles:
    """N-grams of ``width`` code points, without normalization."""

    width: int = 8
    slice_bytes = 2**17

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer(
            to_utf8_buffer(texts)[0].decode().encode("utf-32-le"), "<u4"
        )
        return hash_windows(
            code_points, lengths_to_bounds(pc.utf8_length(texts).to_numpy()), self.width
        )


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if the Jaccard index of their shingle sets is at least ``threshold``.

    Shingles are compared by 64-bit hash. A text shorter than the shingle width is one shingle. The
    false negative rate is at most ``miss_probability`` at the threshold (90% budgeted to banding,
    10% to pruning) and falls steeply for more similar pairs. Increasing ``band_rows`` gives fewer
    false positive candidates but requires more bands.
    """

    shingles: WordShingles | CharacterShingles
    threshold: float
    miss_probability: float
    band_rows: int

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "the threshold and the miss probability must lie between 0 and 1"
            )

    @cached_property
    def bands(self) -> int:
        band_miss_probability = 1 - self.threshold**self.band_rows
        return math.ceil(math.log(0.9 * self.miss_probability, band_miss_probability))

    def signatures(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute one MinHash signature per text. A text without shingles gets all zeros."""
        # Multiplying by an odd number permutes the odd 32-bit numbers.
        values = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        multipliers = mix64(np.arange(self.bands * self.band_rows) + 1).astype(
            np.uint32
        ) | np.uint32(1)
        has_shingles = np.diff(bounds) > 0
        starts = bounds[:-1][has_shingles]
        permuted = np.empty_like(values)
        min_hashes = np.empty((len(multipliers), len(starts)), np.uint32)
        for multiplier, row in zip(multipliers, min_hashes):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(has_shingles), len(multipliers)), np.uint32)
        signatures[has_shingles] = min_hashes.T >> 1
        return signatures

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one row of LSH bucket keys per text. Keys are distinct across bands."""
        rows = signatures.reshape(-1, self.band_rows).T.astype(np.uint64)
        band_ids = np.tile(np.arange(self.bands), len(signatures))
        return hash_columns(band_ids, *rows).view(np.int64).reshape(-1, self.bands)

    def survivors(
        self, signatures: np.ndarray, query_row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidates that may match ``query_row``, pruning after each batch of hashes."""
        matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in self.pruning_schedule:
            matches += (
                signatures[candidates, batch] == signatures[query_row, batch]
            ).sum(axis=1)
            keep_mask = matches >= min_matches
            candidates = candidates[keep_mask]
            matches = matches[keep_mask]
            if not len(candidates):
                break
        return candidates

    def confirmed(
        self, shingles: np.ndarray, candidate_sets: list[np.ndarray]
    ) -> np.ndarray:
        """Test each candidate by exact Jaccard similarity. All sets must be sorted and non-empty."""
        sizes = np.fromiter(map(len, candidate_sets), np.int64, len(candidate_sets))
        candidate_shingles = np.concatenate(candidate_sets)
        is_shared = (
            shingles.take(shingles.searchsorted(candidate_shingles), mode="clip")
            == candidate_shingles
        )
        intersection_sizes = np.add.reduceat(
            is_shared, sizes.cumsum() - sizes, dtype=np.int64
        )
        union_sizes = len(shingles) + sizes - intersection_sizes
        return (
            intersection_sizes * self.ratio.denominator
            >= union_sizes * self.ratio.numerator
        )

    @cached_property
    def pruning_schedule(self) -> list[tuple[slice, int]]:
        """Each batch of hashes, with the cumulative matches a pair needs to avoid being pruned.

        After m matches in n hashes, a uniform prior gives the similarity the posterior
        Beta(m + 1, n - m + 1), as in BayesLSH (Satuluri and Parthasarathy, 2012). Its mass above
        the threshold t is P(Binomial(n + 1, t) <= m), and a pair is pruned if that is below a cutoff.
        Each batch prunes a similar pair with probability at most cutoff / (1 - t).
        """
        num_hashes = self.bands * self.band_rows
        starts = range(0, num_hashes, HASHES_PER_BATCH)
        cutoff = 0.1 * self.miss_probability * (1 - self.threshold) / len(starts)
        batches = [
            slice(start, min(start + HASHES_PER_BATCH, num_hashes)) for start in starts
        ]
        return [
            (b, int(np.searchsorted(self.posterior_above(b.stop), cutoff)))
            for b in batches
        ]

    def posterior_above(self, num_hashes: int) -> np.ndarray:
        """Return P(similarity >= threshold) for each match count from 0 to ``num_hashes``."""
        pmf = np.ones(1)
        for _ in range(num_hashes + 1):
            pmf = np.convolve(pmf, [1 - self.threshold, self.threshold])
        return np.cumsum(pmf)[:-1]

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that sizes are compared without rounding."""
        return Fraction(self.threshold).limit_denominator(10**6)
