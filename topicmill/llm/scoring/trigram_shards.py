"""Sharding, building and querying the tries of a trigram model.

Each order is interpolated with the next lower one::

    P(w | context) = (count(context, w) + prior * P(w | shorter context)) / (count(context) + prior)
                   = backoff(context) * (P(w | shorter context) + count(context, w) / prior)

A bigram's backoff weight is applied to the token that completes it instead of the following token
(Heafield et al., 2012). A text's total score is unchanged, but each token then needs only one
stored value, which can be computed from the n-grams ending in the same bigram. Shards can therefore
be built independently. The trie key for a trigram (w1, w2, w3) is (w2, w3, w1).
"""

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

from topicmill.llm.scoring.elias_fano import Trie
from topicmill.llm.scoring.word_numbers import BOUNDARY, WordCounts
from topicmill.llm.support.arrays import (
    hash_columns,
    row_indices,
    row_sums,
    run_bounds,
    argsort_columns,
)


@dataclass(frozen=True)
class Smoothing:
    """Smoothing and quantisation parameters.

    A context's prior is a constant plus a multiple of its expected count under the unigram model.
    Stored log scores are quantised to ``steps_per_decade``, which takes about nine bits each.
    """

    bigram_prior: float = 200.0
    bigram_growth: float = 0.5
    trigram_prior: float = 50.0
    trigram_growth: float = 10.0
    steps_per_decade: int = 32


@dataclass(frozen=True)
class ModelLayout:
    """Model metadata required by every task. N-grams are sharded by their last two words.

    The exceptions are ``heavy_pairs``, the hashes of bigrams frequent enough to skew a shard.
    Their trigrams are spread across shards, and their total counts are kept in ``heavy_counts``.
    """

    folder: str
    shards: int
    smoothing: Smoothing
    words: WordCounts
    heavy_pairs: np.ndarray
    heavy_counts: np.ndarray

    def shard_of(self, w2: np.ndarray, w3: np.ndarray, w1: np.ndarray) -> np.ndarray:
        keys = hash_columns(w2, w3)
        heavy_indices = np.flatnonzero(self._heavy_places(keys) >= 0)
        keys[heavy_indices] = hash_columns(keys[heavy_indices], w1[heavy_indices])
        return (keys % np.uint64(self.shards)).view(np.int64)

    def build(
        self, shard: int, trigrams: list[np.ndarray], counts: np.ndarray
    ) -> dict[str, int]:
        """Build and write a shard's trie from partial counts, and return its size statistics."""
        (w2, w3, w1), counts = sum_counts(trigrams, counts)
        bigram_bounds = run_bounds(w2, w3)
        first = w2[bigram_bounds[:-1]]
        second = w3[bigram_bounds[:-1]]
        pair_counts = np.maximum(
            row_sums(counts, bigram_bounds), self._heavy_count(first, second)
        )
        first_counts = self.words[first]
        probabilities, backoffs = self._bigrams(first_counts, second, pair_counts)

        bigram_indices = row_indices(bigram_bounds)
        prior = self._trigram_prior(self.words[w1], first_counts[bigram_indices])
        # A document's first word has only one token of context.
        scaled_counts = np.where(w2 == BOUNDARY, 0, counts / prior)
        values = [
            np.zeros(len(run_bounds(first)) - 1, np.int64),
            self._quantised(probabilities * backoffs),
            self._quantised(
                (probabilities[bigram_indices] + scaled_counts)
                * backoffs[bigram_indices]
            ),
        ]
        content = Trie.encode([w2, w3, w1], values)
        _write_atomically(self._path(shard), content)
        return {
            "shard": shard,
            "bigrams": len(first),
            "trigrams": len(w3),
            "bytes": len(content),
        }

    def look_up(self, shard: int | None, trigrams: list[np.ndarray]) -> np.ndarray:
        """Return each token's quantised log score. ``shard`` is None if training left it empty."""
        depths, values = np.zeros((2, len(trigrams[0])), np.int64)
        if shard is not None:
            depths, values = Trie(_mapped(self._path(shard))).longest_matches(trigrams)
        unmatched = np.flatnonzero(depths < 2)
        first = trigrams[0][unmatched]
        second = trigrams[1][unmatched]
        counts = self._heavy_count(first, second)
        probabilities, backoffs = self._bigrams(self.words[first], second, counts)
        values[unmatched] = self._quantised(probabilities * backoffs)
        return values

    def _bigrams(
        self, first_counts: np.ndarray, second: np.ndarray, pair_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return P(second | first) and the bigram's backoff weight (1 if no token follows it)."""
        second_counts = self.words[second]
        prior = (
            self.smoothing.bigram_prior + self.smoothing.bigram_growth * first_counts
        )
        pseudo_counts = pair_counts + prior * self.words.probabilities(second_counts)
        next_prior = self._trigram_prior(first_counts, second_counts)
        backoffs = np.where(
            second == BOUNDARY, 1, next_prior / (pair_counts + next_prior)
        )
        return pseudo_counts / (first_counts + prior), backoffs

    def _trigram_prior(
        self, first_counts: np.ndarray, second_counts: np.ndarray
    ) -> np.ndarray:
        expected_counts = first_counts / max(self.words.tokens, 1) * second_counts
        return (
            self.smoothing.trigram_prior
            + self.smoothing.trigram_growth * expected_counts
        )

    def _quantised(self, values: np.ndarray) -> np.ndarray:
        return np.rint(np.log10(values) * self.smoothing.steps_per_decade).astype(
            np.int64
        )

    def _heavy_count(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return np.append(self.heavy_counts, 0)[
            self._heavy_places(hash_columns(first, second))
        ]

    def _heavy_places(self, keys: np.ndarray) -> np.ndarray:
        heavy_keys = pa.array(self.heavy_pairs, pa.int64())
        return (
            pc.index_in(keys.view(np.int64), value_set=heavy_keys)
            .fill_null(-1)
            .to_numpy()
        )

    def _path(self, shard: int) -> str:
        return f"{self.folder}/tries/shard-{shard}"


def sum_counts(
    trigrams: list[np.ndarray], counts: np.ndarray | None = None
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct trigrams and their summed counts. Input counts default to 1."""
    order = argsort_columns(trigrams)
    group_bounds = run_bounds(*(column[order] for column in trigrams))
    sums = (
        np.diff(group_bounds)
        if counts is None
        else row_sums(counts[order], group_bounds)
    )
    unique_indices = order[group_bounds[:-1]]
    return [column[unique_indices] for column in trigrams], sums


def _write_atomically(uri: str, content: bytes) -> None:
    """Write to a temporary file, then rename it to ``uri``.

    All attempts of a task write identical content, so the order of their renames does not matter.
    """
    filesystem, path = _resolve_filesystem(uri)
    temp_path = f"{path}.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)


def _mapped(uri: str) -> pa.Buffer:
    """Memory-map a local file, or read the whole file from any other filesystem."""
    filesystem, path = _resolve_filesystem(uri)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with pa.memory_map(path) if is_local else filesystem.open_input_file(path) as file:
        return file.read_buffer()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-qualified URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
