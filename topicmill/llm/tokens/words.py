"""Cache tokenisation per distinct word, since most words in natural text are repeats."""

import os
import string
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from topicmill.llm.support.arrays import to_list_array
from topicmill.llm.support.texts import (
    WHITESPACE,
    from_utf8_buffer,
    isin_bytes,
    text_slices,
    to_utf8_buffer,
)

SLICE_BYTES = 2**22
_REMEMBERED_BYTES = 2**25
_PROBE_TEXT = "It's 12.5%, isn't it?  Naïve\tcafé;\n\n twice: done. "


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a ``tokenizers`` JSON file (a few megabytes) to the executors.

    Relative paths are resolved against TOKENIZER_DIR. Raises ``ValueError`` for a tokenizer whose
    tokens span the word boundaries of ``split_words``.
    """
    tokenizer_json = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
        encoding="utf-8"
    )
    tokenizer = load_tokenizer(tokenizer_json)
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = _PROBE_TEXT + " and ".join(special_tokens)
    encoded_text, *encoded_words = encode(
        tokenizer, [probe, *split_words(pa.array([probe]))[0].to_pylist()]
    )
    if encoded_text != [token for word in encoded_words for token in word]:
        raise ValueError(f"{path} does not encode words independently of each other")
    return spark.sparkContext.broadcast(tokenizer_json)


@lru_cache(maxsize=2)
def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def split_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into words, keeping leading whitespace; return the words and each text's bounds.

    Splits occur at the start of whitespace, and between an ASCII letter and sentence punctuation.
    """
    data, bounds = to_utf8_buffer(texts)
    is_space = isin_bytes(data, WHITESPACE)
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1 to E3.
    may_end_space = is_space.copy()
    may_end_space[1:] |= isin_bytes(data, b"\xc2")[:-1]
    may_end_space[2:] |= isin_bytes(data, b"\xe1\xe2\xe3")[:-2]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~may_end_space[:-1] & is_space[1:]
    is_letter = isin_bytes(data, string.ascii_letters.encode())
    is_boundary[1:-1] |= is_letter[:-1] & isin_bytes(data, b".,;:!?")[1:]
    is_boundary[bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    return from_utf8_buffer(data, word_bounds), np.searchsorted(word_bounds, bounds)


class WordCache:
    """Maps texts to lists of integers word by word, using a size-bounded cache.

    When full, it evicts the newest entries, since words seen first tend to be the most frequent.
    """

    def __init__(self, compute: Callable[[list[str]], Sequence[Sequence[int]]]):
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._results = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the concatenated per-word results for each text."""
        words, bounds = split_words(texts)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._entries(dict_encoded.dictionary)
        results = self._results.take(cache_indices[dict_encoded.indices.to_numpy()])
        while self._words.nbytes + self._results.nbytes > _REMEMBERED_BYTES:
            num_retained = len(self._words) * 3 // 4
            self._words, self._results = (
                self._words[:num_retained],
                self._results[:num_retained],
            )
        return to_list_array(results.values, results.offsets.to_numpy()[bounds])

    def _entries(self, words: pa.StringArray) -> np.ndarray:
        """Return the cache indices of distinct words, computing and storing any cache misses."""
        matches = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        new_results = [
            pa.array(
                self._compute(uncached_words[batch_slice].to_pylist()),
                self._results.type,
            )
            for batch_slice in text_slices(uncached_words, 2**16)
        ]
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._results = pa.concat_arrays([self._results, *new_results])
        return cache_indices
