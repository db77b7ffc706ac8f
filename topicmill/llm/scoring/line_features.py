"""Numeric line-level features that are independent of language and topic."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicmill.llm.support.arrays import (
    lengths_to_bounds,
    hash_columns,
    row_indices,
    row_sums,
)
from topicmill.llm.support.texts import Words, isin_bytes, to_utf8_buffer

_PROSE_PUNCTUATION = ".,;:'\"()-"
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "prose_marks": _PROSE_PUNCTUATION,
    "symbols": "".join(
        char for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ),
}
FEATURES = (
    *_CHARACTER_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "long_words",
    "stuttered_words",
    "repeated_words",
    "repeated_phrases",
    "starts_in_lower_case",
    "ends_a_sentence",
    "share_of_document",
)


class LineFeatures(NamedTuple):
    """The ``FEATURES`` vector and character length of each non-blank line."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def extract_line_features(texts: pa.StringArray) -> LineFeatures:
    """Extract features for non-blank lines. ``bounds`` holds the line offsets of each text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    non_blank = pc.binary_length(lines).to_numpy() > 0
    lines = lines.filter(non_blank)
    bounds = lengths_to_bounds(non_blank)[line_lists.offsets.to_numpy()]
    lengths = pc.utf8_length(lines).to_numpy()
    data, byte_bounds = to_utf8_buffer(lines)
    doc_indices = row_indices(bounds)

    columns = {
        name: np.sqrt(
            _true_fraction_per_row(isin_bytes(data, chars.encode()), byte_bounds)
        )
        for name, chars in _CHARACTER_CLASSES.items()
    }
    columns |= _extract_word_features(Words.of(lines), doc_indices)
    octets = np.frombuffer(data, np.uint8)
    first = octets[byte_bounds[:-1]].tobytes()
    last = octets[byte_bounds[1:] - 1].tobytes()
    columns["starts_in_lower_case"] = isin_bytes(first, string.ascii_lowercase.encode())
    columns["ends_a_sentence"] = isin_bytes(last, b'.?"')
    columns["share_of_document"] = lengths / row_sums(lengths, bounds)[doc_indices]
    features = np.column_stack([columns[name] for name in FEATURES]).astype(np.float32)
    return LineFeatures(features, lengths, bounds)


def _extract_word_features(
    words: Words, doc_indices: np.ndarray
) -> dict[str, np.ndarray]:
    hashes = words.hashes()
    lines = row_indices(words.bounds)
    line_keys = hash_columns(lines, hashes)
    doc_keys = hash_columns(doc_indices[lines], hashes)
    repeats_previous, in_repeated_phrase = np.zeros((2, len(hashes)), bool)
    repeats_previous[1:] = line_keys[1:] == line_keys[:-1]
    trigram_keys = hash_columns(doc_keys[:-2], doc_keys[1:-1], doc_keys[2:])
    in_repeated_phrase[2:] = _is_duplicate(trigram_keys)
    return {
        "log_words": np.log(np.diff(words.bounds)),
        "log_word_length": np.log(
            row_sums(words.lengths, words.bounds) / np.diff(words.bounds)
        ),
        "short_words": _true_fraction_per_row(words.lengths <= 3, words.bounds),
        "long_words": _true_fraction_per_row(words.lengths >= 16, words.bounds),
        "stuttered_words": _true_fraction_per_row(repeats_previous, words.bounds),
        "repeated_words": _true_fraction_per_row(
            _is_duplicate(line_keys), words.bounds
        ),
        "repeated_phrases": _true_fraction_per_row(in_repeated_phrase, words.bounds),
    }


def _true_fraction_per_row(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds)) / np.diff(bounds)


def _is_duplicate(keys: np.ndarray) -> np.ndarray:
    """Flag repeated keys. Dictionary codes are sequential: only new keys raise the running max."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
