"""Compute the byte-level BPE token count of every prefix of a word using dynamic programming.

Removing the last token from an encoding gives the encoding of the text before that token. The
encodings of all prefixes therefore form a tree, and only each prefix's last token is needed:
``count[i] = count[i - len(last[i])] + 1``. That token is derived from those of shorter prefixes.
"""

import json
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, pairwise

from topicmill.llm.tokens.words import load_tokenizer

_NEVER = float("inf")


class _Token:
    """A merge graph node: the token formed by merging a left token with ``right`` at ``rank``."""

    __slots__ = ("length", "rank", "right", "after")

    def __init__(self, length: int, rank: int = -1, right: "_Token | None" = None):
        self.length = length
        self.rank = rank
        self.right = right
        # Maps each possible left neighbour to the result of merging it with this token.
        self.after: dict[_Token, _Token] = {}


class PrefixCounter:
    """Prefix token counter matching a ``tokenizers`` byte-level BPE, including special tokens."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self._split = load_tokenizer(tokenizer_json).pre_tokenizer.pre_tokenize_str
        self._tokens = _build_merge_graph(config["model"])
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        special_pattern = "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        self._special = re.compile(f"({special_pattern})")
        # Spans that pre-tokenise differently when the text ends inside or immediately after them.
        self._unsettled = re.compile(
            rf"{special_pattern}|'[rvl]|(?<=\s)\s(?=[\S\x1c-\x1f])"
        )

    def steps(self, word: str) -> list[int]:
        """Return the token count delta for each character; a merge can make it negative."""
        return [current - previous for previous, current in pairwise(self.counts(word))]

    def counts(self, text: str) -> list[int]:
        """Return the token count of ``text[:i]`` for every i from 0 to ``len(text)``."""
        counts, piece_starts = [0], []
        for piece_counts in self._pieces(text):
            piece_starts.append(len(counts) - 1)
            base_count = counts[-1]
            counts += (
                [base_count + count for count in piece_counts]
                if base_count
                else piece_counts
            )
        if self._unsettled.search(text):
            initial_counts = counts.copy()
            for match in self._unsettled.finditer(text):
                start = piece_starts[
                    bisect_right(piece_starts, max(match.start() - 1, 0)) - 1
                ]
                for end in range(match.start() + 1, match.end() + 1):
                    suffix_count = sum(
                        piece_counts[-1]
                        for piece_counts in self._pieces(text[start:end])
                    )
                    counts[end] = initial_counts[start] + suffix_count
        return counts

    def _pieces(self, text: str) -> Iterator[list[int]]:
        """For each independently encoded piece, yield the token count after each character."""
        for index, segment in enumerate(self._special.split(text)):
            if index % 2:
                yield [1] * len(segment)
                continue
            for symbols, (start, end) in self._split(segment):
                counts = self._byte_counts(symbols)
                if len(symbols) == end - start:
                    yield counts[1:]
                else:
                    byte_widths = map(len, map(str.encode, segment[start:end]))
                    yield [counts[i] for i in accumulate(byte_widths)]

    def _byte_counts(self, symbols: str) -> list[int]:
        """Return the token count of every prefix of a piece, given as one symbol per byte.

        The new last token is extended by merging to the left. As merges are applied in rank order,
        its left neighbour is each successive right descendant of the shorter prefix's last token.
        It merges with the earliest one that another merge does not consume first.
        """
        last_tokens: list[_Token | None] = [None]
        counts = [0]
        for token in map(self._tokens.__getitem__, symbols):
            while True:
                neighbour = last_tokens[-token.length]
                consumed_at_rank = _NEVER
                best_merge = None
                while neighbour is not None:
                    merged = token.after.get(neighbour)
                    if merged is not None and merged.rank < consumed_at_rank:
                        best_merge = merged
                    neighbour, consumed_at_rank = neighbour.right, neighbour.rank
                if best_merge is None:
                    break
                token = best_merge
            counts.append(counts[-token.length] + 1)
            last_tokens.append(token)
        return counts


def _build_merge_graph(model: dict) -> dict[str, _Token]:
    """Build the merge graph and return its single-byte tokens, from which all others are reachable."""
    byte_tokens = {symbol: _Token(1) for symbol in model["vocab"] if len(symbol) == 1}
    tokens = dict(byte_tokens)
    for rank, merge in enumerate(model["merges"]):
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if left not in tokens or right not in tokens or left + right in tokens:
            raise ValueError(
                "every token must come from one merge of two earlier tokens"
            )
        merged = tokens[left + right] = _Token(len(left + right), rank, tokens[right])
        tokens[right].after[tokens[left]] = merged
    return byte_tokens


def require_plain_byte_level(tokenizer_json: str) -> None:
    """Raise ``ValueError`` if ``PrefixCounter`` would give incorrect counts for this tokenizer."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [config["normalizer"], pre_tokenizer.get("add_prefix_space")]
    unsupported_options += map(
        model.get, ("dropout", "ignore_merges", "end_of_word_suffix")
    )
    for token in config["added_tokens"]:
        unsupported_options += map(token.get, ("lstrip", "rstrip", "single_word"))
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError("prefix counts need a plain byte-level BPE tokenizer")
