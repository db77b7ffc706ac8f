"""Naive pure-Python reference implementations of the corpus operators, used to verify results."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

_ASCII_LOWERCASE_MAP = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
END_TOKEN = None


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def shingles(items, width: int) -> set[tuple]:
    return {
        tuple(items[i : i + width])
        for i in range(max(len(items) - width + 1, bool(items)))
    }


def find_components(shingle_sets: dict, threshold: float) -> dict:
    """Map each key to the smallest key in its connected component.

    Two keys are connected when their sets' exact Jaccard similarity is at least ``threshold``.
    """
    parent = {key: key for key in shingle_sets}
    min_jaccard = Fraction(str(threshold))

    def find_root(key):
        while parent[key] != key:
            key = parent[key]
        return key

    inverted_index = defaultdict(list)
    for key, shingle_set in shingle_sets.items():
        overlaps = Counter(
            other_key
            for shingle in shingle_set
            for other_key in inverted_index[shingle]
        )
        for other_key, intersection_size in overlaps.items():
            union_size = (
                len(shingle_set) + len(shingle_sets[other_key]) - intersection_size
            )
            if (
                intersection_size * min_jaccard.denominator
                >= union_size * min_jaccard.numerator
            ):
                min_root, max_root = sorted((find_root(key), find_root(other_key)))
                parent[max_root] = min_root
        for shingle in shingle_set:
            inverted_index[shingle].append(key)
    return {key: find_root(key) for key in shingle_sets}


def remove_duplicate_lines(texts: dict[int, str | None]) -> dict[int, str]:
    lines = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    shingle_sets = {
        (doc_id, line_number): shingles(line.strip(" \t\r"), 8)
        for doc_id in lines
        for line_number, line in enumerate(lines[doc_id])
    }
    roots = find_components(shingle_sets, 0.8)
    return {
        doc_id: "\n".join(
            line
            for n, line in enumerate(lines[doc_id])
            if roots[doc_id, n] == (doc_id, n)
        )
        for doc_id in lines
    }


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value):
        return [int(c) for c in value if c.isdigit()]

    def passes_luhn(value):
        reversed_digits = extract_digits(value)[::-1]
        doubled = [sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]]
        return sum(reversed_digits[::2] + doubled) % 10 == 0

    def is_octet(part):
        return len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+){3}", lambda v: all(map(is_octet, v.split(".")))),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda v: 14 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 10 <= len(extract_digits(v)) <= 15,
        ),
    ]
    spans = [
        (match.start(), priority, match.end(), kind)
        for priority, (kind, pattern, is_valid) in enumerate(detectors)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


class ReferenceTrigramModel:
    """A direct implementation of the interpolated trigram model, without quantisation."""

    def __init__(self, texts, smoothing):
        self.smoothing = smoothing
        self.counts, self.contexts = Counter(), Counter()
        for text in texts:
            for ngram in self._grams(text):
                for start in range(len(ngram)):
                    self.counts[ngram[start:]] += 1
                    self.contexts[ngram[start:-1]] += 1
        self.tokens = self.contexts[()]
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def probability(self, ngram: tuple) -> float:
        context, smoothing = ngram[:-1], self.smoothing
        if not context:
            return (self.counts[ngram] + 0.1) / (
                self.tokens + 0.1 * (len(self.vocabulary) + 1)
            )
        if len(context) == 1:
            prior = (
                smoothing.bigram_prior + smoothing.bigram_growth * self.counts[context]
            )
        else:
            expected_count = (
                self.counts[context[:1]]
                * self.counts[context[1:]]
                / max(self.tokens, 1)
            )
            prior = smoothing.trigram_prior + smoothing.trigram_growth * expected_count
        smoothed_count = self.counts[ngram] + prior * self.probability(ngram[1:])
        return smoothed_count / (self.contexts[context] + prior)

    def score(self, text, order: int = 3) -> float:
        return sum(
            math.log10(self.probability(ngram[-order:])) for ngram in self._grams(text)
        )

    @staticmethod
    def _grams(text):
        tokens = (END_TOKEN, *words(text), END_TOKEN)
        return [tokens[max(i - 2, 0) : i + 1] for i in range(1, len(tokens))]
