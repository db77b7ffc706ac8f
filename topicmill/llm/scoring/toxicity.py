"""Toxicity severity scoring using cumulative-link ordinal regression on sparse word counts.

Terms are words plus their five- and seven-character prefixes, which approximate stemming. Given a
document's logit ``z = sum(weight[term] * log(1 + occurrences per thousand words))``, the model is
``P(grade > k) = sigmoid(z - threshold[k])``, with shared weights and increasing thresholds.
Spark counts terms in a bounded sample and selects the most discriminative ones. Scoring is a single
pass with no shuffle.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.llm.scoring.training import (
    SampleLimits,
    sample_labelled_docs,
    minimise,
    sigmoid,
)
from topicmill.llm.support.arrays import to_list_array, lengths_to_bounds
from topicmill.llm.support.texts import Words
from topicmill.llm.support.workers import map_texts
from topicmill.sources.scratch import materialize

MAX_TERMS = 5_000
# Critical value of the likelihood-ratio statistic at p = 0.001.
_MIN_CHI_SQUARED = 10.83
_STEM_LENGTHS = (5, 7)
# Added to each text's word count to avoid extreme term frequencies in very short texts.
_PRIOR_WORDS = 50
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())


class _Rates(NamedTuple):
    """A sparse document-term matrix of log-scaled term frequencies."""

    texts: int
    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, encoded: pa.StructArray) -> "_Rates":
        """Build the matrix from the output of ``_encode_known_terms``."""
        word_counts, term_ids = encoded.flatten()
        cells = (
            term_ids.value_parent_indices().to_numpy() * MAX_TERMS
            + term_ids.flatten().to_numpy()
        )
        cells, counts = np.unique(cells, return_counts=True)
        rows, terms = np.divmod(cells, MAX_TERMS)
        per_thousand = 1000 * counts / (word_counts.to_numpy()[rows] + _PRIOR_WORDS)
        return cls(len(encoded), rows, terms, np.log1p(per_thousand))

    def evidence(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.terms], minlength=self.texts
        )


@dataclass(frozen=True)
class SeverityModel:
    terms: list[str]
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, grades: DataFrame, limits: SampleLimits = SampleLimits()
    ) -> "SeverityModel":
        """Fit on (doc_id, grade) labels, where 0 is non-toxic and higher integers are worse."""
        terms, rates, labels = _build_training_set(
            docs, grades.select("doc_id", "grade"), limits
        )
        return cls(terms, *_fit(rates, len(terms), labels, labels.max(initial=1)))

    @classmethod
    def fit_flags(
        cls,
        docs: DataFrame,
        flags: DataFrame,
        limits: SampleLimits = SampleLimits(),
        max_grade: int = 3,
    ) -> "SeverityModel":
        """Fit severity grades from binary (doc_id, toxic) labels.

        An initial binary fit ranks the toxic documents by logit. They are then split into quantile
        buckets, graded 1 to ``max_grade``. With no positive labels, nothing is classified as toxic.
        """
        terms, rates, labels = _build_training_set(
            docs, flags.select("doc_id", "toxic"), limits
        )
        grades = np.minimum(labels, 1)
        positives = np.flatnonzero(grades)
        logits = rates.evidence(_fit(rates, len(terms), grades, 1)[0])[positives]
        grades[positives] += (
            np.searchsorted(np.sort(logits), logits) * max_grade // len(positives)
        )
        return cls(terms, *_fit(rates, len(terms), grades, max_grade))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, expected_severity, median ``grade``, toxic_probability and toxic per row.

        A document is toxic if ``P(grade > 0) > 0.5``. A null or empty text has a logit of 0. Rows
        are scored independently, so null ids and duplicate rows are preserved. Other columns are
        ignored, and empty input produces empty output.
        """

        def predict_exceedance(texts: pa.StringArray) -> pa.ListArray:
            logits = _Rates.of(_encode_known_terms(texts, self.terms)).evidence(
                self.weights
            )
            probs = sigmoid(logits[:, None] - self.thresholds)
            return to_list_array(
                probs.ravel(), np.arange(len(texts) + 1) * len(self.thresholds)
            )

        scored = docs.select(
            "doc_id", map_texts(predict_exceedance, "ARRAY<DOUBLE>").alias("above")
        )
        return scored.selectExpr(
            "doc_id",
            "aggregate(above, 0D, (total, p) -> total + p) AS expected_severity",
            "size(filter(above, p -> p > 0.5)) AS grade",
            "above[0] AS toxic_probability",
            "above[0] > 0.5 AS toxic",
        )


def _extract_terms(
    texts: pa.StringArray,
) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Return a term dictionary, a row of term indices per word, and each text's word offsets.

    Texts are lower-cased and split on ASCII whitespace and punctuation. A stem is null if the word
    is shorter than the stem length.
    """
    words = Words.of(pc.utf8_lower(texts), _SEPARATORS)
    encoded = words.strings().dictionary_encode()
    forms = [vocabulary := encoded.dictionary]
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "*", ""
        )
        forms.append(
            pc.if_else(
                pc.greater_equal(pc.utf8_length(vocabulary), length), stems, None
            )
        )
    indices = encoded.indices.to_numpy()[:, None] + len(vocabulary) * np.arange(
        len(forms)
    )
    return pa.concat_arrays(forms), indices, words.bounds


def _extract_term_lists(texts: pa.StringArray) -> pa.ListArray:
    terms, indices, bounds = _extract_terms(texts)
    occurrences = terms.take(indices.ravel())
    valid_offsets = lengths_to_bounds(
        occurrences.is_valid().to_numpy(zero_copy_only=False)
    )
    return to_list_array(
        occurrences.drop_null(), valid_offsets[bounds * indices.shape[1]]
    )


def _encode_known_terms(
    texts: pa.StringArray, known_terms: list[str]
) -> pa.StructArray:
    """Return each text's word count (``words``) and known term ids per occurrence (``found``)."""
    terms, indices, bounds = _extract_terms(texts)
    ids = (
        pc.index_in(terms, value_set=pa.array(known_terms, pa.string()))
        .fill_null(-1)
        .to_numpy()
    )
    occurrences = ids[indices.ravel()]
    hits = np.flatnonzero(occurrences >= 0)
    id_lists = to_list_array(
        occurrences[hits], np.searchsorted(hits, bounds * indices.shape[1])
    )
    return pa.StructArray.from_arrays([np.diff(bounds), id_lists], ["words", "found"])


def _build_training_set(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[list[str], _Rates, np.ndarray]:
    """Sample the documents and return the selected terms, document-term matrix and labels."""
    labels = (
        labels.toDF("doc_id", "label")
        .selectExpr("doc_id", "int(label)")
        .filter("label >= 0")
    )
    sample = materialize(sample_labelled_docs(docs, labels, limits))
    terms = _select_discriminative_terms(sample)
    encoded = map_texts(
        lambda texts: _encode_known_terms(texts, terms),
        "words BIGINT, found ARRAY<INT>",
    )
    table = (
        sample.select("example", "label", encoded.alias("uses"))
        .toArrow()
        .sort_by("example")
    )
    return terms, _Rates.of(table["uses"].combine_chunks()), table["label"].to_numpy()


def _select_discriminative_terms(sample: DataFrame) -> list[str]:
    """Select up to ``MAX_TERMS`` terms most associated with the label, using a G-test."""
    doc_terms = sample.select(
        "label", map_texts(_extract_term_lists, "ARRAY<STRING>").alias("terms")
    )
    term_labels = doc_terms.select(
        "label", F.explode(F.array_distinct("terms")).alias("term")
    )
    term_labels = materialize(
        term_labels.groupBy("term", "label").agg(F.count("*").alias("n"))
    )
    totals = dict(term_labels.groupBy("label").sum("n").collect())
    if not totals:
        return []
    totals_map = F.map_from_arrays(F.lit(list(totals)), F.lit(list(totals.values())))
    label_fraction = totals_map[F.col("label")] / sum(totals.values())
    n = F.col("n")
    statistic = 2 * (F.sum(n * F.log(n / label_fraction)) - F.sum(n) * F.log(F.sum(n)))
    ranked = term_labels.groupBy("term").agg(F.round(statistic, 6).alias("association"))
    ranked = ranked.filter(F.col("association") >= _MIN_CHI_SQUARED)
    return [
        row.term
        for row in ranked.orderBy(F.desc("association"), "term").take(MAX_TERMS)
    ]


def _fit(
    rates: _Rates, n_terms: int, grades: np.ndarray, max_grade: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood with a sparsity penalty.

    The parameter vector holds the weights, the first threshold, and the log gaps between
    consecutive thresholds. This parameterisation keeps the thresholds ordered.
    """

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum(
            [params[n_terms], *np.exp(np.minimum(params[n_terms + 1 :], 30))]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_terms]
        thresholds = compute_thresholds(params)
        logits = rates.evidence(weights)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        p_at_least = sigmoid(logits - edges[grades])
        p_above = sigmoid(logits - edges[grades + 1])
        likelihoods = np.maximum(p_at_least - p_above, 1e-300)
        lower, upper = (p * (1 - p) / likelihoods for p in (p_at_least, p_above))

        weight_grad = np.bincount(
            rates.terms, rates.values * (upper - lower)[rates.rows], n_terms
        )
        edge_grad = np.bincount(
            np.append(grades, grades + 1), np.append(lower, -upper), len(edges)
        )
        gap_grad = np.cumsum(edge_grad[-2:0:-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        # Smoothed L1 on the weights, plus weak L2 on the threshold parameters for unseen grades.
        smooth_abs = np.hypot(weights, 0.05)
        loss = (
            -np.log(likelihoods).sum()
            + smooth_abs.sum()
            + 0.005 * (params[n_terms:] ** 2).sum()
        )
        return loss, np.append(
            weight_grad + weights / smooth_abs, gap_grad + 0.01 * params[n_terms:]
        )

    best_params = minimise(objective, np.zeros(n_terms + max_grade))
    return best_params[:n_terms], compute_thresholds(best_params)
