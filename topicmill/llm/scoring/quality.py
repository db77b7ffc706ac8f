"""Document quality, scored as the expected fraction of characters in high-quality lines.

A conditional random field labels each line using its features and those of the two adjacent lines.
Spark extracts line features from a bounded sample, which are used to fit a few dozen weights.
Scoring is a single pass with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.llm.scoring.chain_crf import ChainCrf
from topicmill.llm.scoring.line_features import FEATURES, extract_line_features
from topicmill.llm.scoring.training import SampleLimits, sample_labelled_docs
from topicmill.llm.support.arrays import to_list_array, positions_in_row, row_sums
from topicmill.llm.support.workers import map_texts

MIN_SCORE = 0.3


@dataclass(frozen=True)
class QualityModel:
    """A line-level quality CRF. ``centre`` and ``spread`` standardise its input features."""

    centre: np.ndarray
    spread: np.ndarray
    field: ChainCrf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        penalty: float = 1.0,
    ) -> "QualityModel":
        """Fit the model on (doc_id, quality) labels, where 1 is good and 0 is bad.

        Lines inherit their document's label, so a single document never contains a label change.
        Documents are concatenated in random pairs to give the model real transitions between good
        and bad text. With no labels, every line scores 0.5.
        """

        def extract_flat_features(texts: pa.StringArray) -> pa.ListArray:
            lines = extract_line_features(texts)
            return to_list_array(lines.features.ravel(), lines.bounds * len(FEATURES))

        labels = labels.selectExpr("doc_id", "int(quality > 0) AS label")
        features_df = sample_labelled_docs(docs, labels, limits).select(
            "example",
            "label",
            map_texts(extract_flat_features, "ARRAY<FLOAT>").alias("features"),
        )
        sample = features_df.toArrow().sort_by("example")
        feature_lists = sample["features"].combine_chunks()
        features = (
            feature_lists.flatten().to_numpy().reshape(-1, len(FEATURES)).astype(float)
        )
        line_counts = feature_lists.value_lengths().to_numpy() // len(FEATURES)
        line_labels = np.repeat(sample["label"].to_numpy(), line_counts)
        sequence_bounds = np.concatenate(
            [[0], line_counts.cumsum()[1::2], [len(features)]]
        )

        scaler_input = features if len(features) else np.zeros((1, len(FEATURES)))
        mean = scaler_input.mean(axis=0)
        std = np.maximum(scaler_input.std(axis=0), 0.1)
        inputs = _add_context_features((features - mean) / std, sequence_bounds)
        return cls(
            mean, std, ChainCrf.fit(inputs, line_labels, sequence_bounds, penalty)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's doc_id, ``score`` in [0, 1], and ``line_scores`` for non-blank lines.

        A null, empty or blank text scores 0. Rows are scored independently, so null ids and
        duplicate rows are preserved. Other columns are ignored; empty input produces empty output.
        """
        return docs.select("doc_id", self._judgement().alias("judged")).select(
            "doc_id", "judged.*"
        )

    def keep_good(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Filter to rows that score at least ``min_score``, preserving all columns."""
        return docs.filter(self._judgement()["score"] >= F.lit(min_score))

    def _judgement(self) -> Column:
        return map_texts(self._judge, "score DOUBLE, line_scores ARRAY<FLOAT>")

    def _judge(self, texts: pa.StringArray) -> pa.StructArray:
        features, lengths, bounds = extract_line_features(texts)
        inputs = _add_context_features((features - self.centre) / self.spread, bounds)
        line_scores = self.field.marginals(inputs, bounds)
        scores = row_sums(line_scores * lengths, bounds) / np.maximum(
            row_sums(lengths, bounds), 1
        )
        columns = [
            np.clip(scores, 0, 1),
            to_list_array(line_scores.astype(np.float32), bounds),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "line_scores"])


def _add_context_features(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features (zero if absent), presence flags and a bias."""
    has_previous = (positions_in_row(bounds) > 0)[:, None]
    has_next = np.roll(has_previous, -1)
    previous = np.roll(features, 1, axis=0) * has_previous
    following = np.roll(features, -1, axis=0) * has_next
    return np.hstack(
        [features, previous, following, has_previous, has_next, has_next | True]
    )
