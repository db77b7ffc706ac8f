import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tests.builders import collect_row_counts, make_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose
from topicmill.llm import queries
from topicmill.llm.corpus import Corpus
from topicmill.llm.scoring.chain_crf import ChainCrf
from topicmill.llm.scoring.quality import QualityModel
from topicmill.llm.scoring.toxicity import SeverityModel
from topicmill.llm.scoring.training import (
    SampleLimits,
    is_held_out,
    sample_labelled_docs,
)


def _generate_low_quality_text(seed, num_words=120):
    return generate_prose(seed, num_words).upper().replace(" ", " ### ")


def _enumerate_label_sequences(crf, features):
    """Return all possible label sequences for one chain and their probabilities."""
    sequences = np.array(list(product((0, 1), repeat=len(features))))
    transition_scores = [
        sum(crf.transitions[a, b] for a, b in pairwise(labels)) for labels in sequences
    ]
    weights = np.exp(sequences @ features @ crf.weights + transition_scores)
    return sequences, weights / weights.sum()


def test_crf_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(13, 3))
    bounds = np.array([0, 1, 1, 8, 13])
    chains = [
        _enumerate_label_sequences(crf, features[a:b])
        for a, b in pairwise(bounds)
        if a < b
    ]
    expected = np.concatenate(
        [probabilities @ sequences for sequences, probabilities in chains]
    )
    assert crf.marginals(features, bounds) == pytest.approx(expected)


def test_crf_fit_recovers_true_parameters():
    rng = np.random.default_rng(2)
    true_crf = ChainCrf(np.array([1.5, -1.0]), np.array([[0.8, -0.8], [-0.8, 0.8]]))
    features = rng.normal(size=(2000, 4, 2))
    labels = [
        rng.choice(sequences, p=p)
        for sequences, p in (_enumerate_label_sequences(true_crf, c) for c in features)
    ]
    fitted_crf = ChainCrf.fit(
        features.reshape(-1, 2), np.ravel(labels), np.arange(0, 8001, 4), 0.1
    )
    assert fitted_crf.weights == pytest.approx(true_crf.weights, abs=0.15)
    assert fitted_crf.transitions == pytest.approx(true_crf.transitions, abs=0.15)


@pytest.fixture(scope="module")
def quality(spark):
    rows = [
        (n, _generate_low_quality_text(n) if n % 4 == 0 else generate_prose(n, 24 + n))
        for n in range(200)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(190)] + [
        (195, None),
        (None, 1),
        (999, 0),
    ]
    labels = make_df(spark, labels, "doc_id INT, quality INT")
    return QualityModel.fit(documents(spark, rows), labels)


def test_quality_score_is_fraction_of_characters_in_good_lines(spark, quality):
    good_text = generate_prose("good", 96)
    bad_text = _generate_low_quality_text("bad", 48)
    (row,) = quality.score(
        documents(spark, [(1, f"{good_text}\n\n{bad_text}")])
    ).collect()
    assert [round(probability) for probability in row.line_scores] == [1, 1, 1, 1, 0, 0]
    assert row.score == pytest.approx(
        len(good_text) / len(good_text + bad_text), abs=0.05
    )


def test_quality_model_handles_edge_case_rows(spark, quality):
    docs = documents(spark, [*EDGE_CASE_ROWS, (30, _generate_low_quality_text(30))])
    scores = quality.score(docs).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        [30, *(doc_id for doc_id, _ in EDGE_CASE_ROWS)]
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert [row.score for row in scores if row.doc_id in (1, 2, 3)] == [0, 0, 0]
    retained_rows = collect_row_counts(quality.keep_good(docs))
    assert retained_rows < collect_row_counts(docs)
    id_counts = Counter(row[0] for row in retained_rows.elements())
    assert id_counts == Counter(row.doc_id for row in scores if row.score >= 0.3)
    assert (id_counts[None], id_counts[21], id_counts[9], id_counts[30]) == (2, 3, 1, 0)


def test_quality_model_is_accurate_on_held_out_labels(spark, labelled_dir):
    scored_df = queries.quality_scores(spark, labelled_dir).filter("held_out")
    labels = Corpus(spark, labelled_dir).labels()
    confusion_matrix = collect_row_counts(
        scored_df.join(labels, "doc_id").select("quality", "predicted")
    )
    assert (
        confusion_matrix[0, 0] > 4 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1] > 30 * confusion_matrix[1, 0]
    )


@pytest.mark.parametrize(
    "limits",
    [SampleLimits(documents=10), SampleLimits(text_bytes=54), SampleLimits(lines=21)],
)
def test_training_sample_respects_each_limit(spark, limits):
    docs = documents(spark, [(n, f"{n}\nab") for n in range(10, 99)])
    labels = spark.range(1000).selectExpr("id AS doc_id", "1 AS label")
    assert sample_labelled_docs(docs, labels, limits).count() == 10


def _generate_toxic_text(seed, grade):
    """Generate prose with variants of a synthetic insult, adding more for higher grades."""
    rng = random.Random(seed)
    insults = [
        "Grumb" + rng.choice(["o", "ast!", "ling", "ers"]) for _ in range(3**grade - 1)
    ]
    return " ".join([generate_prose(seed), *insults])


@pytest.fixture(scope="module")
def severity(spark):
    docs = documents(spark, [(n, _generate_toxic_text(n, n % 4)) for n in range(240)])
    grades = [(n, n % 4) for n in range(240)] + [(1, None)]
    return SeverityModel.fit(docs, make_df(spark, grades, "doc_id INT, grade INT"))


def test_severity_model_predicts_ordinal_grades_for_unseen_documents(spark, severity):
    test_docs = documents(
        spark,
        [(grade, _generate_toxic_text(1000 + grade, grade)) for grade in range(4)],
    )
    predictions = sorted(severity.score(test_docs).collect())
    assert np.all(np.diff(severity.thresholds) > 0)
    assert [(row.grade, row.toxic) for row in predictions] == [
        (n, n > 0) for n in range(4)
    ]
    assert [row.expected_severity for row in predictions] == pytest.approx(
        range(4), abs=0.2
    )


def test_severity_model_handles_edge_case_rows(spark, severity):
    scored_df = severity.score(documents(spark, EDGE_CASE_ROWS)).select(
        "doc_id", "grade", "toxic"
    )
    assert collect_row_counts(scored_df) == Counter(
        (doc_id, 0, False) for doc_id, _ in EDGE_CASE_ROWS
    )


def test_toxicity_predictions_are_accurate_on_held_out_flags(spark, labelled_dir):
    corpus = Corpus(spark, labelled_dir.replace("sf0.01", "sf0.1"))
    model = SeverityModel.fit_flags(
        corpus.documents(), corpus.labels().filter(~is_held_out(4))
    )
    test_docs = corpus.documents().filter(is_held_out(4))
    scored_df = model.score(test_docs).selectExpr("doc_id", "toxic AS found")
    confusion_matrix = collect_row_counts(
        scored_df.join(corpus.labels(), "doc_id").select("toxic", "found")
    )
    assert confusion_matrix[1, True] > 9 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 99 * confusion_matrix[0, True]


def test_models_trained_without_labels_reject_nothing(spark):
    docs = documents(spark, [(1, generate_prose(1))])
    labels = make_df(spark, [], "doc_id INT, quality INT, toxic INT")
    assert QualityModel.fit(docs, labels).score(docs).first().score == 0.5
    assert not SeverityModel.fit_flags(docs, labels).score(docs).first().toxic
