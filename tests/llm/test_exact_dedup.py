import hashlib
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import collect_row_counts
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose
from topicmill.llm.dedup.exact import drop_exact_duplicates, find_exact_duplicates
from topicmill.llm.dedup.quotient_filter import CountingQuotientFilter

FINGERPRINTS = st.one_of(
    st.integers(0, 2**64 - 1), st.sampled_from([0, 1, 2**63, 2**64 - 1])
)


def _expected_exact_duplicates(rows):
    expected = Counter()
    for doc_id, text in rows:
        ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max((n for n in ids if n is not None), default=None)
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected[doc_id, keep_id, len(ids), doc_id == keep_id, digest] += 1
    return expected


@given(st.lists(st.lists(FINGERPRINTS, max_size=300), min_size=1, max_size=4))
def test_filter_merge_preserves_fingerprints_and_counts(partitions):
    filters = [
        CountingQuotientFilter.of(np.array(part, np.uint64)) for part in partitions
    ]
    fingerprints, counts = CountingQuotientFilter.merge(filters).entries()
    expected = sorted(Counter(value for part in partitions for value in part).items())
    assert list(zip(fingerprints.tolist(), counts.tolist())) == expected


def test_filters_merge_across_sizes_and_are_smaller_than_raw_fingerprints():
    values = np.random.default_rng(1).integers(0, 2**64, 100_000, np.uint64)
    large, small = map(CountingQuotientFilter.of, (values, values[:50]))
    fingerprints, counts = CountingQuotientFilter.merge([large, small]).entries()
    assert set(fingerprints[counts > 1]) == set(values[:50])
    assert sum(map(len, large[1:])) < 0.85 * values.nbytes


def test_find_exact_duplicates_handles_edge_cases(spark):
    assert collect_row_counts(
        find_exact_duplicates(documents(spark, EDGE_CASE_ROWS))
    ) == _expected_exact_duplicates(EDGE_CASE_ROWS)


def test_fingerprint_collisions_are_resolved_by_content(spark, without_broadcasts):
    texts = ["hot" if n % 3 == 0 else generate_prose(n % 70, 8) for n in range(200)]
    rows = list(enumerate([*texts, "é", "é", "hot ", "Hot"]))
    assert collect_row_counts(
        find_exact_duplicates(documents(spark, rows), fingerprint_bits=3)
    ) == _expected_exact_duplicates(rows)


def test_drop_exact_duplicates_keeps_one_original_row_per_text(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    row_counts = collect_row_counts(deduplicated_df)
    assert row_counts < collect_row_counts(docs)
    assert Counter(row[0] for row in row_counts.elements()) == Counter(
        doc_id
        for doc_id, _, _, is_kept, _ in _expected_exact_duplicates(EDGE_CASE_ROWS)
        if is_kept
    )
