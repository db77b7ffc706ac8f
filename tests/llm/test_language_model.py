from bisect import bisect_left
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import collect_row_counts
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose
from topicmill.llm.scoring import language_model
from topicmill.llm.scoring.elias_fano import EliasFano, Trie
from topicmill.llm.scoring.language_model import TrigramModel, train_and_score
from topicmill.llm.scoring.trigram_shards import Smoothing
from topicmill.llm.support import sharding
from topicmill.llm.support.sharding import BUNDLE_SCHEMA, Shards
from topicmill.llm.support.workers import ship_library

HIGH_PRECISION_SMOOTHING = Smoothing(steps_per_decade=2**24)
TRIE_PATHS = st.lists(
    st.tuples(*[st.sampled_from([0, 1, 2, 7, 2**33])] * 3), min_size=1, max_size=40
)


@given(st.lists(st.integers(0, 2**40) | st.integers(0, 20), min_size=1))
def test_elias_fano_round_trips_values_and_finds_successors(values):
    values = np.sort(values)
    sequence = EliasFano(map(memoryview, EliasFano.encode(values)))
    targets = np.concatenate([values, values + 1, [0, 2**50]])
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    assert sequence.successors(targets).tolist() == [
        bisect_left(values, t) for t in targets
    ]


@given(TRIE_PATHS, TRIE_PATHS)
def test_trie_finds_longest_stored_prefix(stored_paths, query_paths):
    levels = [sorted({path[:depth] for path in stored_paths}) for depth in (1, 2, 3)]
    value_by_path = {
        path: n - 5 for level in levels for n, path in enumerate(level)
    } | {(): 0}
    level_values = [
        np.array([value_by_path[path] for path in level]) for level in levels
    ]
    trie = Trie(Trie.encode(np.array(levels[-1]).T, level_values))
    longest_prefixes = [
        max((path[:n] for n in range(4) if path[:n] in value_by_path), key=len)
        for path in query_paths
    ]
    actual = zip(*trie.longest_matches(np.array(query_paths).T))
    assert list(actual) == [
        (len(prefix), value_by_path[prefix]) for prefix in longest_prefixes
    ]


def test_conditional_probabilities_sum_to_one():
    model = plain.ReferenceTrigramModel(
        [generate_prose(n, 30) for n in range(5)] + ["of the of the", ""],
        HIGH_PRECISION_SMOOTHING,
    )
    for context in [
        (plain.END_TOKEN,),
        (plain.END_TOKEN, "of"),
        ("of", "the"),
        ("new", "the"),
        ("the", "new"),
    ]:
        total = sum(
            model.probability((*context, word)) for word in [*model.vocabulary, "new"]
        )
        assert total == pytest.approx(1)


def _assert_scores(actual, rows, model, tolerance_per_token):
    def sort_key(row):
        return str(row[0]), row[1:4], round(row[4], 3)

    expected = []
    for doc_id, text in rows:
        tokens = [*plain.words(text), plain.END_TOKEN]
        in_vocab_count = sum((token,) in model.counts for token in tokens)
        scores = (model.score(text, order=1), model.score(text))
        expected.append((doc_id, len(tokens), in_vocab_count, model.tokens, *scores))
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert actual_row[:4] == expected_row[:4] and actual_row[4] == pytest.approx(
            expected_row[4]
        )
        assert actual_row[5] == pytest.approx(
            expected_row[5], abs=tolerance_per_token * actual_row.n_tokens
        )


def test_scores_match_reference_with_edge_cases_and_skewed_bigram(spark, tmp_path):
    skewed_rows = [
        (n, " ".join(f"of the {w}" for w in plain.words(generate_prose(n))))
        for n in range(100, 190)
    ]
    rows = [*EDGE_CASE_ROWS, *skewed_rows]
    train_filter = F.col("doc_id") % 7 != 0
    result_df = train_and_score(
        documents(spark, rows), train_filter, str(tmp_path), HIGH_PRECISION_SMOOTHING
    )
    model = plain.ReferenceTrigramModel(
        [text for doc_id, text in rows if doc_id and doc_id % 7],
        HIGH_PRECISION_SMOOTHING,
    )
    _assert_scores(result_df.drop("trained_on").collect(), rows, model, 1e-7)
    assert not spark.read.parquet(f"{tmp_path}/heavy").isEmpty()


def test_saved_model_is_compact_and_scores_larger_corpus(spark, tmp_path, monkeypatch):
    texts = [generate_prose(n, 600) for n in range(40)]
    TrigramModel.train(documents(spark, enumerate(texts)), str(tmp_path))
    saved_model = TrigramModel.open(spark, str(tmp_path))
    assert (
        saved_model.sizes.selectExpr("sum(bytes) / sum(bigrams + trigrams)").first()[0]
        < 4
    )

    monkeypatch.setattr(sharding, "ROWS_PER_SHARD", 8000)
    reversed_text = " ".join(reversed(plain.words(texts[0])))
    skewed_texts = ["flooding some shards " * 20_000, "x " * 90_000]
    rows = list(
        enumerate([texts[0], reversed_text, generate_prose("new"), *skewed_texts])
    )
    actual = sorted(saved_model.score(documents(spark, rows)).collect())
    _assert_scores(
        actual, rows, plain.ReferenceTrigramModel(texts, Smoothing()), 1 / 64
    )
    assert actual[0].score > actual[1].score


def test_rows_are_routed_to_shards_through_multiple_relays(spark):
    shards = Shards(count=23, fan_out=3)

    def bundle_batches(batches):
        for batch in batches:
            values = batch["id"].to_numpy()
            yield shards.bundle(values % shards.count, [values])

    def process_shard(shard, values):
        return pa.table({"shard": np.full(len(values), shard), "id": values})

    ship_library(spark)
    bundles = spark.range(-500, 500, numPartitions=7).mapInArrow(
        bundle_batches, BUNDLE_SCHEMA
    )
    result_df = shards.apply(bundles, process_shard, "shard BIGINT, id BIGINT")
    assert collect_row_counts(result_df) == {
        (n % shards.count, n): 1 for n in range(-500, 500)
    }


def _build_single_task_bundles(spark, shards, partitioner):
    """Bundle the integers 0 to 5,999 in batches of 200 from a single task."""

    def generate_bundles(batches):
        for _ in batches:
            for values in np.arange(6000).reshape(-1, 200):
                yield shards.bundle(partitioner(values), [values])

    ship_library(spark)
    return spark.range(1, numPartitions=1).mapInArrow(generate_bundles, BUNDLE_SCHEMA)


def test_relay_memory_is_bounded_for_large_task_output(spark, monkeypatch):
    class MemoryLimitedShards(Shards):
        @staticmethod
        def _bundle(columns, group_size):
            if len(columns[0]) > 800:
                raise MemoryError(f"{len(columns[0])} tuples at once")
            return Shards._bundle(columns, group_size)

    def process_shard(shard, values):
        return pa.table({"shard": np.full(len(values), shard), "id": values})

    monkeypatch.setattr(sharding, "ROWS_PER_SHARD", 800)
    shards = MemoryLimitedShards(count=9, fan_out=8)
    bundles = _build_single_task_bundles(spark, shards, lambda values: values % 9)
    result_df = shards.apply(bundles, process_shard, "shard BIGINT, id BIGINT")
    assert collect_row_counts(result_df) == {(n % 9, n): 1 for n in range(6000)}


def test_skewed_shard_is_processed_in_full_size_chunks(spark, monkeypatch, configured):
    def process_chunk(shard, values):
        return pa.record_batch({"shard": [shard], "ids": [values]})

    monkeypatch.setattr(sharding, "ROWS_PER_SHARD", 800)
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    shards = Shards(count=4)
    bundles = _build_single_task_bundles(
        spark, shards, lambda values: np.full(len(values), 2)
    )
    actual = shards.apply_in_portions(
        bundles, process_chunk, "shard BIGINT, ids ARRAY<BIGINT>"
    ).collect()
    assert [(row.shard, len(row.ids)) for row in actual] == [(2, 800)] * 7 + [(2, 400)]
    assert sorted(n for row in actual for n in row.ids) == list(range(6000))


def test_relays_and_chunking_do_not_change_scores(spark, monkeypatch):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, *[(n, generate_prose(n)) for n in range(100, 160)]]
    )
    train_filter = F.col("doc_id") % 7 != 0
    baseline = collect_row_counts(train_and_score(docs, train_filter))
    monkeypatch.setattr(sharding, "ROWS_PER_SHARD", 300)
    monkeypatch.setattr(language_model, "shard_count", lambda *_: 8)
    monkeypatch.setattr(language_model, "Shards", partial(Shards, fan_out=3))
    assert collect_row_counts(train_and_score(docs, train_filter)) == baseline
