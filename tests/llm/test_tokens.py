import json
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import collect_row_counts, make_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose
from topicmill.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from topicmill.llm.tokens import words
from topicmill.llm.tokens.bin_packing import DualFeasibleFunction, best_fit_decreasing
from topicmill.llm.tokens.counts import (
    prefix_counts,
    tokens_in_prefix,
    total_tokens,
    truncate_to_budget,
)
from topicmill.llm.tokens.packing import assemble_sequences, split_into_pieces, pack


def _generate_token_boundary_texts(count):
    """Generate random texts from fragments that exercise token boundaries."""
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0 　'.,!<|1é李😀İΣ́",
        "  ",
        "\n\n",
        "aaa",
        "===",
    ]
    fragments += [
        "'s",
        "'re",
        "'ll",
        "'v",
        "the",
        " The",
        "ing",
        "2024",
        "<|endoftext|>",
        "<|end",
    ]
    rng = random.Random(4)
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(count)]


def test_prefix_counts_match_tokenizer(spark, tokenizer):
    encode = tokenizer(COUNTING_TOKENIZER).encode_batch_fast
    texts = [
        *_generate_token_boundary_texts(2500),
        generate_prose(1, 60),
        "internationalisation " * 3,
        "a" * 70,
        " " * 40,
    ]
    actual = prefix_counts(
        documents(spark, enumerate(texts)), COUNTING_TOKENIZER
    ).collect()
    assert len(actual) == len(texts)
    for _, text, counts in actual:
        assert counts == list(
            map(len, encode([text[: n + 1] for n in range(len(text))]))
        ), text


def test_budget_truncation_and_prefix_lookup_use_stored_counts(spark, tokenizer):
    def count_tokens(text):
        return len(encode(text))

    encode = tokenizer(COUNTING_TOKENIZER).encode
    texts = ["", "😀", " internationalisation matters", generate_prose(2, 30)]
    counts_df = prefix_counts(documents(spark, enumerate(texts)), COUNTING_TOKENIZER)
    counts_df = counts_df.withColumn("budget", F.explode(F.lit([0, 1, 2, 9, 999])))
    result_df = counts_df.select(
        "text", "budget", truncate_to_budget(F.col("budget")), tokens_in_prefix(7)
    )
    for text, budget, prefix, prefix_token_count in result_df.collect():
        prefixes_within_budget = [
            text[:n] for n in range(len(text) + 1) if count_tokens(text[:n]) <= budget
        ]
        assert (prefix, prefix_token_count) == (
            prefixes_within_budget[-1],
            count_tokens(text[:7]),
        )


def test_token_counts_handle_edge_cases(spark, tokenizer):
    encode = tokenizer(COUNTING_TOKENIZER).encode
    result_df = prefix_counts(documents(spark, EDGE_CASE_ROWS), COUNTING_TOKENIZER)
    expected = Counter(
        (doc_id, len(encode(text or ""))) for doc_id, text in EDGE_CASE_ROWS
    )
    assert collect_row_counts(result_df.select("doc_id", total_tokens())) == expected


def test_unsupported_tokenizers_fail_fast(spark, tokenizer, tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        prefix_counts(documents(spark, []), PACKING_TOKENIZER)
    config = json.loads(tokenizer(COUNTING_TOKENIZER).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="independently"):
        split_into_pieces(documents(spark, []), str(tmp_path / "spaced.json"), 8, 1)


def test_word_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(words, "_REMEMBERED_BYTES", 2000)
    word_cache = words.WordCache(
        lambda uncached_words: [list(word.encode()) for word in uncached_words]
    )
    for seed in range(5):
        texts = [generate_prose(seed), "", generate_prose(0)]
        assert word_cache(pa.array(texts)).to_pylist() == [
            list(text.encode()) for text in texts
        ]


def test_packed_sequences_preserve_tokens_for_edge_cases(spark, tokenizer):
    capacity = 256
    encode = tokenizer(PACKING_TOKENIZER).encode
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(_generate_token_boundary_texts(2500), start=100),
    ]
    expected = Counter()
    for doc_id, text in rows:
        token_ids = (*encode(text or "", add_special_tokens=False).ids, 1)
        expected.update(
            (doc_id, token_ids[start : start + capacity])
            for start in range(0, len(token_ids), capacity)
        )

    pieces = split_into_pieces(
        documents(spark, rows), PACKING_TOKENIZER, capacity, end_id=1
    )
    actual = Counter()
    for _, token_ids, doc_ids, offsets in assemble_sequences(
        pack(pieces, capacity)
    ).collect():
        assert len(token_ids) <= capacity and offsets[0] == 0
        ends = [*offsets[1:], len(token_ids)]
        actual.update(
            (doc_id, tuple(token_ids[start:end]))
            for doc_id, start, end in zip(doc_ids, offsets, ends)
        )
    assert actual == expected


def _bin_count_lower_bound(lengths, capacity):
    histogram = np.unique(lengths, return_counts=True)
    return DualFeasibleFunction.strongest(*histogram, capacity).bound(lengths)


def _optimal_bin_count(lengths, capacity):
    @cache
    def min_bins(remaining, loads):
        if not remaining:
            return len(loads)
        options = [(*loads, remaining[0])]
        options += [
            (*loads[:i], load + remaining[0], *loads[i + 1 :])
            for i, load in enumerate(loads)
        ]
        return min(
            min_bins(remaining[1:], tuple(sorted(o)))
            for o in options
            if max(o) <= capacity
        )

    return min_bins(tuple(lengths), ())


@given(st.integers(1, 30), st.lists(st.integers(0, 999), max_size=8))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(capacity, raw_lengths):
    lengths = np.array(raw_lengths, np.int64) % capacity + 1
    bin_ids, _ = best_fit_decreasing(lengths, capacity)
    assert (
        _bin_count_lower_bound(lengths, capacity)
        <= _optimal_bin_count(lengths, capacity)
        <= len(set(bin_ids))
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert _bin_count_lower_bound(np.array([34] * 30), 100) == 15
    assert _bin_count_lower_bound(np.array([60] * 10 + [45] * 10), 100) == 15


def test_exchanging_pieces_between_partitions_reduces_sequence_count(spark):
    lengths = [70, 30, 60, 40] * 150
    pieces = make_df(spark, enumerate(lengths), "offset BIGINT, length INT")

    def count_sequences(max_exchanges):
        packed_rows = pack(
            pieces, 100, partition_pieces=40, max_exchanges=max_exchanges
        ).collect()
        assert sorted(row.length for row in packed_rows) == sorted(lengths)
        assert all(
            row.partition_bound <= row.partition_sequences for row in packed_rows
        )
        sequence_lengths = defaultdict(int)
        for row in sorted(packed_rows, key=lambda row: row.offset):
            assert row.offset == sequence_lengths[row.sequence_id] <= 100 - row.length
            sequence_lengths[row.sequence_id] += row.length
        return len(sequence_lengths)

    assert count_sequences(4) - 300 < (count_sequences(0) - 300) / 2


@pytest.mark.parametrize("length", [None, -1, 101])
def test_pack_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length"):
        pack(make_df(spark, [(5,), (length,)], "length INT"), 100)
