import random
from collections import Counter
from dataclasses import replace
from math import comb

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import collect_row_counts, make_df
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_prose,
)
from topicmill.llm.dedup import clustering
from topicmill.llm.dedup.components import connected_components
from topicmill.llm.dedup.lines import LINE_SIMILARITY, drop_duplicate_lines
from topicmill.llm.dedup.near import (
    NEAR_DUPLICATE_SIMILARITY,
    drop_near_duplicates,
    find_near_duplicates,
)
from topicmill.llm.dedup.neighbourhoods import assign_neighbourhoods
from topicmill.llm.dedup.tiles import link_tiles


def _expected_near_duplicates(texts, threshold=0.8):
    shingle_sets = {
        doc_id: plain.shingles(plain.words(text), 5) for doc_id, text in texts.items()
    }
    component_ids = plain.find_components(shingle_sets, threshold)
    return Counter(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
        )
        for doc_id in texts
    )


def test_find_near_duplicates_handles_edge_cases(spark):
    expected_for_edge_case_ids = Counter(
        [(None, 116, None, True), (None, 116, 20, False), (20, 116, 20, True)]
        + [(21, 116, 21, True)] * 3
        + [(22, 116, 22, True)] * 2
    )
    assert (
        collect_row_counts(find_near_duplicates(documents(spark, EDGE_CASE_ROWS)))
        == _expected_near_duplicates(EDGE_CASE_TEXTS) + expected_for_edge_case_ids
    )


def test_drop_near_duplicates_keeps_one_original_row_per_component(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ID_ROWS,
            (30, replace_random_words(generate_prose("shared"), 1, 0)),
        ],
    )
    row_counts = collect_row_counts(drop_near_duplicates(docs))
    assert row_counts < collect_row_counts(docs)
    assert Counter(row[0] for row in row_counts.elements()) == {
        None: 1,
        20: 1,
        21: 1,
        22: 2,
    }


def test_matching_is_transitive_and_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(400)]
    texts = {0: words[:104], 1: words[:89], 2: words[200:304], 3: words[200:288]}
    texts |= {10 + n: [f"c{n * 5 + i}" for i in range(104)] for n in range(30)}
    texts = {doc_id: " ".join(text) for doc_id, text in texts.items()}
    actual = collect_row_counts(
        find_near_duplicates(
            documents(spark, texts.items()),
            replace(NEAR_DUPLICATE_SIMILARITY, threshold=0.85),
        )
    )
    assert actual == _expected_near_duplicates(texts, 0.85)
    assert {doc_id for doc_id, *_, is_kept in actual if is_kept} == {0, 2, 3, 10}


def test_large_group_near_threshold_is_split_without_losing_matches(
    spark, monkeypatch, without_broadcasts
):
    tile_sizes = []

    def spy_link_tiles(members, similarity):
        tile_sizes.append(
            members.groupBy("tile").count().agg(F.max("count")).first()[0]
        )
        return link_tiles(members, similarity)

    monkeypatch.setattr(clustering, "BLOCK_TEXTS", 12)
    monkeypatch.setattr(clustering, "link_tiles", spy_link_tiles)
    texts = {
        n: replace_random_words(generate_prose("hot"), 1 + n % 3, n) for n in range(240)
    }
    texts |= {n: replace_random_words(texts[n - 240], 1, n) for n in range(240, 270)}
    texts |= {
        n: generate_prose(n, 40) + " " + generate_prose("footer", 70)
        for n in range(270, 330)
    }
    expected = _expected_near_duplicates(texts)
    assert 100 < sum(is_kept for *_, is_kept in expected) < 250
    assert (
        collect_row_counts(find_near_duplicates(documents(spark, texts.items(), 8)))
        == expected
    )
    assert len(tile_sizes) == 4 and max(tile_sizes) < 50


@pytest.mark.parametrize(
    "similarity", [replace(NEAR_DUPLICATE_SIMILARITY, threshold=0.85), LINE_SIMILARITY]
)
def test_similar_texts_are_assigned_to_same_neighbourhood(spark, similarity):
    rng = random.Random(5)
    texts = [
        f"{generate_prose('form', rng.randrange(60))} {replace_random_words(generate_prose(n % 40, 20 + n % 23), n % 2, n)}"
        for n in range(600)
    ]
    texts += [" ".join(f"w{n}" for n in range(length)) for length in (104, 89, 5, 1)]
    texts += ["abcdefghijklmnopq", "abcdefghijklmno", "", None]
    tokenize = (
        plain.words if similarity is not LINE_SIMILARITY else lambda text: text or ""
    )
    shingle_sets = {
        n: plain.shingles(tokenize(t), similarity.shingles.width)
        for n, t in enumerate(texts)
    }
    duplicate_to_root = {
        node: root
        for node, root in plain.find_components(
            shingle_sets, similarity.threshold
        ).items()
        if node != root
    }
    nodes = make_df(spark, enumerate(texts), "node BIGINT, text STRING")
    neighbourhoods = dict(
        assign_neighbourhoods(nodes, similarity)
        .select("node", "neighbourhood")
        .collect()
    )
    assert len(duplicate_to_root) > 5 and len(neighbourhoods) < len(texts)
    assert all(
        neighbourhoods[node] == neighbourhoods[root]
        for node, root in duplicate_to_root.items()
    )


def test_splitting_reduces_block_pairs_for_shared_passages_and_variants(
    spark, monkeypatch
):
    tile_row_counts = []
    original_split = clustering._ComponentLinker._without_crowds

    def spy_split(linker, members):
        tile_row_counts.append(
            clustering._build_block_pair_tiles(linker._with_components(members)).count()
        )
        split_df = original_split(linker, members)
        tile_row_counts.append(
            clustering._build_block_pair_tiles(
                linker._with_components(split_df)
            ).count()
        )
        return split_df

    monkeypatch.setattr(clustering, "BLOCK_TEXTS", 8)
    monkeypatch.setattr(clustering._ComponentLinker, "_without_crowds", spy_split)
    texts = {
        n: f"{generate_prose('passage', 120)} {generate_prose(n, 24)}"
        for n in range(400)
    }
    texts |= {
        n: replace_random_words(generate_prose("original"), 2 + n % 2, n)
        for n in range(400, 800)
    }
    texts |= {
        800: generate_prose("original"),
        801: replace_random_words(texts[0], 1, 0),
    }
    assert collect_row_counts(
        find_near_duplicates(documents(spark, texts.items()))
    ) == _expected_near_duplicates(texts)
    unsplit_count, split_count = tile_row_counts
    assert split_count < 2 * len(texts) and split_count < unsplit_count / 50


def test_minhash_agreement_approximates_jaccard_similarity():
    words = [f"w{n}" for n in range(1204)]
    texts = pa.array([" ".join(words[:1004]), " ".join(words[200:])])
    first, second = NEAR_DUPLICATE_SIMILARITY.signatures(
        *NEAR_DUPLICATE_SIMILARITY.shingles(texts)
    )
    assert np.mean(first == second) == pytest.approx(800 / 1200, abs=0.08)


@pytest.mark.parametrize("similarity", [NEAR_DUPLICATE_SIMILARITY, LINE_SIMILARITY])
def test_false_negative_rate_at_threshold_is_within_limit(similarity):
    t = similarity.threshold
    survival_probs = np.ones(1)
    for batch, min_matches in similarity.pruning_schedule:
        n = batch.stop - batch.start
        binomial = [comb(n, k) * t**k * (1 - t) ** (n - k) for k in range(n + 1)]
        survival_probs = np.convolve(survival_probs, binomial)
        survival_probs[:min_matches] = 0
    lsh_miss_prob = (1 - t**similarity.band_rows) ** similarity.bands
    assert 1 - survival_probs.sum() + lsh_miss_prob <= similarity.miss_probability


def test_dissimilar_candidates_are_pruned_by_signature():
    hash_count = NEAR_DUPLICATE_SIMILARITY.bands * NEAR_DUPLICATE_SIMILARITY.band_rows
    match_rates = np.repeat([1, 0.8, 0.5], [1, 500, 500])
    signatures = (
        np.random.default_rng(2).random((len(match_rates), hash_count))
        > match_rates[:, None]
    )
    assert NEAR_DUPLICATE_SIMILARITY.survivors(
        signatures, 0, np.arange(1, 1001)
    ).tolist() == list(range(1, 501))


def test_connected_components_merges_chains_and_stars_across_tasks(spark):
    chain = list(range(600))
    star = list(range(1000, 1400))
    random.Random(3).shuffle(star)
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        (-5, -4),
        (-4, -5),
    ]
    result_df = connected_components(
        make_df(spark, edges, "a BIGINT, b BIGINT"), links_per_task=200
    )
    assert collect_row_counts(result_df) == {
        (n, min(group)): 1 for group in (chain, star, (-5, -4)) for n in group
    }


def test_drop_duplicate_lines_keeps_one_line_per_cluster(spark, monkeypatch):
    monkeypatch.setattr(clustering, "BLOCK_TEXTS", 16)
    footer = generate_prose("footer", 48).replace("\n", " ")
    texts = {
        n: f"{generate_prose(n % 90, 24)}\n\n {replace_random_words(footer, n % 5, n)}\r\nok\n{generate_prose(-n, 24)}\n"
        for n in range(1, 120)
    }
    expected = plain.remove_duplicate_lines(texts)
    assert 20 < sum("new" in text for text in expected.values()) < 80
    assert collect_row_counts(
        drop_duplicate_lines(documents(spark, texts.items()))
    ) == {
        (doc_id, text, 6, 5 - text.count("\n")): 1 for doc_id, text in expected.items()
    }


def test_drop_duplicate_lines_handles_edge_cases(spark):
    repetitive_row = (11, "again\n" * 50_000)
    result_df = drop_duplicate_lines(
        documents(spark, [*EDGE_CASE_ROWS, repetitive_row])
    ).select("doc_id", "text")
    duplicate_rows = [(7, generate_prose("twin")), (None, generate_prose("shared"))]
    expected = [
        (doc_id, "" if (doc_id, text) in duplicate_rows else text or "")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_row_counts(result_df) == Counter([*expected, (11, "again\n")])


def test_line_comparison_trims_whitespace_and_replaces_invalid_utf8(spark):
    # The invalid UTF-8 bytes are synthetic test data.
    texts = [b"ok\n \t\r", b" ok\nok \n\tok\nok\t\n\rok\nok\r\no k\n \t\r"]
    texts += [b"a\xff", b"a\xfe \nb"]
    docs = make_df(spark, enumerate(texts), "doc_id BIGINT, text BINARY")
    result_df = drop_duplicate_lines(docs.selectExpr("doc_id", "string(text) AS text"))
    expected = [(0, "ok\n \t\r", 2, 0), (1, "o k\n \t\r", 8, 6)]
    expected += [(2, "a\ufffd", 1, 0), (3, "b", 2, 1)]
    assert collect_row_counts(result_df) == Counter(expected)
