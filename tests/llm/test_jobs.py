"""Tests for the built-in corpus jobs and the corpus pipeline."""

import re
import zlib
from collections import Counter
from importlib.resources import files

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.builders import make_arrow_table, collect_row_counts
from tests.comparing import assert_same_result
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from topicmill.llm import queries
from topicmill.llm.__main__ import main
from topicmill.sources.scratch import materialize


def _read_column(data_dir, table, column):
    return pq.read_table(f"{data_dir}/{table}.parquet")[column].to_pylist()


def _run_sql(data_dir, filename):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return pa.table(
            connection.sql((files("topicmill.llm") / "sql" / filename).read_text())
        )


def test_exact_duplicates_match_sql(spark, sample_dir):
    expected = _run_sql(sample_dir, "exact_duplicates.sql")
    assert_same_result(queries.exact_duplicates(spark, sample_dir), expected)


def test_cli_runs_token_counts_job(spark, sample_dir, tmp_path, configured, tokenizer):
    configured({"spark.sql.session.timeZone": "UTC"})
    main(["token_counts", sample_dir, str(tmp_path / "counts")])
    ids, texts = (
        _read_column(sample_dir, "documents", name) for name in ("doc_id", "text")
    )
    counts = map(len, tokenizer(queries.COUNTING_TOKENIZER).encode_batch_fast(texts))
    expected = [
        (doc_id, len(text.encode()), n, n > 512)
        for doc_id, text, n in zip(ids, texts, counts)
    ]
    assert collect_row_counts(spark.read.parquet(str(tmp_path / "counts"))) == Counter(
        expected
    )


def test_near_duplicates_match_sql(spark, labelled_dir):
    expected = _run_sql(labelled_dir, "near_duplicates.sql")
    assert_same_result(queries.near_duplicates(spark, labelled_dir), expected)


def test_unigram_scores_match_sql_and_trigrams_score_higher_on_held_out_docs(
    spark, labelled_dir
):
    scores = materialize(queries.language_model_scores(spark, labelled_dir))
    assert_same_result(
        scores.drop("score"), _run_sql(labelled_dir, "unigram_scores.sql")
    )
    assert (
        scores.where("held_out").selectExpr("avg(int(score > base_score))").first()[0]
        > 0.9
    )


@pytest.mark.parametrize("job", [queries.benchmark_leaks, queries.personal_data])
def test_cleaning_plans_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, monkeypatch, capsys, job
):
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: df.explain() or original_write(df))
    )
    job(spark, sample_dir).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


@pytest.mark.parametrize("job", [*queries.JOBS, corpus_pipeline.run])
def test_jobs_return_no_rows_for_empty_tables(spark, tmp_path, job):
    schemas = {
        "documents": "doc_id BIGINT, text STRING",
        "labels": "doc_id BIGINT, quality INT, toxic INT",
        "benchmark": "item_id BIGINT, text STRING",
    }
    for name, schema in schemas.items():
        pq.write_table(make_arrow_table([], schema), tmp_path / f"{name}.parquet")
    assert job(spark, str(tmp_path)).collect() == []


def test_pipeline_output_matches_python_reference(spark, labelled_dir, tokenizer):
    texts = dict(
        zip(
            *(
                _read_column(labelled_dir, "documents", name)
                for name in ("doc_id", "text")
            )
        )
    )
    scores = queries.quality_scores(spark, labelled_dir).collect()
    high_quality_ids = sorted(row.doc_id for row in scores if row.predicted)
    exact_deduped_ids = {texts[doc_id]: doc_id for doc_id in high_quality_ids}.values()
    shingle_sets = {
        doc_id: plain.shingles(plain.words(texts[doc_id]), 5)
        for doc_id in exact_deduped_ids
    }
    near_deduped_ids = set(plain.find_components(shingle_sets, 0.8).values())
    benchmark_items = [
        " ".join(plain.words(item))
        for item in _read_column(labelled_dir, "benchmark", "text")
    ]
    decontaminated_ids = [
        doc_id
        for doc_id in near_deduped_ids
        if not any(map(" ".join(plain.words(texts[doc_id])).count, benchmark_items))
    ]
    assert (
        len(texts)
        > len(high_quality_ids)
        > len(exact_deduped_ids)
        > len(near_deduped_ids)
        > len(decontaminated_ids)
        > len(texts) / 2
    )

    encode = tokenizer(queries.PACKING_TOKENIZER).encode
    expected = Counter()
    for doc_id in decontaminated_ids:
        token_ids = np.array(
            [*encode(texts[doc_id], add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(token_ids), 4096):
            expected[doc_id, start, zlib.crc32(token_ids[start : start + 4096])] += 1
    packed_df = corpus_pipeline.run(spark, labelled_dir)
    assert (
        collect_row_counts(packed_df.select("doc_id", "start", "ids_crc32")) == expected
    )
    sequence_count, token_count = packed_df.selectExpr(
        "count(DISTINCT sequence_id)", "sum(length)"
    ).first()
    assert sequence_count <= token_count / 4096 + 2


def test_pipeline_stages_handle_edge_cases_and_preserve_schema(spark, labelled_dir):
    docs = input_df = documents(spark, EDGE_CASE_ROWS)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, labelled_dir))
        assert docs.dtypes == input_df.dtypes
    row_counts = collect_row_counts(docs)
    assert row_counts < collect_row_counts(input_df) and set(row_counts.values()) == {1}
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, labelled_dir).where(
        "piece = 0"
    )
    assert collect_row_counts(packed_df.select("doc_id")) == collect_row_counts(
        docs.select("doc_id")
    )
