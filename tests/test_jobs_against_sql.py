"""Compare each built-in job that has a SQL equivalent against that query's result."""

import pytest

from tests.builders import write_tables
from tests.comparing import assert_same_result, run_sql
from topicmill.cli import get_builtin_jobs
from topicmill.operators import joins
from topicmill.plans.equivalent_sql import equivalent_sql, list_jobs_with_sql

JOBS = get_builtin_jobs()


@pytest.mark.parametrize("job", list_jobs_with_sql())
def test_matches_sql_on_sample_tables(spark, sample_dir, job):
    assert_same_result(
        JOBS[job](spark, sample_dir), run_sql(sample_dir, equivalent_sql(job))
    )


@pytest.mark.parametrize("job", list_jobs_with_sql())
def test_matches_sql_on_edge_cases_with_large_table_plans(
    spark, awkward_dir, configured, monkeypatch, job
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxPartitionBytes": "32k",
        }
    )
    expected = run_sql(awkward_dir, equivalent_sql(job))
    assert expected.num_rows > 0
    assert_same_result(JOBS[job](spark, awkward_dir), expected)


@pytest.mark.parametrize("job", JOBS)
def test_row_count_on_empty_tables(spark, tmp_path, job):
    expected_counts = {
        "create_table": 3,
        "table_profile": 3,
        "compact_table": 1,
        "ingest_all_topics": 4,
        "schema_version_impact": 9,
    }
    assert len(
        JOBS[job](spark, write_tables(tmp_path)).collect()
    ) == expected_counts.get(job, 0)
