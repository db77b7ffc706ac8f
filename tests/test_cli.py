import json

import pytest

from tests.builders import (
    ANN,
    Feed,
    collect_row_counts,
    make_message,
    encode_value,
    write_tables,
)
from topicmill.cli import main
from topicmill.model import MAIN_TOPIC, USER_FIELDS

REQUESTS = [
    (1, MAIN_TOPIC, None, json.dumps(dict(zip(USER_FIELDS, ANN)))),
    (2, MAIN_TOPIC, None, "{"),
]


@pytest.fixture
def keep_session(spark, configured):
    """Restore the shared Spark session state that CLI commands modify."""
    configured({"spark.sql.session.timeZone": "UTC"})
    yield
    spark.catalog.setCurrentDatabase("default")


def test_json_to_sql_pipeline_end_to_end(spark, tmp_path, capsys, keep_session):
    write_tables(tmp_path, send_requests=REQUESTS)
    warehouse_args = ["--warehouse", f"{tmp_path}/lake", "--database", "by_commands"]
    common_args = [*warehouse_args, "--schemas", f"{tmp_path}/schema_versions.parquet"]
    requests_path = f"{tmp_path}/send_requests.parquet"
    store_path = f"{tmp_path}/messages"

    assert main(["create-table", *warehouse_args]) == 0
    assert main(["create-table", *warehouse_args]) == 1
    assert "already exists" in capsys.readouterr().err
    for command in (
        ["publish", *common_args, "--requests", requests_path, "--store", store_path],
        ["ingest", *common_args, "--source", store_path],
        [
            "consume",
            *common_args,
            "--source",
            store_path,
            "--lines",
            f"{tmp_path}/lines",
        ],
        ["load-json", *warehouse_args, "--lines", f"{tmp_path}/lines"],
        ["compact", *warehouse_args],
        [
            "removable",
            *warehouse_args,
            "--days",
            "0",
            "--output",
            f"{tmp_path}/removable",
        ],
        [
            "sql",
            *warehouse_args,
            "--output",
            f"{tmp_path}/result",
            "SELECT * FROM users",
        ],
    ):
        assert main(command) == 0
    assert "files_after=1" in capsys.readouterr().out
    assert collect_row_counts(spark.read.parquet(f"{tmp_path}/result")) == {ANN: 2}
    assert spark.read.parquet(f"{tmp_path}/removable").count() == 2


def test_streaming_publish_and_ingest_commands(spark, tmp_path, capsys, keep_session):
    write_tables(tmp_path, send_requests=REQUESTS)
    warehouse_args = ["--warehouse", f"{tmp_path}/lake", "--database", "variants"]
    common_args = [*warehouse_args, "--schemas", f"{tmp_path}/schema_versions.parquet"]
    requests_path = f"{tmp_path}/send_requests.parquet"
    store_path = f"{tmp_path}/messages"
    for command in (
        *[
            [
                "publish-stream",
                *common_args,
                "--requests",
                requests_path,
                "--store",
                store_path,
            ]
        ]
        * 2,
        ["ingest-logged", *common_args, "--source", store_path, "--table", "a"],
        ["ingest-readable", *common_args, "--source", store_path, "--table", "b"],
        ["retry", *common_args, "--table", "b"],
    ):
        assert main(command) == 0
    assert "moved 0 messages" in capsys.readouterr().out
    assert (
        collect_row_counts(spark.table("variants.a"))
        == collect_row_counts(spark.table("variants.b"))
        == {ANN: 1}
    )
    assert collect_row_counts(spark.table("variants.a_log").select("rows_written")) == {
        (1,): 1
    }


def test_publish_lines_generates_message_keys(spark, tmp_path, keep_session):
    write_tables(tmp_path)
    valid_json, malformed_json = (request[-1] for request in REQUESTS)
    (tmp_path / "users.jsonl").write_text(
        f"{valid_json}\n\n{malformed_json}\n{valid_json}\n"
    )
    warehouse_args = ["--warehouse", f"{tmp_path}/lake", "--database", "from_lines"]
    schema_args = ["--schemas", f"{tmp_path}/schema_versions.parquet"]
    io_args = ["--lines", f"{tmp_path}/users.jsonl", "--store", f"{tmp_path}/messages"]
    assert main(["publish-lines", *warehouse_args, *schema_args, *io_args]) == 0
    published_df = spark.read.parquet(f"{tmp_path}/messages")
    assert collect_row_counts(published_df.select("topic", "value")) == {
        (MAIN_TOPIC, encode_value(ANN, 258)): 2
    }
    assert len(collect_row_counts(published_df.select("key"))) == 2
    assert collect_row_counts(
        spark.table("from_lines.rejected_requests").select("record_value")
    ) == {(malformed_json,): 1}


def test_lists_and_runs_builtin_jobs(sample_dir, capsys, keep_session):
    assert main(["jobs"]) == 0 and "consumer_lag" in capsys.readouterr().out
    assert (
        main(["run", "preview", sample_dir]) == 0
        and "firstName" in capsys.readouterr().out
    )
    assert main(["run", "no_such_job", sample_dir]) == 1


def test_job_accepts_only_supported_settings(sample_dir, capsys, keep_session):
    assert (
        main(["run", "table_incremental_read", sample_dir, "--set", "start=2030-01-01"])
        == 0
    )
    assert "@" not in capsys.readouterr().out
    assert main(["run", "preview", sample_dir, "--set", "start=2030-01-01"]) == 1


def test_job_with_persistent_warehouse_resumes_from_checkpoint(
    spark, tmp_path, keep_session
):
    feed = Feed(spark, tmp_path / "topic_messages.parquet")
    warehouse_args = ["--into", f"{tmp_path}/lake", "--database", "lasting"]
    for offset in range(2):
        feed.send(make_message(offset, ANN))
        assert main(["run", "stream_throughput", str(tmp_path), *warehouse_args]) == 0
    assert collect_row_counts(spark.table("lasting.throughput").select("messages")) == {
        (2,): 1
    }
