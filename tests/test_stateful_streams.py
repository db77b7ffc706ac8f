"""Stateful streams match their equivalent SQL regardless of batching, ordering and restarts."""

import pyarrow.parquet as pq
import pytest

from tests.builders import ANN, Message, collect_row_counts, make_df, make_message
from tests.comparing import assert_same_result, run_sql
from tests.failures import delete_last_commit
from topicmill.model import MAIN_TOPIC, SIGNUP_TOPIC
from topicmill.plans.equivalent_sql import equivalent_sql
from topicmill.sources import partitioned
from topicmill.sources.inputs import Inputs
from topicmill.streaming import current_state
from topicmill.streaming.bursts import track_bursts
from topicmill.streaming.deduplication import ingest_deduplicated
from topicmill.streaming.enrichment import enrich_from_signups
from topicmill.streaming.forwarding import track_forwarding
from topicmill.streaming.merging import MergeRule
from topicmill.streaming.monitoring import track_error_rates, track_throughput

JOBS = (
    "upsert_users_by_email",
    "latest_record_per_key",
    "stream_new_users",
    "stream_dedup_ingest",
    "stream_throughput",
    "stream_error_alerts",
    "stream_key_bursts",
    "stream_cross_topic_match",
    "stream_enrich_users",
)


def _start_stream_job(job, feed, registry, inputs, warehouse):
    table = warehouse.batch_table()
    main_stream = feed.stream(MAIN_TOPIC)
    match job:
        case "upsert_users_by_email":
            current_state.seed_current_users(table, inputs.users())
            return current_state.upsert_users(main_stream, registry, table)
        case "latest_record_per_key":
            return current_state.track_keys(main_stream, registry, table)
        case "stream_new_users":
            return current_state.track_new_users(
                main_stream, registry, inputs.users, table
            )
        case "stream_dedup_ingest":
            return ingest_deduplicated(feed, MAIN_TOPIC, registry, table)
        case "stream_throughput":
            return track_throughput(feed.stream(), table)
        case "stream_error_alerts":
            return track_error_rates(feed.stream(), registry, table)
        case "stream_key_bursts":
            return track_bursts(feed.stream(), table)
        case "stream_cross_topic_match":
            seen_table = warehouse.batch_table("seen")
            return track_forwarding(feed, SIGNUP_TOPIC, MAIN_TOPIC, table, seen_table)
        case "stream_enrich_users":
            return enrich_from_signups(
                main_stream, inputs.messages().read(SIGNUP_TOPIC), registry, table
            )


@pytest.mark.parametrize("job", JOBS)
def test_matches_sql_after_out_of_order_batches_and_crash(
    spark, warehouse, registry, feed, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr(partitioned, "BATCHES_PER_FOLD", 2)
    rows = pq.read_table(f"{awkward_dir}/topic_messages.parquet").to_pylist()
    messages = [Message(*row.values()) for row in rows]
    inputs = Inputs(spark, awkward_dir)
    for batch_index in range(3):
        feed.send(*messages[batch_index::4])
    _start_stream_job(job, feed, registry, inputs, warehouse).awaitTermination()
    delete_last_commit(warehouse.batch_table().checkpoint)
    _start_stream_job(
        job, feed.send(*messages[3::4]), registry, inputs, warehouse
    ).awaitTermination()
    assert_same_result(
        warehouse.batch_table().read(), run_sql(awkward_dir, equivalent_sql(job))
    )


def test_late_message_merges_two_bursts_across_restart(warehouse, feed):
    def send_and_get_burst_sizes(*seconds):
        feed.send(*[make_message(0, ANN, second=second) for second in seconds])
        track_bursts(feed.stream(), warehouse.batch_table()).awaitTermination()
        return sorted(row.messages for row in warehouse.batch_table().read().collect())

    assert send_and_get_burst_sizes(-600, -300, 0, 600, 900, 1200.000001) == [3]
    assert send_and_get_burst_sizes(300) == [6]
    assert send_and_get_burst_sizes() == [6]


def test_cross_topic_join_matches_at_one_hour_boundary(warehouse, feed):
    feed.send(
        make_message(0, ANN, "a", topic=SIGNUP_TOPIC),
        make_message(1, ANN, "b", second=3600),
    )
    feed.send(make_message(2, ANN, "a", second=3600)).send(
        make_message(3, ANN, "b", topic=SIGNUP_TOPIC)
    )
    table = warehouse.batch_table()
    seen_table = warehouse.batch_table("seen")
    track_forwarding(
        feed, SIGNUP_TOPIC, MAIN_TOPIC, table, seen_table
    ).awaitTermination()
    assert collect_row_counts(table.read().select("offset", "matched_offset")) == {
        (0, 2): 1,
        (3, 1): 1,
    }


def test_fold_merges_changes_and_preserves_seed_batch(spark, warehouse, monkeypatch):
    monkeypatch.setattr(partitioned, "BATCHES_PER_FOLD", 3)
    rule = MergeRule("k BIGINT, n BIGINT", ("k",), {"n": "sum"}, ("k", "n"))
    table = rule.prepare(warehouse.batch_table())
    table.write_batch(spark.range(20_000).selectExpr("id AS k", "1L AS n"), -1)
    for batch_id in range(3):
        table.write_batch(make_df(spark, [(7, 10)], rule.stored), batch_id)
    table.fold(3, rule.folded)
    assert collect_row_counts(table.stored().filter("k = 7")) == {(7, 1): 1, (7, 30): 1}
    assert collect_row_counts(table.read().filter("n > 1")) == {(7, 31): 1}
