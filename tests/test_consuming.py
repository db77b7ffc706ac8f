import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import ANN, BO, NEW_YEAR, collect_row_counts, make_df, make_message
from tests.failures import SimulatedCrash, delete_last_commit
from topicmill.model import COMMIT_SCHEMA, MAIN_TOPIC
from topicmill.operators.consumers import compute_consumer_lag
from topicmill.streaming.consuming import consume, group_commits


@pytest.fixture
def run(feed, registry, warehouse):
    """Provide a helper that consumes available messages and returns (partition, offset) pairs."""

    def run_consumer(group_id="g", **options):
        consumed = []

        def handler(batch):
            consumed.extend(
                map(tuple, batch.rows.select("partition", "offset").collect())
            )

        consume(
            feed, MAIN_TOPIC, registry, warehouse, handler, group_id, **options
        ).awaitTermination()
        return sorted(consumed)

    return run_consumer


def test_consumer_groups_start_at_earliest_offset_and_resume_independently(
    feed, warehouse, run
):
    feed.send(make_message(5, ANN))
    assert run() == [(0, 5)]
    delete_last_commit(group_commits(warehouse, MAIN_TOPIC, "g").checkpoint)
    assert run() == []
    feed.send(make_message(6, BO))
    assert run("other") == [(0, 5), (0, 6)]
    assert run() == [(0, 6)]


def test_failed_batch_is_not_committed_and_is_redelivered(
    feed, registry, warehouse, run
):
    def failing_handler(batch):
        raise SimulatedCrash

    commits = group_commits(warehouse, MAIN_TOPIC, "g")
    with pytest.raises(StreamingQueryException):
        feed.send(make_message(0, ANN))
        consume(
            feed, MAIN_TOPIC, registry, warehouse, failing_handler, "g"
        ).awaitTermination()
    assert commits.read().isEmpty()
    assert run() == [(0, 0)]
    lag_df = compute_consumer_lag(feed.send(make_message(4, BO)).read(), commits.read())
    assert collect_row_counts(lag_df.select("position", "unread")) == {(1, 1): 1}


def test_starts_from_committed_offsets_unless_past_end_offset(spark, feed, run):
    feed.send(
        *[make_message(offset, ANN, partition=p) for p in range(4) for offset in (1, 3)]
    )
    positions = [("g", 0, 2), ("g", 1, 4), ("g", 2, 5), ("someone else", 3, 4)]
    rows = [
        (group_id, MAIN_TOPIC, p, offset, NEW_YEAR) for group_id, p, offset in positions
    ]
    commits_df = make_df(spark, rows, COMMIT_SCHEMA)
    assert run(earlier_commits=commits_df) == [(0, 3), (2, 1), (2, 3), (3, 1), (3, 3)]
    feed.send(make_message(4, BO, partition=2), make_message(9, BO, partition=2))
    assert run(earlier_commits=commits_df) == [(2, 4), (2, 9)]
