"""Consume a topic as part of a consumer group."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicmill.model import (
    COMMIT_SCHEMA,
    DEFAULT_GROUP,
    MESSAGE_ID,
    PARTITION_KEY,
    USER_SCHEMA,
)
from topicmill.operators.consumers import latest_positions
from topicmill.operators.decoding import decode_by_id, decode_keys
from topicmill.operators.joins import Lookup
from topicmill.operators.partitions import end_offsets, filter_from_offsets
from topicmill.sources.messages import MessageStore
from topicmill.sources.partitioned import BatchTable
from topicmill.sources.registry import Registry
from topicmill.sources.warehouse import Warehouse
from topicmill.streaming.ingest import encode_table_name_part
from topicmill.streaming.runner import Batch, stream_batches

DELIVERED_SCHEMA = f"topic STRING, partition INT, offset BIGINT, record_key STRING, {USER_SCHEMA}, error STRING"
_START_BATCH_ID = -1


def group_commits(
    warehouse: Warehouse, topic: str, group: str = DEFAULT_GROUP
) -> BatchTable:
    """Return the offset commit table for a group and topic, usable by the lag and delay reports."""
    table_name = (
        f"commits_{encode_table_name_part(group)}_in_{encode_table_name_part(topic)}"
    )
    return warehouse.batch_table(table_name).ensure(COMMIT_SCHEMA)


def consume(
    source: MessageStore,
    topic: str,
    registry: Registry,
    warehouse: Warehouse,
    handler: Callable[[Batch], object],
    group: str = DEFAULT_GROUP,
    *,
    earlier_commits: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Decode a group's unconsumed messages, pass them to ``handler``, then commit their offsets.

    Delivery is at-least-once: if the handler raises, the batch is redelivered on the next run.
    A group starts from the earliest offsets, or from its latest positions in ``earlier_commits``
    if provided on its first run. Positions beyond a partition's end offset are ignored.
    """
    commits = group_commits(warehouse, topic, group)
    if earlier_commits is not None and not (
        commits.has_batch(_START_BATCH_ID) or commits.has_batch(0)
    ):
        group_history = earlier_commits.filter(
            (F.col("group_id") == group) & (F.col("topic") == topic)
        )
        positions = latest_positions(group_history).join(
            end_offsets(source.read(topic)), list(PARTITION_KEY)
        )
        commits.write_batch(
            _as_commits(positions.filter("position <= end_offset"), group),
            _START_BATCH_ID,
        )

    start_offsets = _load_start_offsets(commits)

    def handle_and_commit(batch: Batch) -> None:
        unconsumed = (
            filter_from_offsets(batch.rows, start_offsets)
            if start_offsets
            else batch.rows
        )
        if not commits.has_batch(batch.number):
            decoded = decode_by_id(decode_keys(unconsumed, registry), registry)
            records = decoded.select(*MESSAGE_ID, "record_key", "record.*", "error")
            handler(Batch(records, batch.number))
        next_offsets = unconsumed.groupBy(*PARTITION_KEY).agg(
            (F.max("offset") + 1).alias("position")
        )
        commits.write_batch(_as_commits(next_offsets, group), batch.number)

    messages = source.stream(topic).select(*MESSAGE_ID, "key", "value")
    return stream_batches(messages, commits, handle_and_commit, every)


def _load_start_offsets(commits: BatchTable) -> Lookup | None:
    """Return the group's saved start offsets, or None if it started from the earliest offsets."""
    if not commits.has_batch(_START_BATCH_ID):
        return None
    initial_commits = commits.batch(_START_BATCH_ID)
    return Lookup.stored(
        initial_commits.selectExpr(*PARTITION_KEY, "committed_offset AS start_offset")
    )


def _as_commits(positions: DataFrame, group: str) -> DataFrame:
    return positions.select(
        F.lit(group).alias("group_id"),
        *PARTITION_KEY,
        F.col("position").alias("committed_offset"),
        F.current_timestamp().alias("committed_at"),
    )
