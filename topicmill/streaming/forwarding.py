"""Check that each message in one topic is forwarded to another within an hour.

A stream-stream join would need a watermark, which drops late messages, and would produce every
pair of a hot key's messages within the hour. Instead, processed messages are kept in a state
table, and each source message is matched only to its first forwarded message.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicmill.functions.columns import HOUR, to_micros
from topicmill.operators.joins import filter_by_batch_keys
from topicmill.operators.ordered import with_next_flagged
from topicmill.sources.messages import MessageStore
from topicmill.sources.partitioned import BatchTable
from topicmill.streaming.merging import MergeRule, stream_merge
from topicmill.streaming.runner import Batch, make_sorted_layout, read_stream_for_table
from topicmill.streaming.spans import overlaps_any_span, compute_time_spans

MAX_FORWARDING_DELAY = HOUR

# A later batch can only replace a match with an earlier one, and min ignores nulls (no match yet).
FORWARDING_MERGE_RULE = MergeRule(
    stored="partition INT, offset BIGINT, "
    "follower STRUCT<sent_us BIGINT, partition INT, offset BIGINT>",
    keys=("offset", "partition"),
    merged_by={"follower": "min"},
    shown=(
        "partition",
        "offset",
        "follower.partition AS matched_partition",
        "follower.offset AS matched_offset",
        "timestamp_micros(follower.sent_us) AS matched_at",
    ),
)


def track_forwarding(
    source: MessageStore,
    source_topic: str,
    target_topic: str,
    table: BatchTable,
    state_table: BatchTable,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a row per ``source_topic`` message with its first ``target_topic`` match, if any.

    A match has the same key and is up to an hour later. ``state_table`` stores processed messages.
    """
    messages = read_stream_for_table(table, source, source_topic, target_topic)
    events = messages.filter("key IS NOT NULL AND value IS NOT NULL").select(
        "key",
        F.unix_micros("timestamp").alias("sent_us"),
        "partition",
        "offset",
        (F.col("topic") == target_topic).alias("forwarded"),
    )
    state_table.ensure(events.schema)

    def update_state_and_match(batch: Batch) -> DataFrame:
        state_table.fold(batch.number, make_sorted_layout("sent_us"))
        state_table.write_batch(*batch)
        new_events = state_table.batch(batch.number)
        if batch.number == 0:
            return find_first_forwarded_matches(new_events)
        in_span = overlaps_any_span(
            compute_time_spans(new_events, "sent_us", MAX_FORWARDING_DELAY),
            "sent_us",
            "sent_us",
        )
        candidates = filter_by_batch_keys(
            state_table.stored(before=batch.number).filter(in_span), new_events, ["key"]
        )
        return find_first_forwarded_matches(new_events.unionByName(candidates))

    return stream_merge(
        events, table, FORWARDING_MERGE_RULE, update_state_and_match, every
    )


def find_first_forwarded_matches(events: DataFrame) -> DataFrame:
    """Return each source message's first ``forwarded`` match by key within the deadline, or null."""
    # Source messages sort before forwarded messages with the same timestamp, so those can match.
    sort_columns = ["key", "sent_us", "forwarded", "partition", "offset"]
    match_condition = f"next.key = key AND next.sent_us - sent_us <= {to_micros(MAX_FORWARDING_DELAY)}"
    return with_next_flagged(events, sort_columns, "forwarded").selectExpr(
        "partition",
        "offset",
        f"if({match_condition}, struct(next.sent_us, next.partition, next.offset), NULL) AS follower",
    )
