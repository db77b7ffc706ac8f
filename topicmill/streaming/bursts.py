"""Detect bursts of messages with the same key, such as retry storms and looping senders.

An arbitrarily late message can extend a burst or merge two, so bursts are never finalized. Spark's
session windows would have to keep them all in state and emit them in every batch. Instead, every
burst, however short, is stored in the table. Each micro-batch reads the stored bursts close in time
to its messages and writes a delta: the new bursts, plus retractions (sign -1) of those replaced.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicmill.functions.columns import byte_count, to_micros, time_bucket
from topicmill.operators.joins import filter_by_batch_keys
from topicmill.sources.partitioned import BatchTable
from topicmill.streaming.merging import MergeRule, stream_merge
from topicmill.streaming.runner import Batch
from topicmill.streaming.spans import overlaps_any_span, compute_time_spans

MAX_GAP = timedelta(minutes=5)
MIN_MESSAGES = 3

# Including the counts in the merge keys enables predicate pushdown on them, so readers skip the
# many bursts below MIN_MESSAGES without merging them.
BURSTS = MergeRule(
    stored="topic STRING, key BINARY, first_us BIGINT, last_us BIGINT, "
    "messages BIGINT, value_bytes BIGINT, sign BIGINT",
    keys=("topic", "key", "first_us", "last_us", "messages", "value_bytes"),
    merged_by={"sign": "sum"},
    shown=(
        "topic",
        "hex(key) AS key_hex",
        "timestamp_micros(first_us) AS first_at",
        "timestamp_micros(last_us) AS last_at",
        "messages",
        "value_bytes",
    ),
    shown_if=f"messages >= {MIN_MESSAGES} AND sign > 0",
    kept_if="sign != 0",
    sorted_by="last_us",
)
_SENDER_KEY = ["key", "topic"]


def track_bursts(
    messages: DataFrame, table: BatchTable, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of bursts: three or more messages per key with no gap over five minutes."""

    def compute_changes(batch: Batch) -> DataFrame:
        # Messages in one MAX_GAP-wide time bucket always share a burst. Pre-aggregating by bucket
        # leaves at most 288 rows per day to sort, even for a hot key.
        buckets = _combine_parts(batch.rows)
        if batch.number == 0:
            return _with_sign(_merge_bursts(buckets), 1)
        spans = compute_time_spans(batch.rows, "first_us", MAX_GAP)
        candidates = table.stored(before=batch.number).filter(
            overlaps_any_span(spans, "first_us", "last_us")
        )
        old_bursts = BURSTS.merge(
            filter_by_batch_keys(candidates, batch.rows, _SENDER_KEY)
        ).drop("sign")
        new_bursts = _merge_bursts(buckets.unionByName(old_bursts))
        return _with_sign(new_bursts, 1).unionByName(_with_sign(old_bursts, -1))

    message_intervals = messages.filter("key IS NOT NULL").select(
        *_SENDER_KEY,
        time_bucket("timestamp", MAX_GAP).alias("part"),
        F.unix_micros("timestamp").alias("first_us"),
        F.unix_micros("timestamp").alias("last_us"),
        F.lit(1).alias("messages"),
        byte_count("value").alias("value_bytes"),
    )
    return stream_merge(
        message_intervals, table, BURSTS, compute_changes, trigger_interval
    )


def _merge_bursts(intervals: DataFrame) -> DataFrame:
    """Merge each sender's intervals that overlap or are at most ``MAX_GAP`` apart."""
    window = Window.partitionBy(*_SENDER_KEY).orderBy("first_us", "last_us")
    prev_max_end = F.max("last_us").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "starts_anew", F.col("first_us") - prev_max_end > to_micros(MAX_GAP)
    )
    return _combine_parts(
        flagged.withColumn("part", F.count_if("starts_anew").over(window))
    )


def _combine_parts(intervals: DataFrame) -> DataFrame:
    aggregated = intervals.groupBy(*_SENDER_KEY, "part").agg(
        F.min("first_us").alias("first_us"),
        F.max("last_us").alias("last_us"),
        F.sum("messages").alias("messages"),
        F.sum("value_bytes").alias("value_bytes"),
    )
    return aggregated.drop("part")


def _with_sign(bursts: DataFrame, sign: int) -> DataFrame:
    return bursts.withColumn("sign", F.lit(sign).cast("bigint"))
