"""Maintain windowed counts per topic in a table.

Messages are counted however late they arrive, so a watermark could never safely evict a window
from Spark's state store. Since counts are additive, each batch appends partial counts and the
table sums them. The query is therefore stateless, which avoids unbounded state growth and a state
checkpoint per shuffle partition in every batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicmill.functions.columns import byte_count
from topicmill.operators.decoding import decode_by_id
from topicmill.sources.partitioned import BatchTable
from topicmill.sources.registry import Registry
from topicmill.streaming.merging import MergeRule, stream_merge
from topicmill.streaming.runner import Batch

THROUGHPUT_MERGE_RULE = MergeRule(
    stored="topic STRING, hour_start TIMESTAMP, messages BIGINT, null_values BIGINT, "
    "value_bytes BIGINT, max_value_bytes BIGINT",
    keys=("topic", "hour_start"),
    merged_by={
        "messages": "sum",
        "null_values": "sum",
        "value_bytes": "sum",
        "max_value_bytes": "max",
    },
    shown=("*",),
)

ERROR_RATE_MERGE_RULE = MergeRule(
    stored="topic STRING, window_start TIMESTAMP, messages BIGINT, unreadable BIGINT",
    keys=("topic", "window_start"),
    merged_by={"messages": "sum", "unreadable": "sum"},
    shown=(
        "*",
        "unreadable / messages AS error_rate",
        "unreadable >= 3 AND unreadable * 5 >= messages AS alert",
    ),
)


def track_throughput(
    messages: DataFrame, table: BatchTable, every: str | None = None
) -> StreamingQuery:
    """Count messages and bytes per topic in one-hour tumbling windows."""

    def aggregate_hourly(batch: Batch) -> DataFrame:
        hour_start = F.window("timestamp", "1 hour")["start"].alias("hour_start")
        return batch.rows.groupBy("topic", hour_start).agg(
            F.count("*").alias("messages"),
            F.count_if(F.isnull("value")).alias("null_values"),
            F.sum(byte_count("value")).alias("value_bytes"),
            F.max(byte_count("value")).alias("max_value_bytes"),
        )

    projected = messages.select("topic", "timestamp", "value")
    return stream_merge(
        projected, table, THROUGHPUT_MERGE_RULE, aggregate_hourly, every
    )


def track_error_rates(
    messages: DataFrame, registry: Registry, table: BatchTable, every: str | None = None
) -> StreamingQuery:
    """Count decode failures in one-hour windows that slide every 15 minutes.

    A window's ``alert`` is set if at least three, and at least 20%, of its non-null values fail.
    """

    def aggregate_sliding_windows(batch: Batch) -> DataFrame:
        # Pre-aggregate by 15-minute bucket so that totals, not messages, expand into four windows.
        bucket_start = F.window("timestamp", "15 minutes")["start"].alias("quarter")
        bucket_counts = batch.rows.groupBy("topic", bucket_start).agg(
            F.count("*").alias("messages"), F.count_if("unreadable").alias("unreadable")
        )
        window_start = F.window("quarter", "1 hour", "15 minutes")["start"]
        return bucket_counts.withColumn("window_start", window_start).drop("quarter")

    decoded = decode_by_id(messages.filter("value IS NOT NULL"), registry, fields=[])
    outcomes = decoded.select(
        "topic", "timestamp", F.isnull("record").alias("unreadable")
    )
    return stream_merge(
        outcomes, table, ERROR_RATE_MERGE_RULE, aggregate_sliding_windows, every
    )
