"""Monitoring jobs for topics and consumer groups."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from topicmill.model import MAIN_TOPIC, SIGNUP_TOPIC
from topicmill.operators import consumers, partitions, traffic
from topicmill.operators.decoding import decode_records_with_address
from topicmill.operators.forecast import forecast_week
from topicmill.plans.workspace import Workspace
from topicmill.sources.inputs import Inputs
from topicmill.sources.warehouse import Warehouse
from topicmill.streaming.bursts import track_bursts
from topicmill.streaming.forwarding import track_forwarding
from topicmill.streaming.monitoring import track_error_rates, track_throughput

REPLAY_TIME = datetime(2024, 1, 15, tzinfo=UTC)
RETENTION_START = datetime(2024, 1, 22, tzinfo=UTC)
FORECAST_START = datetime(2024, 1, 22, tzinfo=UTC)


def partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize offsets, timestamps, bytes, keys and skew for each partition."""
    return partitions.summarize_partitions(_messages(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in each partition, which may indicate message loss."""
    return partitions.find_gaps(_messages(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lateness of out-of-order messages to help choose a watermark delay."""
    return partitions.lateness(_messages(spark, data_dir))


def replay_start_offsets(
    spark: SparkSession, data_dir: str, *, start_time: datetime = REPLAY_TIME
) -> DataFrame:
    """Return the starting offsets and size of a replay from ``start_time``."""
    return partitions.summarize_replay(_messages(spark, data_dir), start_time)


def keys_in_several_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that span multiple partitions and therefore have no ordering guarantee."""
    return partitions.find_multi_partition_keys(_messages(spark, data_dir))


def topic_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find past and ongoing idle periods of over an hour, with the expected traffic for each."""
    return traffic.find_idle_periods(_messages(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and age of unconsumed messages per consumer group and partition."""
    return consumers.compute_consumer_lag(
        _messages(spark, data_dir), Inputs(spark, data_dir).commits()
    )


def retention_losses(
    spark: SparkSession, data_dir: str, *, retention_start: datetime = RETENTION_START
) -> DataFrame:
    """Count the unconsumed messages each group would lose with a shorter retention period."""
    commits = Inputs(spark, data_dir).commits()
    return consumers.compute_retention_losses(
        _messages(spark, data_dir), commits, retention_start
    )


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consumer group offset rewinds and count the redelivered messages."""
    return consumers.find_rewinds(
        _messages(spark, data_dir), Inputs(spark, data_dir).commits()
    )


def consume_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report publish-to-commit latency per consumer group for each day's messages."""
    return consumers.daily_delay(
        _messages(spark, data_dir), Inputs(spark, data_dir).commits()
    )


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day distinct users per topic."""
    registry = Inputs(spark, data_dir).registry()
    records = decode_records_with_address(
        _messages(spark, data_dir), registry, ["email"]
    )
    return traffic.estimate_distinct_users(records)


def approx_message_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate message size percentiles per topic, for sizing batches and files."""
    return traffic.size_percentiles(_messages(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys, which account for at least 1% of a topic and cause partition skew."""
    return traffic.find_hot_keys(_messages(spark, data_dir))


def forecast_topic_volume(
    spark: SparkSession, data_dir: str, *, start: datetime = FORECAST_START
) -> DataFrame:
    """Forecast a week of hourly counts per topic, to size ingestion and schedule compactions."""
    return forecast_week(_messages(spark, data_dir), start)


def stream_throughput(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Track hourly message and byte counts per topic with a streaming query."""
    workspace = Workspace(spark, data_dir, warehouse)
    table = workspace.batch_table("throughput")
    track_throughput(workspace.messages().stream(), table).awaitTermination()
    return table.read()


def stream_error_alerts(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Track sliding-window decode error rates per topic, which ingestion does not surface."""
    workspace = Workspace(spark, data_dir, warehouse)
    table = workspace.batch_table("error_rates")
    track_error_rates(
        workspace.messages().stream(), workspace.registry(), table
    ).awaitTermination()
    return table.read()


def stream_key_bursts(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Detect bursts of messages with the same key using a streaming query."""
    workspace = Workspace(spark, data_dir, warehouse)
    table = workspace.batch_table("bursts")
    track_bursts(workspace.messages().stream(), table).awaitTermination()
    return table.read()


def stream_cross_topic_match(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Match each signup to the message forwarding it to the main topic within an hour, if any."""
    workspace = Workspace(spark, data_dir, warehouse)
    table = workspace.batch_table("signup_matches")
    state_table = workspace.batch_table("signup_match_state")
    track_forwarding(
        workspace.messages(), SIGNUP_TOPIC, MAIN_TOPIC, table, state_table
    ).awaitTermination()
    return table.read()


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).messages().read()
