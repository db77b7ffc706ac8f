"""Topic partition reports: size, offset gaps, message ordering and consumer start offsets.

A partition may hold a third of all messages, so no operator here sorts one in a single task.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.functions.columns import DAY, HOUR, MINUTE, SECOND, byte_count, to_micros
from topicmill.model import MESSAGE_ID, PARTITION_KEY
from topicmill.operators.decoding import decode_per_topic
from topicmill.operators.joins import Lookup, join_lookup
from topicmill.operators.ordered import offset_block, running_max, with_preceding
from topicmill.sources.registry import SchemaVersion


def summarize_partitions(messages: DataFrame) -> DataFrame:
    """Return offset, time, byte and key statistics per partition, with skew from the topic mean."""
    per_key = messages.groupBy(*PARTITION_KEY, "key").agg(
        F.count("*").alias("sent"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("earliest_at"),
        F.max("timestamp").alias("latest_at"),
        F.sum(byte_count("value")).alias("value_bytes"),
    )
    per_partition = per_key.groupBy(*PARTITION_KEY).agg(
        F.sum("sent").alias("messages"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.min("earliest_at").alias("earliest_at"),
        F.max("latest_at").alias("latest_at"),
        F.sum("value_bytes").alias("value_bytes"),
        F.count("key").alias("distinct_keys"),
        F.max(F.when(F.isnull("key"), 0).otherwise(F.col("sent"))).alias(
            "top_key_messages"
        ),
    )
    topic_mean = F.avg("messages").over(Window.partitionBy("topic"))
    return per_partition.withColumn("skew", F.col("messages") / topic_mean)


def find_multi_partition_keys(messages: DataFrame) -> DataFrame:
    """Find keys that span multiple partitions of a topic and so have no ordering guarantee."""
    per_partition = (
        messages.filter("key IS NOT NULL").groupBy(*PARTITION_KEY, "key").count()
    )
    per_key = per_partition.groupBy("topic", "key").agg(
        F.count("*").alias("partitions"),
        F.sum("count").alias("messages"),
        (F.sum("count") - F.max("count")).alias("stray_messages"),
    )
    return per_key.filter("partitions > 1").selectExpr(
        "topic", "hex(key) AS key_hex", "partitions", "messages", "stray_messages"
    )


def end_offsets(messages: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each partition's ``first_offset`` and ``end_offset`` (the maximum offset plus 1).

    ``extra_aggs`` are additional aggregates to compute in the same scan.
    """
    return messages.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        *extra_aggs,
    )


def find_gaps(messages: DataFrame) -> DataFrame:
    """Find offset gaps between consecutive messages, with the timestamps before and after each."""
    with_block = messages.select(
        *MESSAGE_ID, "timestamp", offset_block().alias("block")
    )
    message_ranges = with_block.selectExpr(
        *PARTITION_KEY,
        "block",
        "offset low",
        "offset high",
        "timestamp low_at",
        "timestamp high_at",
    )
    block_ranges = with_block.groupBy(*PARTITION_KEY, "block").agg(
        F.min("offset").alias("low"),
        F.max("offset").alias("high"),
        F.min_by("timestamp", "offset").alias("low_at"),
        F.max_by("timestamp", "offset").alias("high_at"),
    )
    return _gaps_between(message_ranges, [*PARTITION_KEY, "block"]).union(
        _gaps_between(block_ranges, [*PARTITION_KEY])
    )


def lateness(messages: DataFrame) -> DataFrame:
    """Summarize how far messages lag behind the maximum preceding timestamp in their partition."""
    event_times = messages.select(*MESSAGE_ID, F.unix_micros("timestamp").alias("at"))
    with_max_time = with_preceding(
        event_times, PARTITION_KEY, offset_block(), ["offset"], newest=running_max("at")
    )
    delay_micros = F.greatest(F.col("newest") - F.col("at"), F.lit(0))
    return with_max_time.groupBy(*PARTITION_KEY).agg(
        F.count("*").alias("messages"),
        F.count_if(delay_micros > 0).alias("late"),
        F.count_if(delay_micros > to_micros(MINUTE)).alias("over_minute"),
        F.count_if(delay_micros > to_micros(HOUR)).alias("over_hour"),
        F.count_if(delay_micros > to_micros(DAY)).alias("over_day"),
        (F.max(delay_micros) / to_micros(SECOND)).alias("max_late_s"),
    )


def offset_at_time(timestamp: datetime) -> Column:
    """Build the ``start_offset`` aggregate: first offset at or after a time, else the end offset."""
    first_matching_offset = F.min(
        F.when(F.col("timestamp") >= timestamp, F.col("offset"))
    )
    return F.coalesce(first_matching_offset, F.max("offset") + 1).alias("start_offset")


def offsets_at_time(messages: DataFrame, timestamp: datetime) -> DataFrame:
    """Return each partition's ``start_offset`` for a consumer that seeks to ``timestamp``."""
    return messages.groupBy(*PARTITION_KEY).agg(offset_at_time(timestamp))


def filter_from_offsets(messages: DataFrame, start_offsets: Lookup) -> DataFrame:
    """Keep messages at or after ``start_offset``. Partitions without one are kept in full."""
    joined = start_offsets.join_to(messages, PARTITION_KEY, "left")
    return joined.filter("start_offset IS NULL OR offset >= start_offset").select(
        *messages.columns
    )


def summarize_replay(messages: DataFrame, start_time: datetime) -> DataFrame:
    """Return a replay's start offsets, volume and count of messages older than ``start_time``."""
    start_offsets = offsets_at_time(messages, start_time)
    is_replayed = F.col("offset") >= F.col("start_offset")
    joined = join_lookup(
        messages.withColumn("size", byte_count("value")), start_offsets, PARTITION_KEY
    )
    return joined.groupBy(*PARTITION_KEY, "start_offset").agg(
        F.count_if(is_replayed).alias("messages"),
        F.sum(F.when(is_replayed, F.col("size")).otherwise(0)).alias("value_bytes"),
        F.count_if(is_replayed & (F.col("timestamp") < start_time)).alias(
            "older_messages"
        ),
    )


def strict_reader_halts(
    messages: DataFrame, versions: Mapping[str, SchemaVersion]
) -> DataFrame:
    """Return each partition's first corrupt offset and the backlog it causes for a strict reader.

    The first scan decodes values; the second reads only offsets.
    """
    offsets = messages.filter(F.col("topic").isin(list(versions))).select(*MESSAGE_ID)
    joined = join_lookup(
        offsets, _first_corrupt(messages, versions), PARTITION_KEY, "left"
    )
    blocked_count = F.count_if(F.col("offset") >= F.col("halt_offset"))
    return joined.groupBy(*PARTITION_KEY, "halt_offset").agg(
        (F.count("*") - blocked_count).alias("passed"),
        blocked_count.alias("blocked"),
        F.zeroifnull(F.max("corrupt")).alias("corrupt"),
    )


def before_first_corrupt(
    messages: DataFrame, versions: Mapping[str, SchemaVersion]
) -> DataFrame:
    """Return each partition's messages before the first corrupt value halts a strict reader."""
    joined = join_lookup(
        messages, _first_corrupt(messages, versions), PARTITION_KEY, "left"
    )
    return joined.filter("halt_offset IS NULL OR offset < halt_offset").select(
        *messages.columns
    )


def _first_corrupt(
    messages: DataFrame, versions: Mapping[str, SchemaVersion]
) -> DataFrame:
    decoded = decode_per_topic(messages, versions, fields=[])
    corrupt = decoded.filter("value IS NOT NULL AND record IS NULL")
    return corrupt.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("halt_offset"), F.count("*").alias("corrupt")
    )


def _gaps_between(offset_ranges: DataFrame, partition_columns: list[str]) -> DataFrame:
    window = Window.partitionBy(*partition_columns).orderBy("low")
    previous_high = F.lag("high").over(window)
    return offset_ranges.select(
        *PARTITION_KEY,
        (previous_high + 1).alias("gap_start"),
        (F.col("low") - 1).alias("gap_end"),
        (F.col("low") - previous_high - 1).alias("missing"),
        F.lag("high_at").over(window).alias("before_at"),
        F.col("low_at").alias("after_at"),
    ).filter("missing > 0")
