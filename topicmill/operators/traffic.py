"""Topic traffic summaries that keep shuffles small regardless of message volume."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicmill.functions.columns import HOUR, SECOND, to_micros, time_bucket, utc_day
from topicmill.operators.joins import join_lookup
from topicmill.sources.scratch import materialize_with_metrics

# 2^14 registers give a standard error of about 0.8% in at most 16 KB per sketch.
_SKETCH_BITS = 14
_KEY_BUCKETS = 4096


def estimate_distinct_users(records: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate distinct email addresses per topic, daily and over a trailing window.

    One HyperLogLog sketch is built per day; the trailing estimate unions the daily sketches.
    """
    daily_sketches = records.groupBy("topic", utc_day().alias("day")).agg(
        F.count("*").alias("messages"),
        F.hll_sketch_agg("address", _SKETCH_BITS).alias("sketch"),
    )
    day_window = Window.partitionBy("topic").orderBy(F.unix_date("day"))
    trailing_window = day_window.rangeBetween(1 - trailing_days, Window.currentRow)
    return daily_sketches.select(
        "topic",
        "day",
        "messages",
        F.hll_sketch_estimate("sketch").alias("day_users"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(trailing_window)).alias(
            "week_users"
        ),
    )


def size_percentiles(messages: DataFrame) -> DataFrame:
    """Return the minimum, maximum and percentiles of value sizes per topic.

    Quantile sketches from every task would have to be merged in one place. There are few distinct
    sizes, so a histogram is cheaper as well as exact.
    """
    sizes = messages.filter("value IS NOT NULL").selectExpr(
        "topic", "bigint(length(value)) AS size"
    )
    topic_window = Window.partitionBy("topic")
    cumulative_share = F.sum("count").over(topic_window.orderBy("size")) / F.sum(
        "count"
    ).over(topic_window)
    histogram = (
        sizes.groupBy("topic", "size").count().withColumn("share", cumulative_share)
    )
    return histogram.groupBy("topic").agg(
        F.sum("count").alias("messages"),
        F.min("size").alias("min_bytes"),
        *[
            F.min(F.when(F.col("share") >= percent / 100, F.col("size"))).alias(
                f"p{percent}_bytes"
            )
            for percent in (50, 95, 99)
        ],
        F.max("size").alias("max_bytes"),
    )


def find_idle_periods(
    messages: DataFrame, idle_threshold: timedelta = HOUR, as_of: datetime | None = None
) -> DataFrame:
    """Find each topic's idle periods, with the message count expected at its mean rate.

    A period that has not ended is ``ongoing`` and runs until ``as_of``, which defaults to the
    latest timestamp across all topics. No idle period fits inside a time bucket of length
    ``idle_threshold``, so only each bucket's first and last timestamps need to be sorted.
    """
    filtered = messages.filter(F.col("timestamp") <= as_of) if as_of else messages
    buckets = filtered.groupBy(
        "topic", time_bucket("timestamp", idle_threshold).alias("slot")
    ).agg(
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("silent_from"),
        F.count("*").alias("messages"),
    )
    buckets, metrics = materialize_with_metrics(
        buckets, newest=F.max(F.unix_micros("silent_from"))
    )
    end_time = (
        F.lit(as_of)
        if as_of
        else F.timestamp_micros(F.lit(metrics["newest"]).cast("bigint"))
    )

    topic_window = Window.partitionBy("topic")
    resumed_at = F.lead("first_at").over(topic_window.orderBy("slot"))
    idle_micros = F.unix_micros(F.coalesce(resumed_at, end_time)) - F.unix_micros(
        "silent_from"
    )
    earliest_at = F.min("first_at").over(topic_window)
    latest_at = F.max("silent_from").over(topic_window)
    rate = F.try_divide(
        F.sum("messages").over(topic_window),
        F.unix_micros(latest_at) - F.unix_micros(earliest_at),
    )
    return buckets.select(
        "topic",
        "silent_from",
        F.coalesce(resumed_at, end_time).alias("silent_until"),
        (idle_micros / to_micros(SECOND)).alias("silent_s"),
        (idle_micros * rate).alias("expected_messages"),
        resumed_at.isNull().alias("ongoing"),
    ).filter(F.col("silent_s") > idle_threshold.total_seconds())


def find_hot_keys(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find keys that account for at least ``min_share`` of their topic's keyed messages.

    Most keys occur once, so grouping by key would shuffle all of them. The first scan counts hash
    buckets instead. A key can only be hot if its bucket is, so the second scan counts only keys in
    hot buckets. No hot key is missed and the counts are exact.
    """
    keyed = messages.filter("key IS NOT NULL").select(
        "topic", "key", F.pmod(F.xxhash64("key"), F.lit(_KEY_BUCKETS)).alias("bucket")
    )
    is_hot = F.col("count") / F.col("topic_messages") >= min_share
    hot_buckets = (
        keyed.groupBy("topic", "bucket")
        .count()
        .withColumn("topic_messages", F.sum("count").over(Window.partitionBy("topic")))
        .filter(is_hot)
        .drop("count")
    )
    candidates = join_lookup(keyed, hot_buckets, ["topic", "bucket"])
    key_counts = candidates.groupBy("topic", "key", "topic_messages").count()
    return key_counts.filter(is_hot).selectExpr(
        "topic", "hex(key) AS key_hex", "topic_messages", "count AS estimated_messages"
    )
