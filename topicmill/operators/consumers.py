"""Consumer group metrics: lag, redeliveries and processing delay.

A range join on offset would pair every commit with every message in its partition. Instead, commits
and messages are unioned and ordered by offset, and running aggregates are computed block by block.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.functions.columns import (
    DAY,
    HOUR,
    SECOND,
    to_micros,
    time_bucket,
    utc_day,
)
from topicmill.model import MESSAGE_ID, PARTITION_KEY
from topicmill.operators.joins import broadcast_if_small, join_lookup
from topicmill.operators.ordered import (
    RunningAggregate,
    offset_block,
    running_max,
    running_min,
    running_sum,
    with_preceding,
)
from topicmill.operators.partitions import end_offsets, offset_at_time
from topicmill.sources.scratch import materialize

CONSUMER_KEY = ("group_id", *PARTITION_KEY)
_RUN_BITS = 7


def latest_positions(commits: DataFrame) -> DataFrame:
    """Return each group's latest committed ``position`` per partition; ties use the highest offset."""
    latest_offset = F.max(F.struct("committed_at", "committed_offset"))[
        "committed_offset"
    ]
    return commits.groupBy(*CONSUMER_KEY).agg(latest_offset.alias("position"))


def count_remaining_messages(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Count the messages at or after each distinct topic, partition and offset in ``positions``.

    Returns the count as ``remaining`` and the earliest timestamp as ``oldest_at``. Offset buckets
    that contain no position are pre-aggregated to one row before the shuffle.
    """
    target_offsets = positions.select(*MESSAGE_ID)
    bucket_start = F.shiftleft(F.shiftright("offset", _RUN_BITS), _RUN_BITS)
    target_buckets = target_offsets.select(
        *PARTITION_KEY, bucket_start.alias("run"), F.lit(True).alias("cut")
    ).distinct()
    combined = (
        messages.withColumn("run", bucket_start)
        .join(broadcast_if_small(target_buckets), [*PARTITION_KEY, "run"], "left")
        .selectExpr(*PARTITION_KEY, "if(cut, offset, run) AS offset", "timestamp")
        .unionByName(target_offsets, allowMissingColumns=True)
    )
    offset_stats = combined.groupBy(*MESSAGE_ID).agg(
        F.count("timestamp").alias("messages"),
        F.min("timestamp").alias("at"),
        F.bool_or(F.isnull("timestamp")).alias("marked"),
    )
    running_stats = with_preceding(
        materialize(offset_stats),
        PARTITION_KEY,
        -offset_block(),
        [F.desc("offset")],
        later=running_sum("messages"),
        later_at=running_min("at"),
    )
    return running_stats.filter("marked").selectExpr(
        *MESSAGE_ID, "messages + later AS remaining", "least(at, later_at) AS oldest_at"
    )


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each group's unread count and oldest unread timestamp per partition of its topics.

    A group with no position, or one past the partition's end, starts from the earliest offset.
    """
    resume_offsets = materialize(_resume_offsets(end_offsets(messages), commits))
    unread_counts = count_remaining_messages(
        messages, resume_offsets.filter("offset IS NOT NULL")
    )
    return resume_offsets.join(unread_counts, list(MESSAGE_ID), "left").selectExpr(
        *CONSUMER_KEY,
        "position",
        "end_offset",
        "coalesce(remaining, 0) AS unread",
        "oldest_at AS oldest_unread_at",
        "coalesce(position < first_offset, false) AS expired",
    )


def compute_retention_losses(
    messages: DataFrame, commits: DataFrame, cutoff: datetime
) -> DataFrame:
    """Count the unread messages each group would lose if partitions were truncated before ``cutoff``."""
    bounds = end_offsets(messages, offset_at_time(cutoff))
    resume_offsets = materialize(
        _resume_offsets(bounds, commits).filter("offset IS NOT NULL")
    )
    target_offsets = resume_offsets.selectExpr(
        *CONSUMER_KEY, "stack(2, offset, true, start_offset, false) (offset, own)"
    )
    remaining_counts = join_lookup(
        target_offsets, count_remaining_messages(messages, target_offsets), MESSAGE_ID
    )
    unread_counts = remaining_counts.groupBy(*CONSUMER_KEY).agg(
        F.expr("sum(if(own, remaining, 0)) AS unread"),
        F.expr("sum(if(own, 0, remaining)) AS kept"),
    )
    return unread_counts.groupBy("group_id", "topic").agg(
        F.expr("sum(unread) AS unread"),
        F.expr("sum(greatest(unread - kept, 0)) AS lost"),
        F.expr("count_if(unread > kept) AS partitions_hit"),
    )


def find_rewinds(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Find commits that rewound a group's offset, and count the redelivered messages."""
    # Commits with the same timestamp are ordered by offset, so only the lowest can be a rewind.
    commits_by_time = commits.groupBy(
        *CONSUMER_KEY, F.col("committed_at").alias("rewound_at")
    ).agg(
        F.min("committed_offset").alias("to_offset"),
        F.max("committed_offset").alias("highest"),
    )
    with_previous = with_preceding(
        commits_by_time,
        CONSUMER_KEY,
        time_bucket("rewound_at", HOUR),
        ["rewound_at"],
        previous=running_max(F.struct("rewound_at", "highest")),
    )
    rewind_commits = with_previous.filter("to_offset < previous.highest").selectExpr(
        *CONSUMER_KEY, "rewound_at", "previous.highest AS from_offset", "to_offset"
    )
    rewinds = materialize(rewind_commits)
    # Redelivered = messages remaining from the new position minus those remaining from the old one.
    endpoints = rewinds.selectExpr(
        "*", "stack(2, to_offset, 1, from_offset, -1) AS (offset, sign)"
    )
    remaining_counts = join_lookup(
        endpoints, count_remaining_messages(messages, endpoints), MESSAGE_ID
    )
    return remaining_counts.groupBy(*rewinds.columns).agg(
        F.expr("sum(sign * remaining) AS redelivered")
    )


def daily_delay(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the delay from each message to its first covering commit, per group, topic and day.

    Commits past a partition's end are ignored. A message timestamped after its commit has delay 0.
    """
    commits_with_bounds = join_lookup(commits, end_offsets(messages), PARTITION_KEY)
    valid_commits = commits_with_bounds.filter(
        "committed_offset BETWEEN 1 AND end_offset"
    )
    # An idle group keeps committing the same offset, so keep only the earliest commit.
    first_committed_at = F.min("committed_at").alias("committed_at")
    last_consumed_offset = (F.col("committed_offset") - 1).alias("offset")
    first_commits = materialize(
        valid_commits.groupBy(*CONSUMER_KEY, last_consumed_offset).agg(
            first_committed_at
        )
    )
    intervals = materialize(
        _aggregate_commit_intervals(
            messages, first_commits.groupBy(*MESSAGE_ID).agg(first_committed_at)
        )
    )
    group_intervals = join_lookup(
        intervals, commits.select("group_id", "topic").distinct(), ["topic"]
    )
    combined = group_intervals.unionByName(first_commits, allowMissingColumns=True)
    with_handled_at = _aggregate_covering_commits(
        combined, CONSUMER_KEY, handled_at=running_min("committed_at")
    ).filter("messages > 0")

    micros_since_day_start = F.unix_micros("handled_at") - F.unix_date("day") * F.lit(
        to_micros(DAY)
    )
    total_delay = micros_since_day_start.cast("double") * F.col("messages") - F.col(
        "total"
    )
    max_delay = micros_since_day_start - F.col("earliest")
    handled_count = F.sum(F.when(F.isnotnull("handled_at"), F.col("messages")))
    return with_handled_at.groupBy("group_id", "topic", "day").agg(
        F.zeroifnull(handled_count).alias("handled"),
        (F.sum("messages") - F.zeroifnull(handled_count)).alias("pending"),
        (F.sum(_clamp_to_zero(total_delay)) / handled_count / to_micros(SECOND)).alias(
            "mean_delay_s"
        ),
        (F.max(_clamp_to_zero(max_delay)) / to_micros(SECOND)).alias("max_delay_s"),
    )


def _resume_offsets(bounds: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the offset bounds, position and resume ``offset`` for each group and partition."""
    assignments = commits.select("group_id", "topic").distinct().join(bounds, "topic")
    can_resume = F.col("position") <= F.col("end_offset")
    resume_offset = F.when(can_resume, F.col("position")).otherwise(
        F.col("first_offset")
    )
    with_positions = assignments.join(
        latest_positions(commits), list(CONSUMER_KEY), "full"
    )
    return with_positions.withColumn("offset", resume_offset)


def _clamp_to_zero(delay: Column) -> Column:
    return F.when(delay < 0, 0).otherwise(delay)


def _aggregate_commit_intervals(
    messages: DataFrame, first_commits: DataFrame
) -> DataFrame:
    """Aggregate each day's messages between consecutive committed offsets across all groups.

    Every group commits such an interval as a whole, so messages are scanned once for any number of
    groups. ``earliest`` and ``total`` are the min and sum of their times of day in microseconds.
    Messages timestamped after a covering commit stay separate, as their delay may be clamped to 0.
    Every row keeps the offset of one of its messages, so no offset block can overflow.
    """
    combined = messages.select(*MESSAGE_ID, "timestamp").unionByName(
        first_commits, allowMissingColumns=True
    )
    with_next_commit = _aggregate_covering_commits(
        combined,
        PARTITION_KEY,
        next_pass=running_min(F.when(F.isnotnull("committed_at"), F.col("offset"))),
        first_passed_at=running_min("committed_at"),
    )
    time_of_day = F.pmod(F.unix_micros("timestamp"), F.lit(to_micros(DAY)))
    grouped = with_next_commit.filter("timestamp IS NOT NULL").groupBy(
        *PARTITION_KEY,
        "next_pass",
        utc_day().alias("day"),
        F.when(F.col("timestamp") > F.col("first_passed_at"), F.col("timestamp")).alias(
            "ahead"
        ),
    )
    return grouped.agg(
        F.max("offset").alias("offset"),
        F.count("*").alias("messages"),
        F.min(time_of_day).alias("earliest"),
        F.sum(time_of_day.cast("double")).alias("total"),
    ).drop("next_pass", "ahead")


def _aggregate_covering_commits(
    axis: DataFrame, keys: tuple[str, ...], **aggregates: RunningAggregate
) -> DataFrame:
    """Aggregate over the commits that cover each row: those at or above its offset."""
    sort_order = [F.desc("offset"), F.asc_nulls_last("committed_at")]
    return with_preceding(axis, keys, -offset_block(), sort_order, **aggregates)
