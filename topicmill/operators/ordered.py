"""Ordered window operations on groups that are too large for a single task.

A window sorts each group in a single task, and one partition or key may hold a third of all
messages. These operators split each group into ordered ranges. Each range is scanned independently,
and only one summary row per range enters the window over the whole group.

The ranges are *blocks* when arithmetic on the sort key bounds their size, as it does for offsets,
and otherwise *slices*, whose boundaries come from sampling.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.session import shuffle_partitions
from topicmill.sources.scratch import materialize

OFFSET_BLOCK_BITS = 16


class RunningAggregate(NamedTuple):
    """A column, its aggregate function, and a function to merge two nullable partial results."""

    column: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(column: Column | str) -> RunningAggregate:
    return RunningAggregate(
        column, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def running_min(column: Column | str) -> RunningAggregate:
    return RunningAggregate(column, F.min, F.least)


def running_max(column: Column | str) -> RunningAggregate:
    return RunningAggregate(column, F.max, F.greatest)


def offset_block(offset: Column | str = "offset") -> Column:
    """Return the block ID. Offsets are unique per partition, capping a block at 65,536 messages."""
    return F.shiftright(offset, OFFSET_BLOCK_BITS)


def with_preceding(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over preceding rows with the same ``keys``, excluding the current row.

    Rows are ordered by ``block``, ascending, and then by ``order``. Keys and blocks must not be
    null. Rows are shuffled only once: the join with the block summaries reuses their partitioning.
    """
    with_block = df.withColumn("_block", block)
    block_keys = [*keys, "_block"]
    frame = (Window.unboundedPreceding, -1)
    block_window = Window.partitionBy(*block_keys).orderBy(*order).rowsBetween(*frame)
    group_window = Window.partitionBy(*keys).orderBy("_block").rowsBetween(*frame)

    block_totals = with_block.groupBy(*block_keys).agg(
        *[agg.aggregate(agg.column).alias(name) for name, agg in aggs.items()]
    )
    preceding_totals = block_totals.select(
        *block_keys,
        *[
            agg.aggregate(name).over(group_window).alias(f"_{name}")
            for name, agg in aggs.items()
        ],
    )
    partials = with_block.withColumns(
        {
            name: agg.aggregate(agg.column).over(block_window)
            for name, agg in aggs.items()
        }
    )
    return partials.join(preceding_totals, block_keys, "left").select(
        *df.columns,
        *[
            agg.combine(F.col(name), F.col(f"_{name}")).alias(name)
            for name, agg in aggs.items()
        ],
    )


def with_range_slices(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition by ``order`` into even slices, one per task, and add the ID as ``slice``.

    Boundaries are resampled on each evaluation, so materialize derived results before reusing them.
    """
    num_slices = shuffle_partitions(df.sparkSession)
    # Windows do not know that each slice is already in one partition, and hash partitioning would
    # cause some slices to collide. Repartitioning by ID keeps the tasks balanced.
    return (
        df.repartitionByRange(num_slices, *order)
        .withColumn("slice", F.spark_partition_id())
        .repartitionById(num_slices, "slice")
    )


def with_next_flagged(df: DataFrame, order: Sequence[str], flag: str) -> DataFrame:
    """Return the unflagged rows, each with ``next``: the next flagged row, or null if none follows.

    ``next`` is a struct of the ``order`` columns. Putting a join key first in the order and
    comparing it afterwards gives an as-of join that is not skewed by hot keys or ties.
    """
    desc_window = Window.partitionBy("slice").orderBy(*map(F.desc, order))
    running_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    flagged = F.when(F.col(flag), F.struct(*order))
    with_next = with_range_slices(df, order).withColumns(
        {
            "next": F.last(flagged, ignorenulls=True).over(running_window),
            "opens_slice": F.lead("slice").over(desc_window).isNull(),
        }
    )
    partials = materialize(with_next.filter(~F.col(flag) | F.col("opens_slice")))

    # This window has one row per shuffle partition, regardless of data size.
    later_slices = Window.orderBy(F.desc("slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    fallbacks = partials.filter("opens_slice").select(
        "slice", F.min("next").over(later_slices)
    )
    joined = partials.filter(~F.col(flag)).join(
        F.broadcast(fallbacks.toDF("slice", "beyond")), "slice"
    )
    return joined.select(*df.columns, F.coalesce("next", "beyond").alias("next"))
