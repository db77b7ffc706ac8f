"""Build each address's name history as validity intervals (SCD Type 2).

One address may account for a third of all messages, possibly all with the same timestamp, so
partitioning by address or time risks skew. Records are instead range-partitioned into even slices.
Each slice is processed independently, then the few versions at slice boundaries are merged.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicmill.model import EVENT_ORDER
from topicmill.operators.ordered import with_range_slices
from topicmill.sources.scratch import materialize


def name_history(records: DataFrame) -> DataFrame:
    """Return one row per address and version, given records with an address and message position.

    A version starts at an address's first message and at every name change, and is valid until
    the next version starts.
    """
    runs = materialize(_runs_in_slices(records))
    # Safe to broadcast: the boundaries have one row per shuffle partition, regardless of data size.
    versioned = runs.join(
        F.broadcast(_slice_boundaries(runs.filter("cut"))), "slice"
    ).selectExpr(
        "address",
        "run + if(address = head.address, shift, 0) AS version",
        "name.*",
        "valid_from",
        "coalesce(valid_to, if(address = next.address, next.valid_from, NULL)) AS valid_to",
        "messages",
        "slice",
        "cut",
    )
    merged = (
        versioned.filter("cut")
        .groupBy("address", "version", "firstName", "lastName")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "slice").alias("valid_to"),
            F.sum("messages").alias("messages"),
        )
    )
    return versioned.filter("NOT cut").select(*merged.columns).union(merged)


def _runs_in_slices(records: DataFrame) -> DataFrame:
    """Find runs of consecutive records with the same name, numbered from 1 per slice and address.

    ``cut`` flags the first and last run of each slice, which may span a slice boundary.
    """
    events = records.select(
        "address", *EVENT_ORDER, F.struct("firstName", "lastName").alias("name")
    )
    sliced = with_range_slices(events, ["address", *EVENT_ORDER])
    address_window = Window.partitionBy("slice", "address")
    event_window = address_window.orderBy(*EVENT_ORDER)
    full_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_window = Window.partitionBy("slice").orderBy("address", *EVENT_ORDER)
    is_boundary = (
        F.lag("slice").over(slice_window).isNull()
        | F.lead("slice").over(slice_window).isNull()
    )
    numbered = sliced.withColumns(
        {
            "changed": ~F.col("name").eqNullSafe(F.lag("name").over(event_window)),
            "place": F.row_number().over(event_window),
            "end": F.count("*").over(full_window) + 1,
        }
    )
    return numbered.filter("changed").select(
        "slice",
        "address",
        F.row_number().over(event_window).cast("bigint").alias("run"),
        "name",
        F.col("timestamp").alias("valid_from"),
        F.lead("timestamp").over(event_window).alias("valid_to"),
        (F.coalesce(F.lead("place").over(event_window), "end") - F.col("place")).alias(
            "messages"
        ),
        is_boundary.alias("cut"),
    )


def _slice_boundaries(runs: DataFrame) -> DataFrame:
    """Return each slice's first and last run, the next slice's first run, and a ``shift``.

    Adding the shift to the run numbers of the slice's first address gives its version numbers.
    """
    run = F.struct("address", "run", "name", "valid_from")
    boundaries = runs.groupBy("slice").agg(
        F.min(run).alias("head"), F.max(run).alias("tail")
    )
    cross_slice_window = Window.orderBy("slice")
    neighbours = boundaries.withColumns(
        {
            "previous": F.lag("tail").over(cross_slice_window),
            "next": F.lead("head").over(cross_slice_window),
        }
    )
    prior_versions = F.expr(
        "if(previous.address = head.address, previous.run - int(previous.name = head.name), 0)"
    )
    running_window = Window.partitionBy("head.address").orderBy("slice")
    return neighbours.withColumn("shift", F.sum(prior_versions).over(running_window))
