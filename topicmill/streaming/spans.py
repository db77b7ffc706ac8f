"""Prune a stream's stored state to the time spans around a batch.

State tables store timestamps as epoch microseconds. By default, Spark writes timestamps as Parquet
INT96, which has no usable statistics and so prevents data skipping.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.functions.columns import DAY, to_micros

_MAX_SPANS = 64


def compute_time_spans(
    df: DataFrame, column: str, margin: timedelta = timedelta()
) -> list[tuple[int, int]]:
    """Return up to 64 spans covering the timestamps in ``column``, padded by ``margin``.

    Spans are computed per day, so one very late message does not force a scan of all the state
    since its timestamp. Days that are a multiple of 64 apart share a span.
    """
    day_bucket = F.pmod(F.expr(f"{column} div {to_micros(DAY)}"), F.lit(_MAX_SPANS))
    bounds = df.groupBy(day_bucket).agg(
        F.min(column) - to_micros(margin), F.max(column) + to_micros(margin)
    )
    return [(start, end) for _, start, end in bounds.collect()]


def overlaps_any_span(
    spans: list[tuple[int, int]], start_column: str, end_column: str
) -> Column:
    """Return a predicate for rows whose time range overlaps any span. Supports filter pushdown."""
    conditions = [
        f"({end_column} >= {start} AND {start_column} <= {end})" for start, end in spans
    ]
    return F.expr(" OR ".join(conditions) or "false")
