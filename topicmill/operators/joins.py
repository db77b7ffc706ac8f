"""Skew-tolerant joins against lookups whose size is not known in advance.

A lookup's size is estimated, and it is broadcast if small. Otherwise both sides are shuffled and
hot keys are salted across several tasks. Adaptive query execution (AQE) is not enough: it detects
skew from compressed sizes, which are tiny for repeated rows, and by default it does not split a
join whose partitioning is reused by a downstream aggregate.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from topicmill.session import shuffle_partitions
from topicmill.sources.scratch import materialize, materialize_with_metrics

# These are in-memory sizes, not compressed file sizes.
BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_VALUE = 16
_KEY_BUCKETS = 2**16


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table and its estimated size in bytes, for joining to a larger side."""

    rows: DataFrame
    size: int

    @classmethod
    def computed(cls, rows: DataFrame) -> "Lookup":
        """Materialize the rows, estimating their size during the write."""
        stored, metrics = materialize_with_metrics(rows, size=_total_bytes(rows))
        return cls(stored, metrics["size"])

    @classmethod
    def stored(cls, rows: DataFrame) -> "Lookup":
        """Estimate the size of rows that are already stored in a table and will not change."""
        return cls(rows, rows.agg(_total_bytes(rows)).first()[0])

    @property
    def is_small(self) -> bool:
        return self.size <= BROADCAST_BYTES

    def renamed(self, *columns: str) -> "Lookup":
        return Lookup(self.rows.toDF(*columns), self.size)

    def hinted(self) -> DataFrame:
        """Return the rows, with a broadcast hint if they are small enough."""
        return F.broadcast(self.rows) if self.is_small else self.rows

    def join_to(
        self, rows: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Equivalent to ``rows.join(lookup, on, how)`` for an inner, left, semi or anti join."""
        # A stream's keys cannot be counted in advance, so it cannot be salted.
        if self.is_small or rows.isStreaming:
            return rows.join(self.hinted(), list(on), how)
        return _salted_join(rows, self.rows, on, how)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup of any size to rows whose join keys may be arbitrarily skewed."""
    return Lookup.computed(lookup).join_to(rows, on, how)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup and broadcast it if small. Use when the other side has no hot keys."""
    return Lookup.computed(lookup).hinted()


def filter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose keys appear in the batch.

    For small batches, the stored rows are filtered during the scan, so shuffle volume depends on
    the batch size rather than the table size.
    """
    return join_lookup(stored, batch.select(*keys).distinct(), keys, "semi")


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Anti join two DataFrames, treating null join keys as equal."""
    left = rows.alias("kept")
    right = other.alias("other")
    conditions = [
        F.col(f"kept.{name}").eqNullSafe(F.col(f"other.{name}")) for name in on
    ]
    return left.join(right, reduce(and_, conditions), "anti")


def _salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join with salting, splitting each skewed key bucket across tasks in proportion to its size.

    Only lookup rows in those hash buckets are replicated. A row's salt comes from its input
    partition ID, which separates identical rows and is stable across task retries.
    """
    # Cast to string so equal numbers hash the same even if one side is int and the other bigint.
    key_hash = F.xxhash64(*[F.col(name).cast("string") for name in on])
    bucket = F.pmod(key_hash, F.lit(_KEY_BUCKETS)).alias("_bucket")
    # There are at most 65,536 buckets, which bounds both this window and the broadcast.
    row_share = F.col("count") / F.sum("count").over(Window.partitionBy())
    num_tasks = F.ceil(row_share * shuffle_partitions(rows.sparkSession)).alias(
        "_tasks"
    )
    buckets = rows.groupBy(bucket).count().select("_bucket", num_tasks)
    skewed_buckets = materialize(buckets.filter("_tasks > 1"))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        bucketed = df.select("*", bucket).join(
            F.broadcast(skewed_buckets), "_bucket", "left"
        )
        return bucketed.select(*df.columns, F.expr(salt_expr).alias("_salt"))

    salted_rows = add_salt(rows, "spark_partition_id() % nvl(_tasks, 1)")
    replicated_lookup = add_salt(lookup, "explode(sequence(0, nvl(_tasks, 1) - 1))")
    return salted_rows.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def _total_bytes(lookup: DataFrame) -> Column:
    return F.zeroifnull(
        F.sum(sum(_bytes(F.col(c.name), c.dataType) for c in lookup.schema))
    )


def _bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's in-memory size in bytes, including nested values."""
    base_size = F.lit(_BYTES_PER_VALUE).cast("bigint")
    if isinstance(kind, StringType | BinaryType):
        return base_size + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(kind, StructType):
        return sum(
            (_bytes(value[field.name], field.dataType) for field in kind), base_size
        )
    if isinstance(kind, ArrayType):
        total = F.aggregate(
            value, base_size, lambda acc, x: acc + _bytes(x, kind.elementType)
        )
        return F.coalesce(total, base_size)
    return base_size
