"""Reconcile record counts between pipeline stages."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.avro_schema import AvroSchema
from topicmill.model import USER_FIELDS
from topicmill.operators.decoding import decode_fixed, decode_valid_records
from topicmill.operators.validation import filter_accepted, validate
from topicmill.sources.registry import Registry


def count_copies(columns: Sequence[str], **sources: DataFrame) -> DataFrame:
    """Count each distinct record's occurrences per source, in a column named after that source.

    A single aggregation over the union replaces outer joins: it is null-safe, shuffles once, and
    reduces heavily duplicated records with partial aggregation before the shuffle.
    """
    source_ids = {name: i for i, name in enumerate(sources)}
    tagged = [
        sources[name].select(*columns, F.lit(i).alias("_side"))
        for name, i in source_ids.items()
    ]
    counts = [
        F.count_if(F.col("_side") == i).alias(name) for name, i in source_ids.items()
    ]
    return reduce(DataFrame.union, tagged).groupBy(*columns).agg(*counts)


def find_undelivered_records(
    requests: DataFrame, messages: DataFrame, registry: Registry
) -> DataFrame:
    """Find records with more valid requests than messages delivered to their topic."""
    counts = count_copies(
        ["topic", *USER_FIELDS],
        requested=filter_accepted(validate(requests)),
        delivered=decode_valid_records(messages, registry),
    )
    return counts.withColumn("missing", F.expr("requested - delivered")).filter(
        "missing > 0"
    )


def diff_topic_and_table(
    messages: DataFrame, schema: AvroSchema, table_rows: DataFrame
) -> DataFrame:
    """Find records that rebuilding the table from the topic would add, drop or count differently."""
    topic_records = decode_fixed(messages, schema, USER_FIELDS).select("record.*")
    counts = count_copies(
        USER_FIELDS, topic_copies=topic_records, table_copies=table_rows
    )
    status = (
        F.when(F.col("table_copies") == 0, "only_topic")
        .when(F.col("topic_copies") == 0, "only_table")
        .otherwise("count_differs")
    )
    return counts.filter("topic_copies != table_copies").withColumn("status", status)
