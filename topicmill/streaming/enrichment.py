"""Enrich streaming records with an as-of join to each user's latest signup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicmill.functions.columns import normalise_email
from topicmill.model import USER_FIELDS, USER_SCHEMA
from topicmill.operators.decoding import (
    decode_records_with_address,
    decode_valid_records,
)
from topicmill.operators.joins import filter_by_batch_keys
from topicmill.operators.ordered import with_next_flagged
from topicmill.sources.partitioned import BatchTable
from topicmill.sources.registry import Registry
from topicmill.sources.scratch import materialize
from topicmill.streaming.runner import Batch, stream_batches

ENRICHED_SCHEMA = f"partition INT, offset BIGINT, {USER_SCHEMA}, signup_at TIMESTAMP, phone STRING, locale STRING"
_ENRICHMENT_FIELDS = ("phone", "locale")
# Newest first. Records sort before signups with the same timestamp, so those signups can match.
_SIGNUP_SORT_COLUMNS = (
    "address",
    "before_us",
    "is_signup",
    "before_partition",
    "before_offset",
    *_ENRICHMENT_FIELDS,
)


def enrich_from_signups(
    messages: DataFrame,
    signups: DataFrame,
    registry: Registry,
    table: BatchTable,
    every: str | None = None,
) -> StreamingQuery:
    """Append each decodable message in a stream, enriched with signup_at, phone and locale.

    The values come from the latest row in the static ``signups`` with the same email address at or
    before the message's timestamp, and are null if there is no match. Signups are decoded once,
    and each batch shuffles only those for its own addresses. Signups and records are unioned and
    sorted rather than joined, so a skewed address costs the sum of their counts, not the product.
    """
    decoded_signups = decode_records_with_address(
        signups, registry, ["email", *_ENRICHMENT_FIELDS]
    )
    signup_history = materialize(
        _add_reverse_sort_keys(decoded_signups, is_signup=True).select(
            *_SIGNUP_SORT_COLUMNS
        )
    )

    def enrich_batch(batch: Batch) -> None:
        records = materialize(
            _add_reverse_sort_keys(batch.rows, is_signup=False).drop("timestamp")
        )
        candidate_signups = filter_by_batch_keys(signup_history, records, ["address"])
        combined = records.unionByName(candidate_signups, allowMissingColumns=True)
        signup = F.when(F.col("next.address") == F.col("address"), F.col("next"))
        enriched = with_next_flagged(
            combined, _SIGNUP_SORT_COLUMNS, "is_signup"
        ).select(
            *("partition", "offset", *USER_FIELDS),
            F.timestamp_micros(-signup["before_us"]).alias("signup_at"),
            *[signup[name].alias(name) for name in _ENRICHMENT_FIELDS],
        )
        table.write_batch(enriched, batch.number)

    valid_records = decode_valid_records(messages, registry).withColumn(
        "address", normalise_email()
    )
    projected = valid_records.select(
        "partition", "offset", "timestamp", "address", *USER_FIELDS
    )
    return stream_batches(projected, table.ensure(ENRICHED_SCHEMA), enrich_batch, every)


def _add_reverse_sort_keys(records: DataFrame, is_signup: bool) -> DataFrame:
    return records.selectExpr(
        "*",
        "-unix_micros(timestamp) AS before_us",
        f"{is_signup} AS is_signup",
        "-partition AS before_partition",
        "-offset AS before_offset",
    )
