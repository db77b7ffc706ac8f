"""Ingest a topic, dropping duplicates caused by producer retries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicmill.model import USER_SCHEMA
from topicmill.operators.joins import filter_by_batch_keys, null_safe_anti_join
from topicmill.sources.messages import MessageStore
from topicmill.sources.partitioned import BatchTable
from topicmill.sources.registry import Registry
from topicmill.streaming.ingest import decode_to_table_rows
from topicmill.streaming.runner import (
    Batch,
    make_sorted_layout,
    stream_batches,
    read_stream_for_table,
)
from topicmill.streaming.spans import overlaps_any_span, compute_time_spans

_STORED_SCHEMA = f"key BINARY, sent_us BIGINT, value_digest BINARY, {USER_SCHEMA}"
_VIEW_SQL = (
    "SELECT hex(key) AS key_hex, timestamp_micros(sent_us) AS timestamp, "
    "email, firstName, lastName FROM stored"
)
_DEDUP_KEY = ("key", "sent_us", "value_digest")


def ingest_deduplicated(
    source: MessageStore,
    topic: str,
    registry: Registry,
    table: BatchTable,
    every: str | None = None,
) -> StreamingQuery:
    """Append a topic's messages to a table, deduplicated by key, value and timestamp.

    Duplicates can arrive arbitrarily late, so a watermark could never safely evict state. The
    table serves as the state instead. Duplicates share a timestamp, so each batch is compared
    only with rows in its own time spans, and Parquet statistics let the scan skip the rest.
    """
    schema = registry.value(topic).schema
    table.ensure(_STORED_SCHEMA, shown=_VIEW_SQL)

    def append_deduplicated(batch: Batch) -> None:
        deduplicated = _deduplicate_batch(batch, table)
        table.write_batch(
            decode_to_table_rows(deduplicated, schema, table.schema), batch.number
        )

    messages = read_stream_for_table(table, source, topic)
    events = messages.selectExpr("key", "value", "unix_micros(timestamp) AS sent_us")
    return stream_batches(
        events, table, append_deduplicated, every, make_sorted_layout("sent_us")
    )


def _deduplicate_batch(batch: Batch, table: BatchTable) -> DataFrame:
    distinct_rows = batch.rows.distinct().withColumn(
        "value_digest", F.unhex(F.sha2("value", 256))
    )
    if batch.number == 0:
        return distinct_rows
    in_span = overlaps_any_span(
        compute_time_spans(batch.rows, "sent_us"), "sent_us", "sent_us"
    )
    existing_rows = table.stored(before=batch.number).filter(in_span)
    return null_safe_anti_join(
        distinct_rows,
        filter_by_batch_keys(existing_rows, batch.rows, ["sent_us"]),
        _DEDUP_KEY,
    )
