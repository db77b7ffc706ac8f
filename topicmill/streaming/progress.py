"""Ingest a topic and log progress metrics for each batch."""

import time

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicmill.model import MESSAGE_ID, PARTITION_KEY, USER_FIELDS, USER_SCHEMA
from topicmill.operators.decoding import decode_fixed
from topicmill.sources.messages import MessageStore
from topicmill.sources.partitioned import BatchTable
from topicmill.sources.registry import Registry
from topicmill.streaming.merging import MergeRule, stream_merge
from topicmill.streaming.runner import (
    Batch,
    in_few_files,
    stream_batches,
    read_stream_for_table,
)

# One row per batch and partition. Columns from batch_rows onward are batch-level metrics.
LOG_SCHEMA = (
    "batch_id BIGINT, topic STRING, partition INT, first_offset BIGINT, last_offset BIGINT, "
    "rows_written BIGINT, all_null_rows BIGINT, batch_rows BIGINT, batch_files BIGINT, "
    "batch_seconds DOUBLE, backlog_messages BIGINT, finished_at TIMESTAMP"
)
_TABLE_SCHEMA = f"topic STRING, partition INT, offset BIGINT, {USER_SCHEMA}"
_MESSAGE_COUNT_MERGE_RULE = MergeRule(
    "topic STRING, messages BIGINT", ("topic",), {"messages": "sum"}, ("*",)
)


def ingest_with_log(
    source: MessageStore,
    topic: str,
    registry: Registry,
    table: BatchTable,
    log_table: BatchTable,
    counts_table: BatchTable,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest a topic, logging each batch's offsets, row and file counts, duration and backlog.

    The backlog is exact. After every batch, a second query incrementally counts new messages into
    ``counts_table``, so each message is counted once no matter how long it stays in the backlog.
    """
    schema = registry.value(topic).schema
    table.ensure(_TABLE_SCHEMA, shown=f"SELECT {', '.join(USER_FIELDS)} FROM stored")
    log_table.ensure(LOG_SCHEMA)

    def count_unlogged_messages() -> int:
        new_messages = read_stream_for_table(counts_table, source.unthrottled(), topic)
        count_query = stream_merge(
            new_messages.selectExpr("topic", "1L AS messages"),
            counts_table,
            _MESSAGE_COUNT_MERGE_RULE,
        )
        count_query.awaitTermination()
        deltas = (
            counts_table.stored()
            .select("messages")
            .union(log_table.read().selectExpr("-rows_written"))
        )
        return deltas.agg(F.zeroifnull(F.sum("messages"))).first()[0]

    def append_and_log(batch: Batch) -> None:
        log_table.fold(batch.number, in_few_files)
        if log_table.has_batch(batch.number):
            return
        start_time = time.monotonic()
        table.write_batch(batch.rows, batch.number)
        elapsed_seconds = time.monotonic() - start_time
        written_rows = table.batch(batch.number, "_metadata.file_name")
        row_count, file_count = written_rows.selectExpr(
            "count(*)", "count(DISTINCT file_name)"
        ).first()
        partition_metrics = written_rows.groupBy(*PARTITION_KEY).agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count("*").alias("rows_written"),
            F.count_if(F.coalesce(*USER_FIELDS).isNull()).alias("all_null_rows"),
        )
        batch_metrics = {
            "batch_id": F.lit(batch.number).cast("bigint"),
            "batch_rows": F.lit(row_count).cast("bigint"),
            "batch_files": F.lit(file_count).cast("bigint"),
            "batch_seconds": F.lit(elapsed_seconds),
            "backlog_messages": F.lit(count_unlogged_messages() - row_count).cast(
                "bigint"
            ),
            "finished_at": F.current_timestamp(),
        }
        log_table.write_batch(
            partition_metrics.withColumns(batch_metrics), batch.number
        )

    decoded = decode_fixed(
        read_stream_for_table(table, source, topic), schema, USER_FIELDS
    )
    return stream_batches(
        decoded.select(*MESSAGE_ID, "record.*"), table, append_and_log, every
    )
