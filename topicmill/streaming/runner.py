"""Start streaming queries that can restart without losing or duplicating batches.

Every streaming job takes a trigger interval, ``every``. If it is None, the job processes the
available data and stops. With an interval such as "10 seconds", it keeps polling for new input.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from topicmill.functions.sql_text import qualified
from topicmill.sources.catalog import WarehouseTable
from topicmill.sources.checkpoints import bind_to_destination, bind_to_topics
from topicmill.sources.messages import MessageStore
from topicmill.sources.partitioned import BatchTable
from topicmill.sources.provider_table import ProviderTable
from topicmill.sources.scratch import temporary_results
from topicmill.sources.table import Table


class Batch(NamedTuple):
    """A micro-batch. After a failure, it is replayed with the same number and rows."""

    rows: DataFrame
    number: int


def read_stream_for_table(
    table: WarehouseTable | ProviderTable, source: MessageStore, *topics: str
) -> DataFrame:
    """Read the topics as a stream, failing if the table's checkpoint is bound to other topics."""
    bind_to_topics(table.spark, table.checkpoint, topics)
    return source.stream(*topics)


def start(writer: DataStreamWriter, every: str | None = None) -> StreamingQuery:
    """Start a query that processes available data and stops or, with ``every``, keeps running."""
    return _apply_trigger(writer, every).start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def stream_append(
    stream: DataFrame, table: Table | ProviderTable, every: str | None = None
) -> StreamingQuery:
    """Append every row of a stream to a table exactly once, using Spark's built-in sink."""
    table.refresh()
    bind_to_destination(table.spark, table.checkpoint, table.folder)
    writer = _apply_trigger(stream.writeStream.queryName(table.name), every)
    target = qualified(table.sink_table())
    return writer.toTable(target, table.provider, checkpointLocation=table.checkpoint)


def in_few_files(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance")


def make_sorted_layout(column: str) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that sorts by ``column`` for data skipping. Ties may span several files."""
    return lambda rows: rows.orderBy(column, F.xxhash64(*rows.columns))


def stream_batches(
    stream: DataFrame,
    table: BatchTable,
    handler: Callable[[Batch], object],
    every: str | None = None,
    combine: Callable[[DataFrame], DataFrame] = in_few_files,
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch, tracking progress in the target table's checkpoint.

    ``combine`` is the compaction transform passed to ``BatchTable.fold``. Intermediate results are
    cleaned up after each batch.
    """

    def compact_and_process(rows: DataFrame, batch_id: int) -> None:
        table.fold(batch_id, combine)
        with temporary_results(table.spark):
            handler(Batch(rows, batch_id))

    table.refresh()
    bind_to_destination(table.spark, table.checkpoint, table.folder)
    writer = stream.writeStream.queryName(table.name).foreachBatch(compact_and_process)
    return start(writer.option("checkpointLocation", table.checkpoint), every)


def _apply_trigger(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
