"""Streaming jobs that publish requests and archive messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicmill.functions.columns import utc_day
from topicmill.operators.publishing import (
    PUBLISHED_COLUMNS,
    RECEIPT_SCHEMA,
    REQUEST_COLUMNS,
    Encoding,
    prepare_requests,
)
from topicmill.sources.messages import MessageFolder, MessageStore
from topicmill.sources.warehouse import Warehouse
from topicmill.streaming.runner import await_all, start

_ENTRY_COLUMNS = f"{RECEIPT_SCHEMA}, record_key STRING, record_value STRING, reason STRING, state STRING"


class Outbox:
    """A staging area for publish requests that validates them and assigns keys exactly once.

    ``fill`` persists each request as an encoded message or a quarantined entry, and ``send``
    publishes the messages. Generated keys are persisted before publishing, so they stay stable
    even for stores with at-least-once delivery. The two stages can run concurrently.
    """

    def __init__(self, warehouse: Warehouse, name: str = "outbox"):
        self._entries = MessageFolder(
            warehouse.spark, warehouse.path(name), _ENTRY_COLUMNS
        )
        self._checkpoint = warehouse.checkpoint(name)

    def publish(
        self,
        requests: DataFrame,
        encoding: Encoding,
        store: MessageStore,
        every: str | None = None,
    ) -> None:
        """Run both stages until all requests are processed or, with ``every``, until one fails."""
        fill_query = self.fill(requests, encoding, every)
        if every is None:
            fill_query.awaitTermination()
        await_all([fill_query, self.send(store, every)])

    def fill(
        self, requests: DataFrame, encoding: Encoding, every: str | None = None
    ) -> StreamingQuery:
        """Validate, assign keys to and encode a stream of requests, writing them to the outbox."""
        is_rejected = F.isnotnull("reason")
        entries = prepare_requests(requests, encoding).withColumns(
            {
                "record_key": F.when(is_rejected, F.col("record_key")),
                "record_value": F.when(is_rejected, F.col("record_value")),
                "state": F.when(is_rejected, "quarantined").otherwise("accepted"),
            }
        )
        writer = self._entries.stream_writer(entries, f"{self._checkpoint}/fill")
        return start(writer.partitionBy("state"), every)

    def send(self, store: MessageStore, every: str | None = None) -> StreamingQuery:
        """Append the outbox's unsent messages to a store."""
        messages = (
            self._entries.stream()
            .filter("state = 'accepted'")
            .select(*PUBLISHED_COLUMNS)
        )
        return start(store.stream_writer(messages, f"{self._checkpoint}/send"), every)

    def quarantined(self) -> DataFrame:
        """Return the rejected requests with their ``reason``."""
        rejected = self._entries.read().filter("state = 'quarantined'")
        return rejected.select(*REQUEST_COLUMNS, "reason")


def archive_topics(
    source: MessageStore,
    archive: MessageFolder,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Copy all messages unchanged to an archive message store partitioned by topic and UTC day.

    Rebalancing limits the files per partition in each batch and splits skewed ones across tasks.
    """
    rebalanced = (
        source.stream().withColumn("day", utc_day()).hint("rebalance", "topic", "day")
    )
    return start(
        archive.stream_writer(rebalanced, checkpoint).partitionBy("topic", "day"), every
    )
