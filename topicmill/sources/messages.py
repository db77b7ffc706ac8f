"""Message stores. Jobs depend only on the message columns, so stores are interchangeable."""

import copy
from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from topicmill.errors import TopicmillError
from topicmill.model import MESSAGE_SCHEMA
from topicmill.sources.checkpoints import bind_to_destination
from topicmill.sources.files import SINK_LOG, Folder

_BATCH_LIMITS = {"maxfilespertrigger", "maxbytespertrigger", "maxoffsetspertrigger"}
# Without a limit, the connector reads each Kafka partition in one task, regardless of data skew.
_KAFKA_DEFAULTS = {"startingOffsets": "earliest", "maxRecordsPerPartition": 5_000_000}


class MessageStore(ABC):
    """Reads and writes messages using the schema of Spark's Kafka source."""

    _options: dict[str, object]

    def unthrottled(self) -> Self:
        """Return a copy of this store with its per-trigger rate limits removed."""
        store = copy.copy(self)
        store._options = {
            k: v for k, v in self._options.items() if k.lower() not in _BATCH_LIMITS
        }
        return store

    @abstractmethod
    def read(self, *topics: str) -> DataFrame:
        """Read all retained messages from the given topics, or from all topics by default."""

    @abstractmethod
    def stream(self, *topics: str) -> DataFrame:
        """Stream the given topics (all by default), starting from the earliest message."""

    @abstractmethod
    def append(self, messages: DataFrame) -> None:
        """Append topic, key and value rows. Blocks until the write ends and raises on failure."""

    @abstractmethod
    def stream_writer(self, messages: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a streaming writer that appends topic, key and value rows."""


class MessageFolder(MessageStore):
    """A Parquet message store: a file, a directory, or an archive partitioned by topic and day.

    A directory supports a single writer: either one stream or one batch job at a time.

    ``extra_columns`` extends the read schema. ``stream_options`` are passed to ``Folder.stream``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        extra_columns: str | None = None,
        stream_options: Mapping[str, object] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._schema = (
            f"{MESSAGE_SCHEMA}, {extra_columns}" if extra_columns else MESSAGE_SCHEMA
        )
        self._options = dict(stream_options or {})

    def read(self, *topics: str) -> DataFrame:
        return _filter_topics(
            self.spark.read.schema(self._schema).parquet(self.folder.path), topics
        )

    def stream(self, *topics: str) -> DataFrame:
        return _filter_topics(self.folder.stream(self._schema, self._options), topics)

    def append(self, messages: DataFrame) -> None:
        if self.folder.exists(SINK_LOG):
            raise TopicmillError(
                f"a stream writes {self.folder.path}; a batch would stay unseen"
            )
        messages.write.mode("append").parquet(self.folder.path)

    def stream_writer(self, messages: DataFrame, checkpoint: str) -> DataStreamWriter:
        if not self.folder.exists(SINK_LOG) and self.folder.names():
            raise TopicmillError(
                f"batches wrote {self.folder.path}; a stream would hide them"
            )
        bind_to_destination(self.spark, checkpoint, self.folder)
        return messages.writeStream.format("parquet").options(
            path=self.folder.path, checkpointLocation=checkpoint
        )


class KafkaCluster(MessageStore):
    """A Kafka message store. Requires Spark's ``spark-sql-kafka-0-10`` package.

    ``options`` are passed to the connector. Writes are at-least-once: retries can send duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        options: Mapping[str, object] | None = None,
    ):
        self.spark = spark
        self._options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def read_options(self, *topics: str) -> dict[str, object]:
        """Return connector options for reading the topics (all non-internal topics by default)."""
        subscription = (
            {"subscribe": ",".join(topics)}
            if topics
            else {"subscribePattern": "[^_].*"}
        )
        return {**_KAFKA_DEFAULTS, **subscription, **self._options}

    def read(self, *topics: str) -> DataFrame:
        return (
            self.spark.read.format("kafka").options(**self.read_options(*topics)).load()
        )

    def stream(self, *topics: str) -> DataFrame:
        return (
            self.spark.readStream.format("kafka")
            .options(**self.read_options(*topics))
            .load()
        )

    def append(self, messages: DataFrame) -> None:
        writer = messages.select("topic", "key", "value").write
        writer.format("kafka").options(**self._options).save()

    def stream_writer(self, messages: DataFrame, checkpoint: str) -> DataStreamWriter:
        writer = messages.select("topic", "key", "value").writeStream
        return writer.format("kafka").options(
            **self._options, checkpointLocation=checkpoint
        )


def _filter_topics(messages: DataFrame, topics: tuple[str, ...]) -> DataFrame:
    return messages.filter(F.col("topic").isin(*topics)) if topics else messages
