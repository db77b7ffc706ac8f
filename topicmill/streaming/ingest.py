"""Stream topics into tables. Records are decoded and written without a shuffle."""

import re
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from topicmill.errors import TopicmillError
from topicmill.functions import avro_connector as connector
from topicmill.functions.avro_schema import AvroSchema
from topicmill.model import PARTITION_KEY
from topicmill.operators.decoding import (
    decode_by_id,
    decode_fixed,
    decode_strictly,
    stored_fields,
    project_to_table_columns,
)
from topicmill.operators.joins import Lookup
from topicmill.operators.partitions import filter_from_offsets, offsets_at_time
from topicmill.sources.catalog import align_to_schema
from topicmill.sources.messages import MessageFolder, MessageStore
from topicmill.sources.provider_table import ProviderTable
from topicmill.sources.registry import Registry
from topicmill.sources.table import Table
from topicmill.sources.warehouse import Warehouse
from topicmill.streaming.runner import start, stream_append, read_stream_for_table


def decode_to_table_rows(
    messages: DataFrame, schema: AvroSchema, table_schema: StructType
) -> DataFrame:
    """Decode each message into a table row, with all-null record fields if decoding fails."""
    return project_to_table_columns(
        decode_fixed(messages, schema, stored_fields(schema.names, table_schema)),
        table_schema,
    )


def ingest(
    source: MessageStore,
    topic: str,
    registry: Registry,
    table: Table | ProviderTable,
    *,
    merge_schema: bool = False,
    strict: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Append a topic to a table from its earliest offsets, using the latest schema at startup.

    With ``merge_schema``, fields missing from the table are added as columns. With ``strict``, a
    corrupt value fails the query before its batch is written, instead of producing an all-null row.
    """
    latest_version = registry.value(topic)
    if not strict and connector.should_use_connector(
        table.spark, latest_version.schema_json
    ):
        decoded = connector.decode(
            read_stream_for_table(table, source, topic), latest_version.schema_json
        )
        if merge_schema:
            table.add_columns(decoded.schema["record"].dataType)
    else:
        if merge_schema:
            table.add_columns(latest_version.schema.spark_type())
        decode = decode_strictly if strict else decode_fixed
        fields = stored_fields(
            [field.name for field in latest_version.schema.fields], table.schema
        )
        decoded = decode(
            read_stream_for_table(table, source, topic), latest_version.schema, fields
        )
    table_schema = table.schema
    return stream_append(
        align_to_schema(project_to_table_columns(decoded, table_schema), table_schema),
        table,
        every,
    )


def ingest_readable(
    source: MessageStore,
    topic: str,
    registry: Registry,
    table: Table,
    *,
    merge_schema: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Append values decoded by their header's schema ID, skipping those that fail to decode."""
    schema = registry.value(topic).schema
    if merge_schema:
        table.add_columns(schema.spark_type())
    table_schema = table.schema
    fields = stored_fields(schema.names, table_schema)
    decoded = decode_by_id(
        read_stream_for_table(table, source, topic), registry, fields
    )
    return stream_append(
        project_to_table_columns(decoded.filter("record IS NOT NULL"), table_schema),
        table,
        every,
    )


def ensure_topic_tables(warehouse: Warehouse, registry: Registry) -> dict[str, Table]:
    """Return a table for each registered topic, creating it from the latest schema if missing."""
    return {
        topic: warehouse.table(f"topic_{encode_table_name_part(topic)}").ensure(
            latest_version.schema.spark_type()
        )
        for topic, latest_version in registry.latest_values().items()
    }


def ingest_topics(
    source: MessageStore,
    registry: Registry,
    tables: Mapping[str, Table],
    staging: MessageFolder,
    checkpoint: str,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Run one ingest query per topic concurrently, so a failure in one does not block the others.

    The source is read once, even if topics share files: a staging query writes the values to
    ``staging`` partitioned by topic, and each ingest reads only its own partition. Messages for a
    topic whose schema is registered later remain available there.
    """
    messages = source.stream().select("topic", "partition", "offset", "value")
    staging_query = start(
        staging.stream_writer(messages, checkpoint).partitionBy("topic"), every
    )
    if every is None:
        staging_query.awaitTermination()
    options = {"merge_schema": True, "every": every}
    return [
        staging_query,
        *[
            ingest(staging, topic, registry, tables[topic], **options)
            for topic in tables
        ],
    ]


def find_unregistered_topics(messages: DataFrame, registry: Registry) -> DataFrame:
    """Return message counts for topics that have no registered value schema."""
    unregistered = messages.filter(~F.col("topic").isin(registry.topics()))
    return unregistered.groupBy("topic").agg(F.count("*").alias("messages"))


def backfill_and_stream(
    source: MessageStore,
    topic: str,
    registry: Registry,
    table: Table,
    cutover_table: Table,
    cutover_time: datetime,
    every: str | None = None,
) -> StreamingQuery:
    """Backfill an unused table with a topic's history in one batch, then stream the rest.

    The cutover offsets are saved to ``cutover_table`` first, so a rerun reuses them. If the table
    has a ``loaded_by`` column, it is set to 'backfill' or 'stream'.
    """
    schema = registry.value(topic).schema
    stream = read_stream_for_table(table, source, topic)
    if not cutover_table.exists():
        if not table.is_unused():
            raise TopicmillError(
                f"table {table.name} is in use, so it cannot be backfilled"
            )
        cutover_table.overwrite(offsets_at_time(source.read(topic), cutover_time))
    start_offsets = Lookup.stored(cutover_table.read())

    def build_rows(messages: DataFrame, loaded_by: str) -> DataFrame:
        return decode_to_table_rows(
            messages.withColumn("loaded_by", F.lit(loaded_by)), schema, table.schema
        )

    if table.is_unused():
        history = start_offsets.join_to(source.read(topic), PARTITION_KEY).filter(
            "offset < start_offset"
        )
        table.overwrite(build_rows(history, "backfill"))
    return stream_append(
        build_rows(filter_from_offsets(stream, start_offsets), "stream"), table, every
    )


def encode_table_name_part(text: str) -> str:
    """Escape text for a table name. Distinct inputs stay distinct, even if only case differs."""
    return re.sub("[^a-z0-9]", lambda match: f"_{match[0].encode().hex()}", text)
