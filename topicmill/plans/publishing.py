"""Jobs that write messages or files. Each reads back and returns its output."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.columns import byte_count
from topicmill.model import (
    LEGACY_TOPIC,
    MAIN_TOPIC,
    MESSAGE_ID,
    SIGNUP_FIELDS,
    SIGNUP_TOPIC,
    USER_FIELDS,
)
from topicmill.operators import copying
from topicmill.operators.json_files import export_json_lines
from topicmill.operators.publishing import (
    RECEIPT_SCHEMA,
    Encoding,
    publish_per_topic,
    publish_requests,
    publish_rows,
)
from topicmill.plans.topics import REPLAY_TIME
from topicmill.plans.workspace import Workspace
from topicmill.sources.inputs import Inputs
from topicmill.sources.scratch import scratch_path
from topicmill.sources.warehouse import Warehouse
from topicmill.streaming.publishing import archive_topics

_log = logging.getLogger(__name__)
_HEX_COLUMNS = ("hex(key) AS key_hex", "hex(value) AS value_hex")


def publish_records(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate all send requests and publish the valid ones with version 1 of the user schema.

    Requests without a key are assigned a random one and have a null ``given_key_hex``.
    """
    workspace = Workspace(spark, data_dir, warehouse)
    encoding = Encoding.of(
        workspace.registry(),
        MAIN_TOPIC,
        key_version=1,
        value_version=1,
        fields=USER_FIELDS,
    )
    store = workspace.store("messages", RECEIPT_SCHEMA)
    publish_requests(
        workspace.requests(), encoding, store, workspace.table("rejected_requests")
    )
    return _receipts(store.read())


def publish_under_topic_schemas(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish each request with its topic's latest schemas, rejecting unknown topics."""
    workspace = Workspace(spark, data_dir, warehouse)
    store = workspace.store("messages", RECEIPT_SCHEMA)
    publish_per_topic(
        workspace.requests(),
        workspace.registry(),
        store,
        workspace.table("rejected_requests"),
    )
    return _receipts(store.read())


def republish_table(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    topic: str = MAIN_TOPIC,
) -> DataFrame:
    """Republish the stored users to a topic, keyed by email, to bootstrap a new consumer."""
    workspace = Workspace(spark, data_dir, warehouse)
    encoding = Encoding.of(workspace.registry(), topic, fields=USER_FIELDS)
    store = workspace.new_store("republished_messages")
    publish_rows(
        workspace.users(),
        "email",
        topic,
        encoding,
        store,
        workspace.table("unpublished"),
    )
    return store.read().selectExpr("topic", *_HEX_COLUMNS)


def replay_topic(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    topic: str = MAIN_TOPIC,
    start_time: datetime = REPLAY_TIME,
) -> DataFrame:
    """Replay a topic from a timestamp into <topic>-replay, without rewinding other consumers."""
    workspace = Workspace(spark, data_dir, warehouse)
    store = workspace.new_store("replayed_messages")
    copying.replay(
        workspace.messages().read(topic), start_time, f"{topic}-replay", store
    )
    return store.read().selectExpr(*MESSAGE_ID, "timestamp", *_HEX_COLUMNS)


def mend_message_headers(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    topic: str = MAIN_TOPIC,
) -> DataFrame:
    """Recover intact records with invalid headers and reframe them with the latest topic schema."""
    workspace = Workspace(spark, data_dir, warehouse)
    store = workspace.new_store("mended_messages")
    quarantine = workspace.table("ambiguous_messages")
    copying.repair_headers(
        workspace.messages().read(topic), workspace.registry(), topic, store, quarantine
    )
    return store.read().selectExpr(*MESSAGE_ID, "timestamp", *_HEX_COLUMNS)


def migrate_topic_schema(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Copy each registered topic to a new store, migrating its values to its latest schema."""
    workspace = Workspace(spark, data_dir, warehouse)
    store = workspace.new_store("migrated_messages")
    quarantine = workspace.table("unreadable")
    copying.migrate_messages(
        workspace.messages().read(), workspace.registry(), store, quarantine
    )
    return store.read().selectExpr(*MESSAGE_ID, "timestamp", *_HEX_COLUMNS)


def convert_json_topic(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    topic: str = LEGACY_TOPIC,
    target_topic: str = MAIN_TOPIC,
) -> DataFrame:
    """Republish a schemaless JSON topic as Avro to a registered topic for the standard ingest."""
    workspace = Workspace(spark, data_dir, warehouse)
    encoding = Encoding.of(workspace.registry(), target_topic)
    store = workspace.new_store("converted_messages", copying.ORIGIN_SCHEMA)
    messages = workspace.messages().read(topic)
    copying.convert_json_messages(
        messages, target_topic, encoding, store, workspace.table("invalid")
    )
    source_columns = [f"source_{name}" for name in MESSAGE_ID]
    return store.read().selectExpr("topic", *source_columns, "timestamp", *_HEX_COLUMNS)


def archive_raw_topics(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream all topics into a long-term archive and return counts and sizes per topic and day."""
    workspace = Workspace(spark, data_dir, warehouse)
    archive = workspace.store("archive", "day DATE")
    checkpoint = workspace.warehouse.checkpoint("archive")
    archive_topics(workspace.messages(), archive, checkpoint).awaitTermination()
    archived_messages = archive.read()
    return archived_messages.groupBy("topic", "day").agg(
        F.count("*").alias("messages"),
        F.count_if(F.isnull("key")).alias("null_keys"),
        F.count_if(F.isnull("value")).alias("null_values"),
        F.sum(byte_count("key")).alias("key_bytes"),
        F.sum(byte_count("value")).alias("value_bytes"),
    )


def export_topic_json(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = SIGNUP_TOPIC,
    path: str | None = None,
) -> DataFrame:
    """Export a topic's decodable messages as JSON Lines for consumers without Avro support."""
    inputs = Inputs(spark, data_dir)
    messages = inputs.messages().read(topic)
    path = path or scratch_path(spark, "export")
    export = export_json_lines(messages, inputs.registry(), SIGNUP_FIELDS, path)
    _log.info("exported to %s, skipping %d unreadable messages", path, export.skipped)
    return export.lines


def _receipts(published_messages: DataFrame) -> DataFrame:
    return published_messages.selectExpr(
        "request_id",
        "topic",
        "key_generated",
        "hex(key) AS key_hex",
        "if(key_generated, NULL, hex(key)) AS given_key_hex",
        "hex(value) AS value_hex",
    )
