"""Publish records as keyed, framed Avro messages. Only rejected rows are shuffled."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.errors import SchemaNotFound
from topicmill.functions.avro import avro_encode
from topicmill.functions.avro_schema import BARE_FIELD, AvroSchema
from topicmill.functions.columns import byte_count, dispatch
from topicmill.functions.frames import add_header, build_header
from topicmill.functions.sql_text import identifier
from topicmill.operators.quarantine import deliver_or_quarantine, write_to_quarantine
from topicmill.operators.validation import (
    filter_accepted,
    filter_rejected,
    validate,
    validate_per_topic,
)
from topicmill.sources.messages import MessageStore
from topicmill.sources.registry import Registry, SchemaVersion
from topicmill.sources.table import Table

# Stored with each published message so that a producer can look up the key it was assigned.
RECEIPT_SCHEMA = "request_id BIGINT, key_generated BOOLEAN"
PUBLISHED_COLUMNS = ("topic", "key", "value", "request_id", "key_generated")
REQUEST_COLUMNS = ("request_id", "topic", "record_key", "record_value")


@dataclass(frozen=True)
class Encoding:
    """The key and value writer schemas, and the fields that producers may populate."""

    key: SchemaVersion
    value: SchemaVersion
    fields: tuple[str, ...]

    @classmethod
    def of(
        cls,
        registry: Registry,
        topic: str,
        *,
        key_version: int | None = None,
        value_version: int | None = None,
        fields: Sequence[str] | None = None,
    ) -> "Encoding":
        """Look up a topic's key and value schemas (latest by default). Raise if one is missing."""
        value = registry.value(topic, value_version)
        key = registry.key(topic, key_version)
        return cls(key, value, tuple(fields or value.schema.names))

    @property
    def input_schema(self) -> AvroSchema:
        """The schema used to validate input. Optional fields not listed in ``fields`` stay null."""
        all_fields = self.value.schema.fields
        return AvroSchema(
            tuple(f for f in all_fields if f.name in self.fields or not f.nullable)
        )

    def framed_key(self, column: str) -> Column:
        body = avro_encode(self.key.schema, {BARE_FIELD: identifier(column)})
        return add_header(body, self.key.schema_id)

    def framed_value(self) -> Column:
        columns = {name: identifier(name) for name in self.input_schema.names}
        return add_header(avro_encode(self.value.schema, columns), self.value.schema_id)


def encode_per_topic(
    versions: Mapping[str, SchemaVersion], columns: Mapping[str, str] | None = None
) -> Column:
    """Encode and frame each row with its topic's schema. See ``avro_encode`` for ``columns``."""
    headers = {
        topic: build_header(version.schema_id) for topic, version in versions.items()
    }
    schemas = {topic: version.schema for topic, version in versions.items()}
    return F.concat(
        dispatch(F.col("topic"), headers, F.lit),
        dispatch(F.col("topic"), schemas, lambda schema: avro_encode(schema, columns)),
    )


def with_default_key(df: DataFrame, column: str = "record_key") -> DataFrame:
    """Add ``key_text`` (the key, or a random UUID if it is null or empty) and ``key_generated``."""
    is_missing = F.isnull(column) | (F.col(column) == "")
    key_text = F.when(is_missing, F.expr("uuid()")).otherwise(F.col(column))
    return df.withColumns({"key_text": key_text, "key_generated": is_missing})


def prepare_requests(requests: DataFrame, encoding: Encoding) -> DataFrame:
    """Return each request with a rejection ``reason`` or an encoded ``key`` and ``value``."""
    validated = with_default_key(
        validate(requests, "record_value", encoding.input_schema)
    )
    return _as_messages(
        validated, encoding.framed_key("key_text"), encoding.framed_value()
    )


def prepare_per_topic(requests: DataFrame, registry: Registry) -> DataFrame:
    """Like ``prepare_requests``, but use the latest schemas of each request's topic.

    All keys are plain strings, so a topic without a key schema falls back to another topic's.
    """
    value_versions = registry.latest_values()
    registered_key_versions = registry.latest_keys()
    if not value_versions or not registered_key_versions:
        raise SchemaNotFound("publishing needs a key schema and a value schema")
    schemas = {topic: version.schema for topic, version in value_versions.items()}
    validated = with_default_key(validate_per_topic(requests, "record_value", schemas))
    key_versions = {
        topic: registered_key_versions.get(topic, min(registered_key_versions.values()))
        for topic in value_versions
    }
    key = encode_per_topic(key_versions, {BARE_FIELD: "key_text"})
    return _as_messages(validated, key, encode_per_topic(value_versions))


def publish_requests(
    requests: DataFrame, encoding: Encoding, store: MessageStore, quarantine: Table
) -> None:
    """Publish each valid request to its target topic and quarantine the rest."""
    prepared = prepare_requests(requests, encoding)
    deliver_or_quarantine(
        prepared, store.append, PUBLISHED_COLUMNS, quarantine, REQUEST_COLUMNS
    )


def publish_per_topic(
    requests: DataFrame, registry: Registry, store: MessageStore, quarantine: Table
) -> None:
    """Publish each request with its topic's latest schema so that it round-trips through ingestion.

    With a single shared schema, topics with more fields would lose them or fail to decode, and a
    mistyped topic would get messages that nobody consumes. Requests for unknown topics are
    quarantined.
    """
    prepared = prepare_per_topic(requests, registry)
    deliver_or_quarantine(
        prepared, store.append, PUBLISHED_COLUMNS, quarantine, REQUEST_COLUMNS
    )


def publish_rows(
    df: DataFrame,
    key_column: str,
    topic: str,
    encoding: Encoding,
    store: MessageStore,
    quarantine: Table,
) -> None:
    """Publish a table's rows, quarantining those that lack a required field or a key.

    Validation is only a null check, so two filtered scans are cheaper than caching.
    """
    required_fields = [
        field.name for field in encoding.input_schema.fields if not field.nullable
    ]
    reason = F.coalesce(
        *[F.when(F.isnull(name), "missing_field") for name in required_fields],
        F.when(F.isnull(key_column) | (F.col(key_column) == ""), "missing_key"),
    )
    validated = df.withColumn("reason", reason)
    write_to_quarantine(filter_rejected(validated), quarantine)
    messages = filter_accepted(validated).select(
        F.lit(topic).alias("topic"),
        encoding.framed_key(key_column).alias("key"),
        encoding.framed_value().alias("value"),
    )
    store.append(messages)


def publication_totals(messages: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Count published and rejected requests, distinct keys and value bytes per topic."""
    published = messages.select("topic", "key", byte_count("value").alias("size"))
    outcomes = published.unionByName(
        quarantined.select("topic"), allowMissingColumns=True
    )
    return outcomes.groupBy("topic").agg(
        F.count("size").alias("published"),
        F.count_if(F.isnull("size")).alias("rejected"),
        F.count_distinct("key").alias("distinct_keys"),
        F.zeroifnull(F.sum("size")).alias("value_bytes"),
    )


def _as_messages(validated: DataFrame, key: Column, value: Column) -> DataFrame:
    is_valid = F.isnull("reason")
    return validated.select(
        *REQUEST_COLUMNS,
        "reason",
        "key_generated",
        F.when(is_valid, key).alias("key"),
        F.when(is_valid, value).alias("value"),
    )
