"""Read-only jobs that decode and validate messages and requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.frames import (
    extract_valid_header,
    header_schema_id,
    strip_header,
)
from topicmill.model import (
    MAIN_TOPIC,
    MESSAGE_ID,
    SIGNUP_FIELDS,
    SIGNUP_TOPIC,
    USER_FIELDS,
)
from topicmill.operators import partitions, schema_audits
from topicmill.operators.decoding import (
    decode_by_id,
    decode_fixed,
    decode_keys,
    decode_per_topic,
    decode_strictly,
    flatten_record,
)
from topicmill.operators.validation import validate
from topicmill.sources.inputs import Inputs


def topic_batch_scan(
    spark: SparkSession, data_dir: str, *, topic: str = MAIN_TOPIC
) -> DataFrame:
    """Return a topic's retained messages with the key, value and headerless body in hex."""
    messages = Inputs(spark, data_dir).messages().read(topic)
    return messages.select(
        *MESSAGE_ID,
        "timestamp",
        F.hex("key").alias("key_hex"),
        F.hex("value").alias("value_hex"),
        F.hex(strip_header("value")).alias("body_hex"),
    )


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publish request with its parsed record or rejection reason."""
    validated = validate(Inputs(spark, data_dir).requests())
    return validated.select("request_id", "topic", "reason", *USER_FIELDS)


def decode_pinned_schema(
    spark: SparkSession, data_dir: str, *, topic: str = SIGNUP_TOPIC, version: int = 1
) -> DataFrame:
    """Decode a topic with a pinned schema version."""
    inputs = Inputs(spark, data_dir)
    schema = inputs.registry().value(topic, version).schema
    decoded = decode_fixed(inputs.messages().read(topic), schema, USER_FIELDS)
    return decoded.select("partition", "offset", "record")


def decode_latest_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all messages of each registered topic with its latest schema, as ingestion does."""
    inputs = Inputs(spark, data_dir)
    latest_versions = inputs.registry().latest_values()
    decoded = decode_per_topic(inputs.messages().read(), latest_versions, SIGNUP_FIELDS)
    return decoded.select(*MESSAGE_ID, "version", "record.*")


def decode_by_schema_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each key and value using the schema ID in its header, and report any error."""
    inputs = Inputs(spark, data_dir)
    registry = inputs.registry()
    decoded = decode_by_id(
        decode_keys(inputs.messages().read(), registry), registry, SIGNUP_FIELDS
    )
    schema_id = header_schema_id(extract_valid_header("value")).alias("schema_id")
    return decoded.select(*MESSAGE_ID, schema_id, "record_key", "record.*", "error")


def strict_decode_halt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where strict decoding with each topic's oldest schema halts, and the backlog left."""
    inputs = Inputs(spark, data_dir)
    registry = inputs.registry()
    oldest_versions = {
        topic: registry.oldest_value(topic) for topic in registry.topics()
    }
    return partitions.strict_reader_halts(inputs.messages().read(), oldest_versions)


def strict_decode_records(
    spark: SparkSession, data_dir: str, *, topic: str = MAIN_TOPIC
) -> DataFrame:
    """Strictly decode a topic with its oldest schema, up to each partition's first corrupt value."""
    inputs = Inputs(spark, data_dir)
    oldest_version = inputs.registry().oldest_value(topic)
    readable = partitions.before_first_corrupt(
        inputs.messages().read(topic), {topic: oldest_version}
    )
    decoded = decode_strictly(readable, oldest_version.schema, USER_FIELDS)
    return flatten_record(decoded.select("partition", "offset", "record"))


def key_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each topic's messages with a given, generated, unreadable or missing key."""
    inputs = Inputs(spark, data_dir)
    return schema_audits.key_kinds(inputs.messages().read(), inputs.registry())


def schema_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the schema versions that producers use, per topic and day."""
    inputs = Inputs(spark, data_dir)
    return schema_audits.daily_usage(inputs.messages().read(), inputs.registry())


def schema_version_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid messages each schema version would preserve, null out or silently corrupt."""
    inputs = Inputs(spark, data_dir)
    return schema_audits.version_impact(inputs.messages().read(), inputs.registry())


def json_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types producers send, and whether the topic's schema has each field."""
    inputs = Inputs(spark, data_dir)
    return schema_audits.field_drift(inputs.requests(), inputs.registry())
