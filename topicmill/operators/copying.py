"""Copy messages to another store, optionally repairing or re-encoding them. The source is unchanged."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.functions.avro import avro_encode
from topicmill.functions.columns import with_pushdown_barrier
from topicmill.functions.frames import (
    HEADER_BYTES,
    add_header,
    build_header,
    strip_header,
)
from topicmill.functions.sql_text import identifier
from topicmill.model import MESSAGE_ID
from topicmill.operators.decoding import decode_by_id, decode_fixed
from topicmill.operators.joins import Lookup
from topicmill.operators.partitions import filter_from_offsets, offsets_at_time
from topicmill.operators.publishing import Encoding, encode_per_topic
from topicmill.operators.quarantine import deliver_or_quarantine, write_to_quarantine
from topicmill.operators.validation import filter_rejected, validate
from topicmill.sources.messages import MessageStore
from topicmill.sources.registry import Registry, SchemaVersion
from topicmill.sources.table import Table

# Lineage columns for converted messages, since the broker assigns a new partition and offset.
ORIGIN_SCHEMA = "source_topic STRING, source_partition INT, source_offset BIGINT"


def replay(
    messages: DataFrame, start_time: datetime, to_topic: str, store: MessageStore
) -> None:
    """Replay a topic's messages to another topic, like a consumer seeking to ``start_time``.

    Each partition is copied from its first message at or after that time, including later offsets
    with older timestamps. Keys and values are not decoded, so corrupt ones are copied unchanged.
    """
    start_offsets = Lookup.computed(offsets_at_time(messages, start_time))
    store.append(
        filter_from_offsets(messages, start_offsets).withColumn(
            "topic", F.lit(to_topic)
        )
    )


def recover_misframed_messages(
    messages: DataFrame, registry: Registry, topic: str
) -> DataFrame:
    """Re-encode messages with a bad header but a valid body using the topic's latest schema.

    Random bytes often decode by chance, so a body must survive a decode/encode round trip exactly.
    If the schema ID bytes match one of the topic's versions, only that version is tried; otherwise
    all are. If two versions decode a body to different records, e.g. with swapped names, the
    message is returned unchanged with ``reason`` set to ambiguous_layout.
    """
    latest = registry.value(topic)
    versions = registry.value_versions(topic)
    id_bytes = F.substring("value", 2, HEADER_BYTES - 1)

    def has_schema_id_in(allowed: list[SchemaVersion]) -> Column:
        return id_bytes.isin(
            [F.lit(build_header(version.schema_id)[1:]) for version in allowed]
        )

    undecodable = decode_by_id(messages, registry, fields=[]).filter("record IS NULL")
    schemas = list(dict.fromkeys(version.schema for version in versions))
    candidate_cols = []
    for index, schema in enumerate(schemas):
        schema_versions = [version for version in versions if version.schema == schema]
        fields = _record_fields(*schema_versions)
        round_trips = avro_encode(schema, fields) == strip_header("value")
        is_match = round_trips & (
            has_schema_id_in(schema_versions) | ~has_schema_id_in(versions)
        )
        candidate = F.when(
            is_match, add_header(avro_encode(latest.schema, fields), latest.schema_id)
        )
        decoded = decode_fixed(undecodable.drop("record"), schema)
        candidate_cols.append(f"_reading{index}")
        undecodable = decoded.withColumn(
            candidate_cols[-1], with_pushdown_barrier(candidate)
        )

    candidates = F.array_distinct(F.array_compact(F.array(*candidate_cols)))
    matched = undecodable.withColumn("_readings", candidates).filter(
        "size(_readings) > 0"
    )
    is_unambiguous = F.size("_readings") == 1
    value = F.when(is_unambiguous, F.col("_readings")[0]).otherwise(F.col("value"))
    reason = F.when(~is_unambiguous, "ambiguous_layout").alias("reason")
    return matched.withColumn("value", value).select(*messages.columns, reason)


def repair_headers(
    messages: DataFrame,
    registry: Registry,
    topic: str,
    store: MessageStore,
    quarantine: Table,
) -> None:
    """Append ``recover_misframed_messages`` output to a store, quarantining ambiguous messages."""
    recovered = recover_misframed_messages(messages, registry, topic)
    deliver_or_quarantine(
        recovered, store.append, messages.columns, quarantine, messages.columns
    )


def reencode_latest(messages: DataFrame, registry: Registry) -> DataFrame:
    """Re-encode the message values of registered topics with each topic's latest schema.

    Fields are matched by name. Null values pass through, and undecodable messages are dropped.
    """
    latest = registry.latest_values()
    fields = _record_fields(*latest.values())
    registered = messages.filter(F.col("topic").isin(list(latest)))
    decoded = decode_by_id(registered, registry, list(fields))
    valid = decoded.filter("value IS NULL OR record IS NOT NULL")
    framed = F.when(F.isnotnull("value"), encode_per_topic(latest, fields))
    return valid.withColumn("value", framed).select(*messages.columns)


def migrate_messages(
    messages: DataFrame, registry: Registry, store: MessageStore, quarantine: Table
) -> None:
    """Re-encode topics into a new store so a latest-schema ingest loses no data and swaps no fields.

    Undecodable values are quarantined. Detecting them builds no strings, so a second scan is
    cheaper than caching.
    """
    registered = messages.filter(
        F.col("topic").isin(registry.topics()) & F.isnotnull("value")
    )
    validated = decode_by_id(registered, registry, fields=[]).withColumnRenamed(
        "error", "reason"
    )
    write_to_quarantine(filter_rejected(validated).drop("record"), quarantine)
    store.append(reencode_latest(messages, registry))


def convert_json_messages(
    messages: DataFrame,
    to_topic: str,
    encoding: Encoding,
    store: MessageStore,
    quarantine: Table,
) -> None:
    """Publish messages with plain-text keys and JSON values to a registered topic as framed Avro.

    Null keys and values stay null. Invalid messages are quarantined unchanged, with either a
    reason from ``validate`` or ``invalid_utf8``.
    """
    with_text = messages.selectExpr(
        "*",
        "try_validate_utf8(string(key)) AS _key",
        "try_validate_utf8(string(value)) AS _text",
    )
    is_invalid_utf8 = (
        "(key IS NOT NULL AND _key IS NULL) OR (value IS NOT NULL AND _text IS NULL)"
    )
    reason = F.expr(
        f"if({is_invalid_utf8}, 'invalid_utf8', nullif(reason, 'missing_value'))"
    )
    validated = validate(with_text, "_text", encoding.input_schema).withColumn(
        "reason", reason
    )
    framed = {"key": encoding.framed_key("_key"), "value": encoding.framed_value()}
    converted = validated.withColumns(
        {
            name: F.when(F.isnull("reason"), framed[name]).otherwise(F.col(name))
            for name in framed
        }
    )

    def publish(df: DataFrame) -> None:
        with_lineage = df.withColumnsRenamed(
            {name: f"source_{name}" for name in MESSAGE_ID}
        )
        store.append(with_lineage.withColumn("topic", F.lit(to_topic)))

    deliver_or_quarantine(
        converted, publish, messages.columns, quarantine, messages.columns
    )


def _record_fields(*versions: SchemaVersion) -> dict[str, str]:
    """Map each field of the given schema versions to its column path in a decoded message."""
    return {
        name: f"record.{identifier(name)}" for v in versions for name in v.schema.names
    }
