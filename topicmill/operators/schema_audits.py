"""Audit producers' schema and field usage, and the impact of changing the reader schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.functions.avro import avro_decode
from topicmill.functions.columns import lookup, utc_day
from topicmill.functions.frames import (
    HEADER_BYTES,
    extract_valid_header,
    header_schema_id,
)
from topicmill.functions.strict_json import explode_members
from topicmill.model import USER_FIELDS
from topicmill.operators.decoding import decode_keys, decode_valid_records
from topicmill.sources.registry import Registry
from topicmill.sources.scratch import create_local_df

_UUID = r"\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"


def daily_usage(messages: DataFrame, registry: Registry) -> DataFrame:
    """Count messages per topic, day and header schema ID. Message bodies are not decoded."""
    counts = messages.groupBy(
        "topic", utc_day().alias("day"), extract_valid_header("value").alias("header")
    ).agg(F.count("*").alias("messages"))
    totals = counts.groupBy("topic", "day").agg(F.sum("messages").alias("total"))
    versions = {topic: _version_of_id(registry, topic) for topic in registry.topics()}
    with_schema_id = counts.withColumn("schema_id", header_schema_id("header"))
    return with_schema_id.join(totals, ["topic", "day"]).select(
        "topic",
        "day",
        "schema_id",
        lookup(F.col("topic"), versions).cast("int").alias("version"),
        F.col("schema_id").isin(registry.ids()).eqNullSafe(True).alias("registered"),
        "messages",
        (F.col("messages") / F.col("total")).alias("share"),
    )


def version_impact(messages: DataFrame, registry: Registry) -> DataFrame:
    """Count valid values that decode correctly, to null or incorrectly, per topic and version.

    Versions with the same wire layout decode identically, so each value is decoded once per layout.
    """
    topics = registry.topics()
    versions = [(topic, v) for topic in topics for v in registry.value_versions(topic)]
    layouts = list(dict.fromkeys(v.schema for _, v in versions))
    version_layouts = [
        (topic, v.version, layouts.index(v.schema)) for topic, v in versions
    ]
    layouts_by_topic = {
        t: sorted({i for topic, _, i in version_layouts if topic == t}) for t in topics
    }

    valid_records = decode_valid_records(
        messages.filter(F.col("topic").isin(topics)), registry
    )
    exploded = valid_records.select(
        "topic",
        "value",
        F.struct(*USER_FIELDS).alias("own"),
        F.explode(lookup(F.col("topic"), layouts_by_topic)).alias("layout"),
    )
    decoded = avro_decode(
        exploded,
        "value",
        layouts,
        choice=F.col("layout"),
        fields=USER_FIELDS,
        skip=HEADER_BYTES,
    )
    per_layout = decoded.groupBy("topic", "layout").agg(
        F.count("*").alias("readable"),
        F.count_if(F.col("record") == F.col("own")).alias("same"),
        F.count_if(F.isnull("record")).alias("nulled"),
    )
    schema_ddl = "topic STRING, version INT, layout INT"
    all_versions = create_local_df(messages.sparkSession, version_layouts, schema_ddl)
    per_version = (
        all_versions.join(per_layout, ["topic", "layout"], "left")
        .fillna(0)
        .drop("layout")
    )
    return per_version.withColumn("wrong", F.expr("readable - same - nulled"))


def field_drift(requests: DataFrame, registry: Registry) -> DataFrame:
    """Report requests' top-level fields and types, and whether the latest schema has each field."""
    members = explode_members(requests, "record_value")
    observed_fields = members.groupBy("topic", "field_name", "json_type").agg(
        F.count("*").alias("requests"), F.min("request_id").alias("first_request_id")
    )
    in_schema_by_topic = {
        topic: F.col("field_name").isin(list(latest.schema.names))
        for topic, latest in registry.latest_values().items()
    }
    return observed_fields.withColumn(
        "in_schema", lookup(F.col("topic"), in_schema_by_topic).eqNullSafe(True)
    )


def key_kinds(messages: DataFrame, registry: Registry) -> DataFrame:
    """Count messages, distinct keys and tombstones per topic and ``key_kind``.

    A key is missing, unreadable, generated (a random UUID) or given. Only a key that the producer
    can reproduce preserves per-user ordering and lets a later tombstone delete the messages.
    """
    per_key = messages.groupBy("topic", "key").agg(
        F.count("*").alias("messages"), F.count_if(F.isnull("value")).alias("deletions")
    )
    kind = (
        F.when(F.isnull("key"), "missing")
        .when(F.isnull("record_key"), "unreadable")
        .when(F.col("record_key").rlike(_UUID), "generated")
        .otherwise("given")
    )
    per_kind = decode_keys(per_key, registry).groupBy("topic", kind.alias("key_kind"))
    return per_kind.agg(
        F.sum("messages").alias("messages"),
        F.count("key").alias("distinct_keys"),
        F.sum("deletions").alias("deletions"),
    )


def _version_of_id(registry: Registry, topic: str) -> Column:
    """Return the topic's highest schema version matching the row's ``schema_id``."""
    max_version_by_id = {v.schema_id: v.version for v in registry.value_versions(topic)}
    return lookup(F.col("schema_id"), max_version_by_id)
