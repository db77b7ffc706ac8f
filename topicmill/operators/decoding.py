"""Decode messages into records, in batch or streaming mode. None of these operators shuffle.

Values can be decoded in two ways. *Fixed-schema* decoding, used by the ingest, skips the header
without validating it and applies one schema per topic, so other versions decode to nulls or wrong
values. Decoding *by schema ID* applies the schema referenced by each header and reports errors.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicmill.functions.avro import avro_decode
from topicmill.functions.avro_schema import BARE_FIELD, AvroSchema
from topicmill.functions.columns import (
    normalise_email,
    dispatch,
    with_pushdown_barrier,
    lookup,
)
from topicmill.functions.frames import HEADER_BYTES, frame_error, build_header
from topicmill.model import MESSAGE_ID, USER_FIELDS
from topicmill.sources.registry import Registry, SchemaVersion


def flatten_record(df: DataFrame, column: str = "record") -> DataFrame:
    """Replace a struct column with its fields. A null struct yields null in every field."""
    return df.select(*[name for name in df.columns if name != column], f"{column}.*")


def stored_fields(fields: Iterable[str], table_schema: StructType) -> list[str]:
    """Return the fields present in the table schema, matched case-insensitively like the catalog."""
    column_names = {name.lower() for name in table_schema.names}
    return [name for name in fields if name.lower() in column_names]


def project_to_table_columns(decoded: DataFrame, table_schema: StructType) -> DataFrame:
    """Project decoded messages onto a table schema, matching names case-insensitively.

    Record fields take precedence over message columns such as the offset. Table columns that
    match neither are filled with null.
    """
    fields = decoded.schema["record"].dataType.names
    columns = {name.lower(): F.col(name) for name in decoded.columns}
    columns |= {name.lower(): F.col("record")[name] for name in fields}
    return decoded.select(
        *[
            columns.get(c.name.lower(), F.lit(None).cast(c.dataType)).alias(c.name)
            for c in table_schema
        ]
    )


def decode_fixed(
    messages: DataFrame, schema: AvroSchema, fields: Sequence[str] | None = None
) -> DataFrame:
    """Add ``record``: the value decoded with a fixed schema, or null if decoding fails."""
    return avro_decode(messages, "value", [schema], fields=fields, skip=HEADER_BYTES)


def decode_strictly(
    messages: DataFrame, schema: AvroSchema, fields: Sequence[str] | None = None
) -> DataFrame:
    """Like ``decode_fixed``, but fail on a corrupt value with its topic, partition and offset."""
    is_corrupt = F.isnotnull("value") & F.isnull("record")
    error = F.raise_error(
        F.format_string("corrupt value in %s-%s at offset %s", *MESSAGE_ID)
    )
    record = F.when(is_corrupt, error).otherwise(F.col("record"))
    return decode_fixed(messages, schema, fields).withColumn("record", record)


def decode_per_topic(
    messages: DataFrame,
    versions: Mapping[str, SchemaVersion],
    fields: Sequence[str] = USER_FIELDS,
) -> DataFrame:
    """Add ``record`` and ``version`` using one schema version per topic. Drop unlisted topics."""
    version_number = lookup(
        F.col("topic"), {topic: v.version for topic, v in versions.items()}
    )
    filtered = messages.filter(F.col("topic").isin(list(versions)))
    versioned = filtered.withColumn("version", version_number.cast("int"))
    schemas = {topic: version.schema for topic, version in versions.items()}
    return decode_selected(versioned, "value", F.col("topic"), schemas, fields)


def decode_by_id(
    messages: DataFrame, registry: Registry, fields: Sequence[str] = USER_FIELDS
) -> DataFrame:
    """Decode each value using the schema ID in its header, adding ``record`` and ``error``.

    Exactly one of the two is null. The error is the first that applies of null_value, too_short,
    bad_magic, unknown_schema and bad_body.
    """
    schemas = _index_by_header(registry.record_schemas())
    decoded = decode_selected(messages, "value", _header_of("value"), schemas, fields)
    is_registered = has_record_schema_header("value", registry)
    error = F.coalesce(
        frame_error("value"),
        F.when(is_registered, "bad_body").otherwise("unknown_schema"),
    )
    return decoded.withColumn("error", F.when(F.isnull("record"), error))


def has_record_schema_header(column: str, registry: Registry) -> Column:
    """Check whether a binary column starts with the header of a registered record schema."""
    return _header_of(column).isin(
        [F.lit(build_header(n)) for n in registry.record_schemas()]
    )


def at_risk_of_misdecoding(messages: DataFrame, registry: Registry) -> DataFrame:
    """Return messages of registered topics that some fixed schema version may decode incorrectly.

    Only headers are checked: a message is safe if every version of its topic matches its schema.
    """
    schemas = _index_by_header(registry.record_schemas())
    safe_headers = {}
    for topic in registry.topics():
        topic_schemas = {version.schema for version in registry.value_versions(topic)}
        safe_headers[topic] = tuple(
            header for header in schemas if topic_schemas == {schemas[header]}
        )

    def has_other_header(headers: tuple[bytes, ...]) -> Column:
        return ~_header_of("value").isin([F.lit(header) for header in headers])

    return messages.filter(dispatch(F.col("topic"), safe_headers, has_other_header))


def decode_keys(messages: DataFrame, registry: Registry) -> DataFrame:
    """Add ``record_key``: the decoded key if it is framed with a string schema, otherwise null."""
    schemas = _index_by_header(registry.string_schemas())
    decoded = decode_selected(
        messages, "key", _header_of("key"), schemas, [BARE_FIELD], into="record_key"
    )
    return decoded.withColumn("record_key", F.col("record_key")[BARE_FIELD])


def decode_valid_records(
    messages: DataFrame, registry: Registry, fields: Sequence[str] = USER_FIELDS
) -> DataFrame:
    """Decode values by schema ID, drop undecodable messages and flatten the record fields."""
    schemas = _index_by_header(registry.record_schemas())
    decoded = decode_selected(messages, "value", _header_of("value"), schemas, fields)
    return flatten_record(decoded.filter("record IS NOT NULL"))


def decode_records_with_address(
    messages: DataFrame, registry: Registry, fields: Sequence[str] = USER_FIELDS
) -> DataFrame:
    """Return valid records with the normalised email as ``address``, dropping null addresses."""
    records = decode_valid_records(messages, registry, fields)
    return records.withColumn(
        "address", with_pushdown_barrier(normalise_email())
    ).filter("address IS NOT NULL")


def decode_selected(
    df: DataFrame,
    column: str,
    selector: Column,
    schemas: Mapping[object, AvroSchema],
    fields: Sequence[str],
    into: str = "record",
) -> DataFrame:
    """Decode a framed column with the schema that each row's ``selector`` value maps to."""
    unique_schemas = list(dict.fromkeys(schemas.values()))
    if not unique_schemas:
        return df.withColumn(
            into, F.lit(None).cast(AvroSchema.of_strings(*fields).spark_type())
        )
    schema_index = dispatch(
        selector, schemas, lambda schema: F.lit(unique_schemas.index(schema))
    )
    return avro_decode(
        df,
        column,
        unique_schemas,
        choice=schema_index,
        fields=fields,
        skip=HEADER_BYTES,
        into=into,
    )


def _header_of(column: str) -> Column:
    return F.substring(column, 1, HEADER_BYTES)


def _index_by_header(schemas: Mapping[int, AvroSchema]) -> dict[bytes, AvroSchema]:
    return {build_header(schema_id): schema for schema_id, schema in schemas.items()}
