"""Validate JSON records against a record schema."""

from collections.abc import Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.functions.avro_schema import AvroSchema
from topicmill.functions.columns import dispatch, with_pushdown_barrier
from topicmill.functions.strict_json import is_json_string, json_string, parse_members
from topicmill.model import USER_FIELDS

USER_RECORD = AvroSchema.of_strings(*USER_FIELDS)


def validate(
    df: DataFrame, column: str = "record_value", schema: AvroSchema = USER_RECORD
) -> DataFrame:
    """Validate a JSON column, adding ``reason`` (null if valid) and schema fields (null if invalid).

    The rejection reason is the first that applies:

    * ``missing_value``: the input is null;
    * ``invalid_json``: it is not exactly one strict JSON value;
    * ``wrong_type``: that value is not an object;
    * ``missing_field``: a required field is absent or null;
    * ``wrong_type``: a field is not a string.

    Field names must match exactly, and duplicate keys use the last value. Extra fields are dropped.
    """
    parsed = parse_members(df, column, schema.names)
    validated = parsed.withColumn(
        "reason", with_pushdown_barrier(_rejection_reason(column, schema))
    )
    return validated.select(
        *df.columns, "reason", *[_field_text(name).alias(name) for name in schema.names]
    )


def validate_per_topic(
    df: DataFrame, column: str, schemas: Mapping[str, AvroSchema]
) -> DataFrame:
    """Like ``validate``, but check each row against the schema of its ``topic`` in a single pass.

    Rows whose topic has no schema are rejected with ``unknown_topic``. The output includes the
    fields of all schemas; those not in a row's own schema are null.
    """
    topic = F.col("topic")
    field_names = list(
        dict.fromkeys(name for schema in schemas.values() for name in schema.names)
    )
    schema_reason = dispatch(topic, schemas, partial(_rejection_reason, column))
    reason = F.when(topic.isin(list(schemas)), schema_reason).otherwise("unknown_topic")
    validated = parse_members(df, column, field_names).withColumn(
        "reason", with_pushdown_barrier(reason)
    )
    topics_by_field = {
        name: [t for t in schemas if name in schemas[t].names] for name in field_names
    }
    field_columns = [
        F.when(topic.isin(topics_by_field[name]), _field_text(name)).alias(name)
        for name in field_names
    ]
    return validated.select(*df.columns, "reason", *field_columns)


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return rows that passed validation, dropping the ``reason`` column."""
    return validated.filter("reason IS NULL").drop("reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return rows that have a rejection ``reason``."""
    return validated.filter("reason IS NOT NULL")


def _rejection_reason(column: str, schema: AvroSchema) -> Column:
    members = {
        field: F.col("members")[field.name] for field in schema.fields if field.is_text
    }
    return (
        F.when(F.isnull(column), "missing_value")
        .when(~F.col("is_json"), "invalid_json")
        .when(F.isnull("members"), "wrong_type")
        .when(
            _any([m.isNull() for f, m in members.items() if not f.nullable]),
            "missing_field",
        )
        .when(_any([~is_json_string(m) for m in members.values()]), "wrong_type")
    )


def _field_text(name: str) -> Column:
    return F.when(F.isnull("reason"), json_string(F.col("members")[name]))


def _any(conditions: list[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))
