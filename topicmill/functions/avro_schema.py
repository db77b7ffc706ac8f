"""Supported Avro message schemas: top-level strings and flat records of primitive fields."""

import json
from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType

from topicmill.errors import UnsupportedSchema

# A top-level string has the same encoding as a record with one string field, so treat it as one.
BARE_FIELD = "text"
_PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")


@dataclass(frozen=True)
class Field:
    """An Avro field with either a primitive type (``kind``) or a union type (``branches``)."""

    name: str
    branches: tuple[str, ...] = ()
    kind: str = "string"

    @property
    def nullable(self) -> bool:
        return "null" in self.branches

    @property
    def is_text(self) -> bool:
        """Whether this is a string or nullable string, the only types that are read and written."""
        return set(self.branches or [self.kind]) - {"null"} == {"string"}


@dataclass(frozen=True)
class AvroSchema:
    """The binary layout of a message. Schemas that differ only in documentation compare equal."""

    fields: tuple[Field, ...]
    is_record: bool = True

    @classmethod
    def parse(cls, schema_json: str) -> "AvroSchema":
        """Parse a JSON schema, raising ``UnsupportedSchema`` for nested or named types."""
        try:
            definition = json.loads(schema_json)
            if _get_type_name(definition) == "string":
                return cls((Field(BARE_FIELD),), is_record=False)
            if _get_type_name(definition) == "record" and definition["fields"]:
                return cls(tuple(map(_parse_field, definition["fields"])))
        except (ValueError, KeyError, TypeError) as error:
            raise UnsupportedSchema(f"not an Avro schema: {schema_json}") from error
        raise UnsupportedSchema(
            f"neither a string nor a record with fields: {schema_json}"
        )

    @classmethod
    def of_strings(cls, *names: str) -> "AvroSchema":
        """Build a record schema of required string fields."""
        return cls(tuple(map(Field, names)))

    @property
    def names(self) -> tuple[str, ...]:
        """The names of the string fields."""
        return tuple(field.name for field in self.fields if field.is_text)

    def spark_type(self) -> StructType:
        """Return the Spark schema of decoded records. Fields are nullable as decoding can fail."""
        return StructType([StructField(name, StringType()) for name in self.names])


def _get_type_name(definition: object) -> object:
    return definition["type"] if isinstance(definition, dict) else definition


def _parse_field(definition: dict) -> Field:
    name = definition["name"]
    avro_type = _get_type_name(definition["type"])
    if avro_type in _PRIMITIVES:
        return Field(name, kind=avro_type)
    if (
        isinstance(avro_type, list)
        and avro_type
        and all(_get_type_name(t) in _PRIMITIVES for t in avro_type)
    ):
        return Field(name, tuple(map(_get_type_name, avro_type)))
    raise UnsupportedSchema(
        f"field {name} is neither primitive nor a union of primitives: {avro_type}"
    )
