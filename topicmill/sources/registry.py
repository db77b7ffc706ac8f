"""A snapshot of the schema registry, taken at job startup."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.errors import SchemaNotFound, UnsupportedSchema
from topicmill.functions.avro_schema import AvroSchema

# The schema registry's changelog topic, and the schemas of its JSON keys and values.
CHANGE_LOG_TOPIC = "_schemas"
_CHANGE_KEY = "keytype STRING, subject STRING, version INT"
_CHANGE_VALUE = "id BIGINT, schema STRING, deleted BOOLEAN"

_log = logging.getLogger(__name__)
_VALUE_SUFFIX = "-value"
_KEY_SUFFIX = "-key"


@dataclass(frozen=True, order=True)
class SchemaVersion:
    """One version of a subject. Subjects may share a ``schema_id``."""

    subject: str
    version: int
    schema_id: int
    schema_json: str

    @property
    def schema(self) -> AvroSchema:
        return AvroSchema.parse(self.schema_json)


class Registry:
    """Looks up schema versions by topic or schema ID.

    Query plans depend on the schemas, so they are loaded once, before planning. They are
    configuration data: their count does not grow with message volume.

    A shared registry may also hold other teams' schemas of unsupported types. These are rejected
    when a job requests their topic, and treated as unknown in lookups by ID.
    """

    def __init__(self, versions: Iterable[SchemaVersion]):
        self._versions = sorted(set(versions))

    @classmethod
    def load(cls, schema_versions: DataFrame) -> "Registry":
        """Load a registry from a DataFrame of subject, version, schema_id and schema_json."""
        rows = schema_versions.select(
            "subject", "version", "schema_id", "schema_json"
        ).collect()
        return cls(SchemaVersion(*row) for row in rows)

    @classmethod
    def from_change_log(cls, messages: DataFrame) -> "Registry":
        """Load the current schemas from the schema registry's changelog topic.

        The topic has a single partition, so the highest offset for a version is its latest change.
        Deleted versions are excluded.
        """
        changes = messages.select(
            F.from_json(F.col("key").cast("string"), _CHANGE_KEY).alias("key"),
            F.from_json(F.col("value").cast("string"), _CHANGE_VALUE).alias("value"),
            "offset",
        )
        active_versions = (
            changes.filter("key.keytype = 'SCHEMA'")
            .groupBy("key.subject", "key.version")
            .agg(F.max_by("value", "offset").alias("value"))
            .filter("value.id IS NOT NULL AND value.deleted IS NOT TRUE")
        )
        columns = (
            "subject",
            "version",
            "value.id AS schema_id",
            "value.schema AS schema_json",
        )
        return cls.load(active_versions.selectExpr(*columns))

    def topics(self) -> list[str]:
        """Return the topics that have a value schema."""
        return self._topics_with(_VALUE_SUFFIX)

    def ids(self) -> list[int]:
        """Return the distinct schema IDs across all subjects."""
        return sorted({v.schema_id for v in self._versions})

    def value_versions(self, topic: str) -> list[SchemaVersion]:
        """Return all versions of a topic's value schema, oldest first."""
        return [v for v in self._versions if v.subject == topic + _VALUE_SUFFIX]

    def value(self, topic: str, version: int | None = None) -> SchemaVersion:
        """Return the given version of a topic's value schema, or the latest by default."""
        return self._find(topic + _VALUE_SUFFIX, version)

    def oldest_value(self, topic: str) -> SchemaVersion:
        """Return the earliest version of a topic's value schema."""
        return min([self.value(topic), *self.value_versions(topic)])

    def key(self, topic: str, version: int | None = None) -> SchemaVersion:
        """Return the given version of a topic's key schema, or the latest by default."""
        return self._find(topic + _KEY_SUFFIX, version)

    def latest_values(self) -> dict[str, SchemaVersion]:
        """Return the latest value schema for each topic that has one."""
        return {topic: self.value(topic) for topic in self.topics()}

    def latest_keys(self) -> dict[str, SchemaVersion]:
        """Return the latest key schema for each topic that has one."""
        return {topic: self.key(topic) for topic in self._topics_with(_KEY_SUFFIX)}

    def record_schemas(self) -> dict[int, AvroSchema]:
        """Return the record schemas across all subjects, keyed by schema ID."""
        return {
            id_: schema for id_, schema in self._supported.items() if schema.is_record
        }

    def string_schemas(self) -> dict[int, AvroSchema]:
        """Return the primitive string schemas across all subjects, keyed by schema ID."""
        return {
            id_: schema
            for id_, schema in self._supported.items()
            if not schema.is_record
        }

    @cached_property
    def _supported(self) -> dict[int, AvroSchema]:
        schemas = {}
        for version in self._versions:
            try:
                schemas[version.schema_id] = version.schema
            except UnsupportedSchema as exc:
                _log.warning("schema %d counts as unknown: %s", version.schema_id, exc)
        return schemas

    def _topics_with(self, suffix: str) -> list[str]:
        subjects = dict.fromkeys(v.subject for v in self._versions)
        return [
            subject.removesuffix(suffix)
            for subject in subjects
            if subject.endswith(suffix)
        ]

    def _find(self, subject: str, version: int | None) -> SchemaVersion:
        for candidate in reversed(self._versions):
            if candidate.subject == subject and version in (None, candidate.version):
                return candidate
        version_label = "any version" if version is None else f"version {version}"
        raise SchemaNotFound(f"subject {subject} is not registered in {version_label}")
