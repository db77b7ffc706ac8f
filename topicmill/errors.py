"""Exceptions raised by topicmill jobs."""


class TopicmillError(Exception):
    """Base class for all topicmill exceptions."""


class SchemaNotFound(TopicmillError):
    """The subject or version is not in the schema registry."""


class UnsupportedSchema(TopicmillError):
    """A schema uses a type that cannot be encoded or decoded."""


class IncompatibleColumns(TopicmillError):
    """The incoming columns are incompatible with the target table's schema."""


class TableExists(TopicmillError):
    """A table with the same name already exists."""


class TableNotFound(TopicmillError):
    """A required table does not exist."""


class ConcurrentChange(TopicmillError):
    """A concurrent job rewrote or altered the table first; this operation made no changes."""


class CheckpointMismatch(TopicmillError):
    """A checkpoint belongs to another sink or topic, so rows would be lost or duplicated."""
