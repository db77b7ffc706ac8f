"""Spark jobs that turn topics of framed Avro messages into queryable tables."""

__version__ = "0.1.0"
