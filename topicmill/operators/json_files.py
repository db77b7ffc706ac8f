"""Import and export records as directories of JSON Lines files."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.avro_schema import AvroSchema
from topicmill.functions.strict_json import JSON_WHITESPACE
from topicmill.operators.decoding import decode_by_id, decode_keys, flatten_record
from topicmill.operators.quarantine import deliver_or_quarantine
from topicmill.operators.validation import USER_RECORD, validate
from topicmill.sources.registry import Registry
from topicmill.sources.table import Table


class ExportResult(NamedTuple):
    """The exported lines, read back from storage, and the count of undecodable messages skipped."""

    lines: DataFrame
    skipped: int


def load_json_lines(
    path: str, table: Table, quarantine: Table, schema: AvroSchema = USER_RECORD
) -> None:
    """Append a directory's valid lines to a table. Skip blank lines and quarantine invalid ones."""
    validated = validate(_read_nonblank_lines(table.spark, path), "line", schema)
    deliver_or_quarantine(
        validated, table.append, schema.names, quarantine, ["file", "line"]
    )


def lines_as_requests(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """Build a request to publish each non-blank line to a topic with a generated key."""
    return _read_nonblank_lines(spark, path).select(
        F.monotonically_increasing_id().alias("request_id"),
        F.lit(topic).alias("topic"),
        F.lit(None).cast("string").alias("record_key"),
        F.col("line").alias("record_value"),
    )


def export_json_lines(
    messages: DataFrame, registry: Registry, fields: Sequence[str], path: str
) -> ExportResult:
    """Write one line per decodable message (partition, offset, key, fields) to a new directory."""
    observation = Observation()
    decoded = decode_by_id(decode_keys(messages, registry), registry, fields)
    projected = decoded.select("partition", "offset", "record_key", "record")
    observed = projected.observe(
        observation, F.count_if(F.isnull("record")).alias("skipped")
    )
    lines = flatten_record(observed.filter("record IS NOT NULL"))
    lines.write.json(path, ignoreNullFields=False)
    exported = messages.sparkSession.read.json(
        path, schema=lines.schema, mode="FAILFAST"
    )
    return ExportResult(exported, observation.get["skipped"])


def _read_nonblank_lines(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.text(path).selectExpr(
        "value AS line", "_metadata.file_path AS file"
    )
    return lines.filter(F.ltrim("line", F.lit(JSON_WHITESPACE)) != "")
