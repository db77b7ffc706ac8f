"""Ingest with a dead-letter queue for undecodable messages, which can be retried later.

Each batch is decoded once, and its records and dead letters are stored in a single write. The
table and ``<table>_dead_letters`` are views over the same data, so a failure cannot leave a
message in both or neither.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from topicmill.functions.sql_text import identifier, qualified
from topicmill.model import MESSAGE_SCHEMA, USER_FIELDS, USER_SCHEMA
from topicmill.operators.decoding import (
    decode_by_id,
    stored_fields,
    project_to_table_columns,
)
from topicmill.sources.catalog import as_columns, new_columns
from topicmill.sources.messages import MessageStore
from topicmill.sources.partitioned import BatchTable
from topicmill.sources.registry import Registry
from topicmill.sources.scratch import materialize_with_metrics, temporary_results
from topicmill.streaming.runner import stream_batches, read_stream_for_table

# Each stored row is a record, a dead letter, or a dead-letter retraction written by a retry.
_OUTCOME_SCHEMA = f"_outcome STRING, _letter STRUCT<{MESSAGE_SCHEMA}, error STRING>"
_DEAD_LETTERS_SQL = (
    "SELECT _letter.* FROM stored WHERE _outcome = 'dead' "
    "EXCEPT ALL SELECT _letter.* FROM stored WHERE _outcome = 'withdrawn'"
)
_RECORDS_SQL = (
    "SELECT * EXCEPT (_outcome, _letter) FROM stored WHERE _outcome = 'record'"
)


def ingest_with_dead_letters(
    source: MessageStore,
    topic: str,
    registry: Registry,
    table: BatchTable,
    schema: StructType | str = USER_SCHEMA,
    *,
    merge_schema: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Append values decoded by their header's schema ID, storing failures intact as dead letters.

    The table is created with ``schema``. With ``merge_schema``, new fields from the latest
    registered schema are added as columns.
    """
    schema = as_columns(schema)
    latest_schema = registry.value(topic).schema.spark_type()
    added_fields = new_columns(schema, latest_schema) if merge_schema else []
    stored_schema = StructType([*schema, *added_fields, *as_columns(_OUTCOME_SCHEMA)])
    table.ensure(stored_schema, shown=_RECORDS_SQL, dead_letters=_DEAD_LETTERS_SQL)
    return stream_batches(
        _build_outcome_rows(
            read_stream_for_table(table, source, topic), registry, table
        ),
        table,
        lambda batch: table.write_batch(*batch),
        every,
        # Cluster compacted files by outcome so that each view can skip the other's files.
        combine=lambda df: df.hint("rebalance", "_outcome").sortWithinPartitions(
            "_outcome"
        ),
    )


def read_dead_letters(table: BatchTable) -> DataFrame:
    """Return the current dead letters, each with its ``error``."""
    table.refresh()
    return table.spark.table(qualified(f"{table.name}_dead_letters"))


def read_ingest_outcomes(table: BatchTable) -> DataFrame:
    """Return one row per ingested message: its decoded record, or its error and raw value."""
    records = table.read().selectExpr(
        "partition", "offset", "'table' AS destination", *USER_FIELDS
    )
    dead_letters = read_dead_letters(table).selectExpr(
        "partition",
        "offset",
        "'dead_letter' AS destination",
        "error",
        "hex(value) AS value_hex",
    )
    return records.unionByName(dead_letters, allowMissingColumns=True)


def retry_dead_letters(table: BatchTable, registry: Registry) -> int:
    """Move dead letters that now decode into the table and return the number moved.

    The rest remain dead letters, with updated errors. Only the changes are written, in a single
    atomic batch, so a failed run has no effect.
    """
    dead_letters = (
        read_dead_letters(table)
        .select("*", F.struct("*").alias("_before"))
        .drop("error")
    )
    outcomes = _build_outcome_rows(dead_letters, registry, table, "_before")
    with temporary_results(table.spark):
        changed, metrics = materialize_with_metrics(
            outcomes.filter("NOT _letter.error <=> _before.error"),
            changed=F.count("*"),
            moved=F.count_if(F.col("_outcome") == "record"),
        )
        if metrics["changed"]:
            retractions = changed.selectExpr(
                "'withdrawn' AS _outcome", "_before AS _letter"
            )
            changes = changed.drop("_before").unionByName(
                retractions, allowMissingColumns=True
            )
            table.write_batch(
                changes, next(n for n in count(-1, -1) if not table.has_batch(n))
            )
    return metrics["moved"]


def _build_outcome_rows(
    messages: DataFrame, registry: Registry, table: BatchTable, *extra_columns: str
) -> DataFrame:
    """Build a record or dead-letter row for each message, passing through ``extra_columns``."""
    output_schema = StructType(
        [*table.schema, *[messages.schema[name] for name in extra_columns]]
    )
    registered_fields = {
        name for schema in registry.record_schemas().values() for name in schema.names
    }
    decoded = decode_by_id(
        messages, registry, stored_fields(sorted(registered_fields), output_schema)
    )
    dead_letter_fields = ", ".join(
        map(identifier, output_schema["_letter"].dataType.names)
    )
    outcomes = decoded.selectExpr(
        "*",
        "if(error IS NULL, 'record', 'dead') AS _outcome",
        f"if(error IS NULL, NULL, struct({dead_letter_fields})) AS _letter",
    )
    return project_to_table_columns(outcomes, output_schema)
