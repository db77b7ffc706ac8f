"""Atomic table rewrites that delete or correct rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from topicmill.functions.columns import normalise_email
from topicmill.model import EVENT_ORDER, MESSAGE_ID, PARTITION_KEY, USER_FIELDS
from topicmill.operators.decoding import decode_by_id, decode_valid_records
from topicmill.operators.joins import Lookup, join_lookup, filter_by_batch_keys
from topicmill.operators.ordered import offset_block
from topicmill.sources.registry import Registry
from topicmill.sources.scratch import materialize, materialize_with_metrics
from topicmill.sources.selection import FileSelection
from topicmill.sources.table import Table

# Maximum number of affected files to rewrite selectively; above this, rewrite the whole table.
MAX_NAMED_FILES = 10_000
_FILE_NAME_EXPR = "_metadata.file_name AS _file"


class DeduplicationResult(NamedTuple):
    """The deduplicated rows, each with its ``removed_copies``, and the counts of removed rows."""

    rows: DataFrame
    all_null_rows: int
    repeated_rows: int


def deduplicate(table: Table) -> DeduplicationResult:
    """Remove all-null rows and exact duplicates, keeping one copy of each remaining row."""
    current_files = FileSelection.of(table)
    observation = Observation()
    columns = current_files.columns.names
    all_null = F.coalesce(
        *[F.when(F.isnotnull(name), False) for name in columns], F.lit(True)
    )
    deduplicated = (
        current_files.rows().groupBy(*columns).agg((F.count("*") - 1).alias("_removed"))
    )
    observed = deduplicated.observe(
        observation,
        F.sum(F.when(all_null, F.col("_removed") + 1)).alias("all_null"),
        F.sum(F.when(~all_null, F.col("_removed"))).alias("repeated"),
    )
    # Duplicate counts are written to the new files as a column that is not in the table schema.
    part = table.write_part(observed.filter(~all_null))
    all_null_count = observation.get["all_null"] or 0
    duplicate_count = observation.get["repeated"] or 0
    if all_null_count or duplicate_count:
        current_files.replace_by(part)
    written_rows = table.spark.read.schema(deduplicated.schema).parquet(
        table.path(part)
    )
    rows = written_rows.withColumnRenamed("_removed", "removed_copies")
    return DeduplicationResult(rows, all_null_count, duplicate_count)


def find_deleted_addresses(messages: DataFrame, registry: Registry) -> DataFrame:
    """Return every email address sent under a key whose latest message in the topic is a tombstone.

    Few keys ever get a tombstone (null value), so only their messages are decoded and shuffled.
    """
    event_order = F.struct(*EVENT_ORDER)
    tombstones = messages.filter("key IS NOT NULL AND value IS NULL")
    latest_tombstones = tombstones.groupBy("key").agg(
        F.max(event_order).alias("deleted_at")
    )
    candidates = join_lookup(messages, latest_tombstones, ["key"])
    decoded = decode_by_id(candidates, registry, ["email"]).select(
        "key",
        normalise_email("record.email").alias("address"),
        (event_order > F.col("deleted_at")).alias("after_deletion"),
    )
    key_addresses = materialize(decoded.distinct())
    recreated_keys = key_addresses.filter("after_deletion").select("key").distinct()
    return (
        join_lookup(key_addresses, recreated_keys, ["key"], "anti")
        .select("address")
        .dropna()
        .distinct()
    )


def erase_addresses(table: Table, addresses: DataFrame) -> int:
    """Delete rows matching the given email addresses and return the number deleted.

    Only files with matching rows are rewritten. The replaced files still contain the rows until
    they are removed from storage.
    """
    current_files = FileSelection.of(table)
    address_lookup = Lookup.computed(addresses.select("address"))
    file_addresses = current_files.rows(_FILE_NAME_EXPR).select(
        "_file", normalise_email().alias("address")
    )
    matches_per_file = (
        address_lookup.join_to(file_addresses, ["address"], "semi")
        .groupBy("_file")
        .count()
    )
    matches_per_file, metrics = materialize_with_metrics(
        matches_per_file, rows=F.zeroifnull(F.sum("count"))
    )
    if affected_files := _select_affected_files(current_files, matches_per_file):
        retained_rows = address_lookup.join_to(
            affected_files.rows().withColumn("address", normalise_email()),
            ["address"],
            "anti",
        )
        affected_files.replace_by(table.write_part(retained_rows.drop("address")))
    return metrics["rows"]


def repair_from_messages(
    table: Table, messages: DataFrame, registry: Registry
) -> DataFrame:
    """Correct rows that differ from their source message, decoded with its writer schema.

    The table must have topic, partition and offset columns. Returns the corrected rows with a
    ``damage`` column: nulled or wrong. Only stored rows near the messages' offsets are compared,
    and only files with corrupted rows are rewritten.
    """
    current_files = FileSelection.of(table)
    record = F.struct(*USER_FIELDS)
    block = offset_block().alias("_block")
    decoded = decode_valid_records(messages, registry)
    expected = Lookup.computed(decoded.select(*MESSAGE_ID, record.alias("truth")))
    candidates = filter_by_batch_keys(
        current_files.rows(_FILE_NAME_EXPR).select("*", block),
        expected.rows.select("*", block),
        [*PARTITION_KEY, "_block"],
    )
    mismatches = expected.join_to(candidates, MESSAGE_ID).filter(
        record != F.col("truth")
    )
    damage_type = F.when(F.coalesce(*USER_FIELDS).isNull(), "nulled").otherwise("wrong")
    corrections = materialize(
        mismatches.select(*MESSAGE_ID, "truth.*", damage_type.alias("damage"), "_file")
    )
    if affected_files := _select_affected_files(current_files, corrections):
        updates = corrections.select(*MESSAGE_ID, record.alias("truth")).dropDuplicates(
            list(MESSAGE_ID)
        )
        update_exprs = {
            name: F.coalesce(F.col("truth")[name], name) for name in USER_FIELDS
        }
        merged = join_lookup(
            affected_files.rows(), updates, MESSAGE_ID, "left"
        ).withColumns(update_exprs)
        affected_files.replace_by(table.write_part(merged.drop("truth")))
    return corrections.drop("_file")


def _select_affected_files(
    stored: FileSelection, matches: DataFrame
) -> FileSelection | None:
    """Select the files to rewrite from the ``_file`` column of ``matches``, or None if it is empty."""
    file_names = [
        name for (name,) in matches.select("_file").distinct().take(MAX_NAMED_FILES + 1)
    ]
    if len(file_names) > MAX_NAMED_FILES:
        return stored
    return stored.only(file_names) if file_names else None
