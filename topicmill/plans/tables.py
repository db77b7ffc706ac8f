"""Jobs that create, query and maintain the user table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.errors import TableExists
from topicmill.functions.columns import byte_count
from topicmill.model import MAIN_TOPIC, MESSAGE_ID, TARGET_FILE_BYTES, USER_FIELDS
from topicmill.operators import cleanup, compaction
from topicmill.operators.decoding import at_risk_of_misdecoding, decode_per_topic
from topicmill.plans.workspace import Workspace
from topicmill.sources.scratch import create_local_df
from topicmill.sources.warehouse import Warehouse
from topicmill.streaming.runner import stream_append

_log = logging.getLogger(__name__)


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, populate and describe the user table, checking that a second create fails."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table().create()
    initial_row_count = table.read().count()
    table.append(workspace.users())
    try:
        table.create()
        second_create_failed = False
    except TableExists:
        second_create_failed = True
    summary = (initial_row_count, second_create_failed, table.read().count())
    return create_local_df(
        spark,
        [
            (position, column.name, column.dataType, column.nullable, *summary)
            for position, column in enumerate(
                spark.catalog.listColumns(table.name), start=1
            )
        ],
        "position INT, column_name STRING, data_type STRING, nullable BOOLEAN, "
        "rows_when_created BIGINT, second_create_failed BOOLEAN, rows_at_end BIGINT",
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load users in two appends, query the table by name after each, and return all rows."""
    workspace = Workspace(spark, data_dir)
    users = workspace.users_with_files()
    table = workspace.table().create()
    in_first_batch = F.xxhash64("data_file") < 0
    for batch_filter in (in_first_batch, ~in_first_batch):
        table.append(users.filter(batch_filter).drop("data_file"))
        committed_rows = spark.sql(f"SELECT * FROM {table.name}")
        _log.info("%s holds %d rows", table.name, committed_rows.count())
    return committed_rows


def compact_table(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
    min_input_files: int = 2,
) -> DataFrame:
    """Compact the user table and return file and row statistics.

    A table with no prior writes is first seeded with the input users in their original file layout.
    """
    workspace = Workspace(spark, data_dir, warehouse)
    table = workspace.table().ensure()
    if table.is_unused():
        compaction.append_preserving_layout(
            table, workspace.users_with_files(), "data_file"
        )
    report = compaction.compact(table, target_bytes, min_input_files)
    record_counts = table.read().groupBy(*USER_FIELDS).count()
    return record_counts.agg(
        *[
            F.lit(value).cast("bigint").alias(name)
            for name, value in report._asdict().items()
        ],
        F.zeroifnull(F.sum("count")).alias("row_count"),
        F.count("*").alias("distinct_records"),
        F.zeroifnull(F.sum(F.col("count") * sum(map(byte_count, USER_FIELDS)))).alias(
            "text_bytes"
        ),
    )


def cluster_table_by_email(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cluster the user table by email for data skipping and return each row with its file."""
    table = Workspace(spark, data_dir, warehouse).user_table()
    return compaction.cluster_by(table, "email", min_files=8)


def deduplicate_table(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Remove all-null and duplicate user rows and report the duplicates removed per record."""
    table = Workspace(spark, data_dir, warehouse).user_table()
    deduplicated_rows, all_null_count, duplicate_count = cleanup.deduplicate(table)
    _log.info(
        "removed %d all-null and %d repeated rows", all_null_count, duplicate_count
    )
    return deduplicated_rows


def erase_deleted_users(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply the main topic's deletes to the user table and return the remaining rows."""
    workspace = Workspace(spark, data_dir, warehouse)
    table = workspace.user_table()
    deleted_emails = cleanup.find_deleted_addresses(
        workspace.messages().read(MAIN_TOPIC), workspace.registry()
    )
    deleted_row_count = cleanup.erase_addresses(table, deleted_emails)
    _log.info("erased %d rows", deleted_row_count)
    return table.read()


def repair_misdecoded_rows(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest all topics with their latest schemas, then repair nulled or swapped fields."""
    workspace = Workspace(spark, data_dir, warehouse)
    registry = workspace.registry()
    decoded_messages = decode_per_topic(
        workspace.messages().stream(), registry.latest_values()
    )
    rows = decoded_messages.select(*MESSAGE_ID, "record.*")
    table = workspace.table("users_of_all_topics").ensure(rows.schema)
    stream_append(rows, table).awaitTermination()
    repair_candidates = at_risk_of_misdecoding(workspace.messages().read(), registry)
    return cleanup.repair_from_messages(table, repair_candidates, registry)
