"""Jobs that stream topics into tables. Each returns its table once the stream is drained."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.model import (
    DEFAULT_GROUP,
    DEFAULT_TABLE,
    MAIN_TOPIC,
    SIGNUP_TOPIC,
    USER_FIELDS,
    USER_SCHEMA,
)
from topicmill.operators.compaction import compact
from topicmill.operators.daily_loads import (
    MAX_CORRUPT_SHARE,
    load_audited_days,
    build_load_report,
)
from topicmill.operators.publishing import Encoding, publish_requests
from topicmill.plans.workspace import Workspace
from topicmill.sources.provider_table import ProviderTable
from topicmill.sources.scratch import materialize
from topicmill.sources.warehouse import Warehouse
from topicmill.streaming import dead_letters
from topicmill.streaming.consuming import DELIVERED_SCHEMA, consume
from topicmill.streaming.deduplication import ingest_deduplicated
from topicmill.streaming.ingest import (
    backfill_and_stream,
    ingest,
    ingest_readable,
    ingest_topics,
    encode_table_name_part,
    ensure_topic_tables,
    find_unregistered_topics,
)
from topicmill.streaming.runner import Batch, await_all, in_few_files

CUTOVER_TIME = datetime(2024, 1, 22, tzinfo=UTC)
USER_WITH_OFFSET_SCHEMA = f"partition INT, offset BIGINT, {USER_SCHEMA}"


def ingest_topic(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    topic: str = MAIN_TOPIC,
    table_name: str = DEFAULT_TABLE,
) -> DataFrame:
    """Run the main ingest: decode each message into a user row with the topic's latest schema."""
    workspace = Workspace(spark, data_dir, warehouse)
    table = workspace.table(table_name).ensure()
    ingest(workspace.messages(), topic, workspace.registry(), table).awaitTermination()
    return table.read()


def stream_append(
    spark: SparkSession, data_dir: str, *, provider: str = "parquet"
) -> DataFrame:
    """Ingest signups with Spark's built-in table sink, evolving the table to the latest schema."""
    workspace = Workspace(spark, data_dir)
    name = f"{workspace.warehouse.database}.signups"
    table = ProviderTable(
        spark, name, provider, workspace.warehouse.checkpoint(name)
    ).create()
    query = ingest(
        workspace.messages(),
        SIGNUP_TOPIC,
        workspace.registry(),
        table,
        merge_schema=True,
    )
    query.awaitTermination()
    return table.read()


def send_ingest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, ingest and query end to end twice, compacting before the second query.

    Returns each distinct record with its row count in the first and second query.
    """
    workspace = Workspace(spark, data_dir)
    registry = workspace.registry()
    requests = workspace.requests().filter(F.col("topic") == MAIN_TOPIC)
    encoding = Encoding.of(registry, MAIN_TOPIC, fields=USER_FIELDS)
    store = workspace.store("messages")
    table = workspace.table().create()
    quarantine = workspace.table("rejected_requests")

    def publish_and_ingest() -> None:
        publish_requests(requests, encoding, store, quarantine)
        ingest(store, MAIN_TOPIC, registry, table).awaitTermination()

    def count_records(first_expr: str, second_expr: str) -> DataFrame:
        counts_sql = f"{first_expr} AS copies_first, {second_expr} AS copies_second"
        return workspace.warehouse.sql(
            f"SELECT *, {counts_sql} FROM {table.name} GROUP BY ALL"
        )

    publish_and_ingest()
    first_counts = materialize(count_records("count(*)", "0L"))
    publish_and_ingest()
    compact(table)
    all_counts = first_counts.union(count_records("0L", "count(*)"))
    return all_counts.groupBy(*USER_FIELDS).sum().toDF(*all_counts.columns)


def merge_schema_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream decodable signups into the existing user table with schema evolution."""
    workspace = Workspace(spark, data_dir)
    table = workspace.user_table()
    ingest_readable(
        workspace.messages(),
        SIGNUP_TOPIC,
        workspace.registry(),
        table,
        merge_schema=True,
    ).awaitTermination()
    return table.read()


def ingest_with_dead_letters(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    topic: str = MAIN_TOPIC,
) -> DataFrame:
    """Ingest a topic with dead letters instead of all-null rows; return each message's outcome."""
    workspace = Workspace(spark, data_dir, warehouse)
    table = workspace.batch_table("readable_users")
    dead_letters.ingest_with_dead_letters(
        workspace.messages(),
        topic,
        workspace.registry(),
        table,
        USER_WITH_OFFSET_SCHEMA,
    ).awaitTermination()
    return dead_letters.read_ingest_outcomes(table)


def audited_daily_load(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    topic: str = MAIN_TOPIC,
    table_name: str = "daily_users",
    max_corrupt_share: float = MAX_CORRUPT_SHARE,
) -> DataFrame:
    """Load a topic by day, quarantining days with too many corrupt messages."""
    workspace = Workspace(spark, data_dir, warehouse)
    table, quarantine = map(
        workspace.warehouse.partitioned_table, (table_name, f"{table_name}_held")
    )
    audit_table = workspace.table(f"{table_name}_verdicts")
    schema = workspace.registry().value(topic).schema
    load_audited_days(
        workspace.messages().read(topic),
        schema,
        table,
        quarantine,
        audit_table,
        max_corrupt_share,
    )
    return build_load_report(table, quarantine, audit_table)


def ingest_all_topics(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest each registered topic into its own table and return a summary per table.

    Topics that have messages but no schema are listed in the table ``unregistered_topics``.
    """
    workspace = Workspace(spark, data_dir, warehouse)
    registry = workspace.registry()
    tables = ensure_topic_tables(workspace.warehouse, registry)
    staging = workspace.store("by_topic")
    checkpoint = workspace.warehouse.checkpoint("by_topic")
    queries = ingest_topics(workspace.messages(), registry, tables, staging, checkpoint)
    workspace.table("unregistered_topics").overwrite(
        find_unregistered_topics(staging.read(), registry)
    )
    await_all(queries)
    summaries = [
        _table_summary(table.read(), topic, registry.value(topic).version)
        for topic, table in tables.items()
    ]
    return reduce(DataFrame.union, summaries)


def backfill_then_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    topic: str = MAIN_TOPIC,
    cutover_time: datetime = CUTOVER_TIME,
) -> DataFrame:
    """Backfill a topic's history in batch, then cut over to streaming with no gap or overlap."""
    workspace = Workspace(spark, data_dir, warehouse)
    table = workspace.table("backfilled_users").ensure(
        f"{USER_WITH_OFFSET_SCHEMA}, loaded_by STRING"
    )
    offsets_table = workspace.table("handover_offsets")
    backfill_and_stream(
        workspace.messages(),
        topic,
        workspace.registry(),
        table,
        offsets_table,
        cutover_time,
    ).awaitTermination()
    return table.read()


def stream_dedup_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    topic: str = MAIN_TOPIC,
) -> DataFrame:
    """Ingest a topic, deduplicating producer retries but keeping intentional resends."""
    workspace = Workspace(spark, data_dir, warehouse)
    table = workspace.batch_table("distinct_sends")
    ingest_deduplicated(
        workspace.messages(), topic, workspace.registry(), table
    ).awaitTermination()
    return table.read()


def group_consume(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    topic: str = MAIN_TOPIC,
    group: str = DEFAULT_GROUP,
) -> DataFrame:
    """Resume a consumer group on a topic and return the messages delivered to it."""
    workspace = Workspace(spark, data_dir, warehouse)
    table_name = (
        f"handled_by_{encode_table_name_part(group)}_in_{encode_table_name_part(topic)}"
    )
    table = workspace.batch_table(table_name).ensure(DELIVERED_SCHEMA)

    def process_batch(batch: Batch) -> None:
        table.fold(batch.number, in_few_files)
        table.write_batch(*batch)

    consume(
        workspace.messages(),
        topic,
        workspace.registry(),
        workspace.warehouse,
        process_batch,
        group,
        earlier_commits=workspace.commits(),
    ).awaitTermination()
    return table.read()


def _table_summary(rows: DataFrame, topic: str, version: int) -> DataFrame:
    email_counts = rows.groupBy("email").agg(
        F.count("*").alias("rows"),
        F.count_if(F.coalesce(*rows.columns).isNull()).alias("nulls"),
    )
    return email_counts.agg(
        F.lit(topic).alias("topic"),
        F.lit(version).alias("version"),
        F.lit(",".join(rows.columns)).alias("column_names"),
        F.zeroifnull(F.sum("rows")).alias("row_count"),
        F.zeroifnull(F.sum("nulls")).alias("null_rows"),
        F.count("email").alias("distinct_emails"),
    )
