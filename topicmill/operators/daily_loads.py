"""Daily topic loads using write-audit-publish, so readers only see partitions that pass the audit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.avro_schema import AvroSchema
from topicmill.functions.columns import utc_day
from topicmill.model import USER_FIELDS, USER_SCHEMA
from topicmill.operators.decoding import decode_fixed
from topicmill.operators.joins import join_lookup
from topicmill.sources.partitioned import PartitionedTable
from topicmill.sources.scratch import materialize
from topicmill.sources.table import Table

MAX_CORRUPT_SHARE = 0.05
AUDIT_RESULT_SCHEMA = "day DATE, messages BIGINT, corrupt BIGINT, passed BOOLEAN"
_LOAD_SCHEMA = f"day DATE, {USER_SCHEMA}"


def load_audited_days(
    messages: DataFrame,
    schema: AvroSchema,
    table: PartitionedTable,
    quarantine: PartitionedTable,
    audit_table: Table,
    max_corrupt_share: float = MAX_CORRUPT_SHARE,
) -> None:
    """Load every UTC day that has not been audited yet, with one row per message.

    Days are staged in a hidden directory and audited there. A day passes if the fraction of its
    messages with an undecodable value is at most ``max_corrupt_share``. Its directory becomes a
    partition of ``table`` if it passes and of ``quarantine`` otherwise, so rows are written once
    and published atomically. Days are never reloaded, so the input must contain only complete days.
    """
    for destination in (table, quarantine):
        destination.ensure(_LOAD_SCHEMA, ["day"])
    audited = audit_table.ensure(AUDIT_RESULT_SCHEMA).read().select("day")
    pending = join_lookup(
        messages.select(utc_day().alias("day"), "value"), audited, ["day"], "anti"
    )
    # Rebalancing keeps the file count per day low while splitting large days across tasks.
    decoded = decode_fixed(pending, schema, USER_FIELDS).selectExpr(
        "day", "record.*", "value IS NOT NULL AND record IS NULL AS is_corrupt"
    )
    with table.folder.temporary_subfolder() as staging_dir:
        decoded.hint("rebalance", "day").write.partitionBy("day").parquet(staging_dir)
        staged = messages.sparkSession.read.schema(decoded.schema).parquet(staging_dir)
        counts = staged.groupBy("day").agg(
            F.count("*").alias("messages"), F.count_if("is_corrupt").alias("corrupt")
        )
        passed = F.col("corrupt") / F.col("messages") <= max_corrupt_share
        audit_results = materialize(counts.withColumn("passed", passed))
        for day, has_passed in audit_results.select("day", "passed").collect():
            # The partition may already exist if a run failed before writing its audit results.
            if not (table.has(day=day) or quarantine.has(day=day)):
                (table if has_passed else quarantine).adopt(
                    f"{staging_dir}/day={day}", day=day
                )
    audit_table.append(audit_results)


def build_load_report(
    table: PartitionedTable, quarantine: PartitionedTable, audit_table: Table
) -> DataFrame:
    """Report each day's audit result, row count in each table, and distinct published emails."""
    published = (
        table.read()
        .groupBy("day")
        .agg(
            F.count("*").alias("table_rows"),
            F.count_distinct("email").alias("table_emails"),
        )
    )
    quarantined = quarantine.read().groupBy("day").agg(F.count("*").alias("held_rows"))
    report = (
        audit_table.read()
        .join(published, "day", "left")
        .join(quarantined, "day", "left")
    )
    count_cols = ("table_rows", "held_rows", "table_emails")
    return report.select("day", "messages", "corrupt", "passed", *count_cols).fillna(
        0, count_cols
    )
