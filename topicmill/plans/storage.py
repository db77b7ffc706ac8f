"""Reports on the data files of all tables in a catalog."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from topicmill.operators import storage_reports
from topicmill.operators.compaction import plan_file_groups
from topicmill.plans.workspace import Workspace
from topicmill.sources.inputs import Inputs

EXPIRY_CUTOFF = datetime(2024, 1, 24, tzinfo=UTC)
WRITES_SETTLED_BEFORE = datetime(2024, 1, 26, tzinfo=UTC)
INCREMENT_START = datetime(2023, 12, 8, tzinfo=UTC)
INCREMENT_END = datetime(2023, 12, 22, tzinfo=UTC)


def small_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a compaction plan that groups each table's small files for merging."""
    return plan_file_groups(Inputs(spark, data_dir).data_files())


def small_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's small-file statistics and whether it needs compaction."""
    return storage_reports.small_file_status(Inputs(spark, data_dir).data_files())


def table_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily file, byte and record counts per table across appends and compactions."""
    return storage_reports.daily_table_growth(Inputs(spark, data_dir).data_files())


def expire_replaced_files(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = EXPIRY_CUTOFF
) -> DataFrame:
    """Write the list of replaced files that have expired. Does not delete them."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("removal_list")
    table.overwrite(
        storage_reports.expired_files(
            workspace.data_files(), workspace.bucket_objects(), cutoff
        )
    )
    return table.read()


def orphan_and_missing_files(
    spark: SparkSession,
    data_dir: str,
    *,
    settled_before: datetime = WRITES_SETTLED_BEFORE,
) -> DataFrame:
    """Find data files that no table references, and live files that are missing or truncated."""
    inputs = Inputs(spark, data_dir)
    return storage_reports.find_storage_mismatches(
        inputs.data_files(), inputs.bucket_objects(), settled_before
    )


def table_incremental_read(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = INCREMENT_START,
    end: datetime = INCREMENT_END,
) -> DataFrame:
    """Return the user rows appended between ``start`` and ``end``."""
    inputs = Inputs(spark, data_dir)
    return storage_reports.rows_added_between(
        inputs.users_with_files(), inputs.data_files(), start, end
    )
