"""Route valid rows to a sink and rejected rows to a quarantine table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.sources.scratch import temporary_folder
from topicmill.sources.table import Table


def write_to_quarantine(rejected: DataFrame, quarantine: Table) -> None:
    """Append rejected rows to the quarantine table, creating it if needed.

    Rows are rebalanced first to avoid writing one small file per task.
    """
    quarantine.ensure(rejected.schema).append(rejected.hint("rebalance"))


def deliver_or_quarantine(
    validated: DataFrame,
    sink: Callable[[DataFrame], object],
    sink_columns: Sequence[str],
    quarantine: Table,
    quarantine_columns: Sequence[str],
) -> None:
    """Pass rows with a null ``reason`` to ``sink`` and append the rest to ``quarantine``.

    The input is read and validated once, then staged as Parquet partitioned by outcome. Each row
    keeps only the columns its destination needs. Staging materializes generated values before
    delivery, so they do not change even if executors are lost. The sink is called last, so an
    earlier failure delivers nothing.
    """
    is_valid = F.isnull("reason")
    masked_columns = {
        name: F.when(is_valid == (name in sink_columns), F.col(name))
        for name in set(sink_columns) ^ set(quarantine_columns)
    }
    staged_columns = dict.fromkeys([*sink_columns, *quarantine_columns, "reason"])
    outcome = F.when(is_valid, "good").otherwise("bad").alias("outcome")
    staged = validated.withColumns(masked_columns).select(*staged_columns, outcome)
    with temporary_folder(validated.sparkSession) as staging_dir:
        staged.write.partitionBy("outcome").parquet(staging_dir)
        staged = validated.sparkSession.read.schema(staged.schema).parquet(staging_dir)
        write_to_quarantine(
            staged.filter("outcome = 'bad'").select(*quarantine_columns, "reason"),
            quarantine,
        )
        sink(staged.filter("outcome = 'good'").select(*sink_columns))
