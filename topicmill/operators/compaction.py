"""Plan and run rewrites that change a table's file layout without changing its rows."""

import math
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.model import TARGET_FILE_BYTES, small_file_threshold
from topicmill.operators.joins import Lookup
from topicmill.operators.ordered import running_sum, with_preceding
from topicmill.sources.selection import FileSelection
from topicmill.sources.table import Table

_PATH_BLOCKS = 1024


class CompactionReport(NamedTuple):
    """File and byte counts for one compaction, excluding concurrent appends."""

    files_before: int
    rewritten_files: int
    rewritten_bytes: int
    added_files: int
    files_after: int


class Compaction:
    """A small-file compaction, planned on construction and executed by ``run``.

    A stream may keep appending in between; files added after planning are not compacted.
    """

    def __init__(
        self,
        table: Table,
        target_bytes: int = TARGET_FILE_BYTES,
        min_input_files: int = 2,
    ):
        self._table = table
        self._target_bytes = target_bytes
        self._min_input_files = max(min_input_files, 2)
        self._limit = small_file_threshold(target_bytes)
        self._small = FileSelection.of(table, below_bytes=self._limit)
        small_file_size = F.when(F.col("selected"), F.col("file_size_bytes"))
        self._parts = (
            self._small.files()
            .groupBy("part")
            .agg(
                F.count("*").alias("files"),
                F.count(small_file_size).alias("small_files"),
                F.sum(small_file_size).alias("small_bytes"),
                F.max(small_file_size).alias("largest"),
            )
            .collect()
        )

    def run(self) -> CompactionReport:
        """Write and commit the compacted files. The replaced files are not deleted."""
        files_before = sum(row.files for row in self._parts)
        selected_parts = [row for row in self._parts if row.small_files]
        num_small_files = sum(row.small_files for row in selected_parts)
        if num_small_files < self._min_input_files:
            return CompactionReport(files_before, 0, 0, 0, files_before)

        # Spark bin-packs files into tasks, largest first, and each task writes one file, so there is
        # no shuffle. At this task size, every task but the last of a part merges at least two files
        # and reads enough to reach the small-file threshold. Coalescing merges those trailing tasks.
        # It groups by position, not size, so coalescing all parts at once would combine full tasks.
        bytes_per_task = max(
            self._target_bytes, self._limit + max(row.largest for row in selected_parts)
        )
        session = _packing_session(self._table.spark, bytes_per_task)
        part_sizes = {row.part: row.small_bytes for row in selected_parts}
        coalesced_groups = [
            self._small.rows(spark=session, parts=parts).coalesce(
                max(group_bytes // self._limit, 1)
            )
            for parts, group_bytes in _group_parts(
                part_sizes, self._limit, self._target_bytes
            )
        ]
        compacted_part = self._table.write_part(
            reduce(DataFrame.union, coalesced_groups)
        )
        self._small.replace_by(compacted_part)
        added_files = self._table.count_files(compacted_part)
        files_after = files_before - num_small_files + added_files
        return CompactionReport(
            files_before,
            num_small_files,
            sum(part_sizes.values()),
            added_files,
            files_after,
        )


def compact(
    table: Table, target_bytes: int = TARGET_FILE_BYTES, min_input_files: int = 2
) -> CompactionReport:
    """Compact files below 75% of the target size, if there are at least ``min_input_files``."""
    return Compaction(table, target_bytes, min_input_files).run()


def cluster_by(
    table: Table, column: str, target_bytes: int = TARGET_FILE_BYTES, min_files: int = 2
) -> DataFrame:
    """Rewrite a table sorted by a column to enable data skipping based on file statistics.

    Returns the rewritten rows with ``file_no``, the 1-based index of their file in sort order.
    """
    current_files = FileSelection.of(table)
    total_bytes = current_files.files().agg(F.sum("file_size_bytes")).first()[0] or 0
    num_files = max(min_files, math.ceil(total_bytes / target_bytes))
    # Break ties by the row's position in its source file, so a skewed value can span several files.
    # Unlike a random salt, this is deterministic across task retries.
    rows = current_files.rows(
        "xxhash64(_metadata.file_path, _metadata.row_index) AS _tie"
    )
    sort_order = F.asc_nulls_last(column)
    repartitioned = rows.repartitionByRange(num_files, sort_order, "_tie").drop("_tie")
    part = table.write_part(repartitioned.sortWithinPartitions(sort_order))
    current_files.replace_by(part)
    written_rows = table.spark.read.schema(current_files.columns).parquet(
        table.path(part)
    )
    return written_rows.selectExpr(
        "*", "bigint(split_part(_metadata.file_name, '-', 2)) + 1 AS file_no"
    )


def find_unused_files(
    table: Table, older_than: timedelta = timedelta(days=3)
) -> DataFrame:
    """List orphan data files in a table's directory: those replaced or never committed.

    ``older_than`` must exceed the longest write, and queries started before the last rewrite must
    finish before the files are removed. This function does not delete anything.
    """
    options = {"recursiveFileLookup": True, "pathGlobFilter": "part-*"}
    all_files = table.spark.read.load(table.folder.path, "binaryFile", **options)
    old_files = all_files.filter(
        F.col("modificationTime") < datetime.now(UTC) - older_than
    )
    candidates = old_files.selectExpr("path AS file_path", "length AS file_size_bytes")
    return candidates.join(
        FileSelection.of(table).files().select("file_path"), "file_path", "anti"
    )


def append_preserving_layout(table: Table, df: DataFrame, file_column: str) -> None:
    """Append rows with their original file layout: one file per value of ``file_column``."""
    file_names = df.select(file_column).distinct()
    block = F.pmod(F.xxhash64(file_column), F.lit(_PATH_BLOCKS))
    ranked_files = with_preceding(
        file_names, [], block, [file_column], _rank=running_sum(F.lit(1))
    )
    rank_lookup = Lookup.computed(ranked_files)
    with_rank = rank_lookup.join_to(df, [file_column])
    repartitioned = with_rank.repartitionById(
        max(rank_lookup.rows.count(), 1), F.col("_rank").cast("int")
    )
    table.append(repartitioned.drop(file_column, "_rank"))


def plan_file_groups(
    data_files: DataFrame,
    target_bytes: int = TARGET_FILE_BYTES,
    min_input_files: int = 2,
) -> DataFrame:
    """Assign each small live file a compaction ``group_id``, or null if it will not be compacted.

    A table's small files are ordered deterministically and bucketed by their cumulative start
    offset divided by the target size. No group therefore exceeds 1.75 times the target, and there
    are no more groups than the total size requires.
    """
    small_files = data_files.filter(
        F.isnull("replaced_at")
        & (F.col("file_size_bytes") < small_file_threshold(target_bytes))
    ).select("table_name", "file_path", "file_size_bytes")
    block = F.pmod(F.xxhash64("file_path"), F.lit(_PATH_BLOCKS))
    with_offsets = with_preceding(
        small_files,
        ["table_name"],
        block,
        ["file_path"],
        start=running_sum("file_size_bytes"),
    )
    grouped = with_offsets.withColumn("group_id", F.expr(f"start div {target_bytes}"))
    file_counts = grouped.groupBy("table_name", "group_id").agg(
        F.count("*").alias("files")
    )
    return grouped.join(file_counts, ["table_name", "group_id"]).select(
        *small_files.columns,
        F.when(F.col("files") >= min_input_files, F.col("group_id")).alias("group_id"),
    )


def _group_parts(
    part_sizes: Mapping[str, int], min_bytes: int, target_bytes: int
) -> Iterator[tuple[list[str], int]]:
    """Yield groups of parts and their total bytes, filling each largest first to ``min_bytes``.

    A group also includes all remaining parts if the total still fits within the target size.
    """
    parts = []
    group_bytes = 0
    remaining_bytes = sum(part_sizes.values())
    for part in sorted(part_sizes, key=part_sizes.get, reverse=True):
        if group_bytes >= min_bytes and group_bytes + remaining_bytes > target_bytes:
            yield parts, group_bytes
            parts, group_bytes = [], 0
        parts.append(part)
        group_bytes += part_sizes[part]
        remaining_bytes -= part_sizes[part]
    yield parts, group_bytes


def _packing_session(spark: SparkSession, bytes_per_task: int) -> SparkSession:
    """Clone the session to bin-pack scan tasks by size alone, without affecting other jobs."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    session.conf.set("spark.sql.files.maxPartitionBytes", bytes_per_task)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    # Otherwise a union of single-partition DataFrames would run as one task.
    session.conf.set("spark.sql.unionOutputPartitioning", False)
    return session
