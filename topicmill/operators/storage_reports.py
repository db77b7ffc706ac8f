"""Reports on a catalog's data files and the underlying object store. No files are deleted."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicmill.functions.columns import utc_day
from topicmill.model import TARGET_FILE_BYTES, small_file_threshold
from topicmill.operators.joins import join_lookup
from topicmill.operators.ordered import running_sum, with_preceding
from topicmill.sources.scratch import materialize

_DATA_OBJECT = r"\Awarehouse/([^/]+)/data/[^/]+\z"
_SIZE_BLOCK_BITS = 20


def small_file_status(
    data_files: DataFrame,
    target_bytes: int = TARGET_FILE_BYTES,
    min_input_files: int = 2,
) -> DataFrame:
    """Report each table's live and small files, exact lower median size and need for compaction."""
    size = F.col("file_size_bytes")
    file_count = F.col("files")
    live_files = data_files.filter("replaced_at IS NULL")
    histogram = live_files.groupBy("table_name", size).agg(
        F.count("*").alias("files"),
        F.sum("record_count").alias("records"),
        F.count_if(F.col("record_count") == 0).alias("empty_files"),
    )
    size_block = F.shiftright(size, _SIZE_BLOCK_BITS)
    cumulative = with_preceding(
        histogram, ["table_name"], size_block, [size], smaller=running_sum(file_count)
    )
    totals = histogram.groupBy("table_name").agg(F.sum(file_count).alias("live_files"))
    small_file_count = F.when(
        size < small_file_threshold(target_bytes), file_count
    ).otherwise(0)
    in_lower_half = F.col("smaller") * 2 < F.col("live_files")
    per_table = join_lookup(cumulative, totals, ["table_name"]).groupBy(*totals.columns)
    return per_table.agg(
        F.sum(size * file_count).alias("total_bytes"),
        F.sum("records").alias("records"),
        F.sum("empty_files").alias("empty_files"),
        F.sum(small_file_count).alias("small_files"),
        F.sum(size * small_file_count).alias("small_bytes"),
        F.max(F.when(in_lower_half, size)).alias("median_bytes"),
        (F.sum(small_file_count) >= min_input_files).alias("needs_compaction"),
    )


def daily_table_growth(data_files: DataFrame) -> DataFrame:
    """Return each table's end-of-day live file, byte and record totals for days with changes."""
    events = data_files.selectExpr(
        "*", "stack(2, added_at, 1, replaced_at, -1) AS (at, sign)"
    )
    daily_changes = (
        events.filter("at IS NOT NULL")
        .groupBy("table_name", utc_day("at").alias("day"))
        .agg(
            F.expr("count_if(sign > 0) AS added_files"),
            F.expr("count_if(sign < 0) AS replaced_files"),
            F.expr("sum(sign) AS live_files"),
            F.expr("sum(sign * file_size_bytes) AS live_bytes"),
            F.expr("sum(sign * record_count) AS live_records"),
        )
    )
    cumulative_window = Window.partitionBy("table_name").orderBy("day")
    total_columns = ("live_files", "live_bytes", "live_records")
    return daily_changes.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in total_columns}
    )


def expired_files(
    data_files: DataFrame, objects: DataFrame, cutoff: datetime
) -> DataFrame:
    """Find files replaced before ``cutoff`` that are still stored, with total bytes per table."""
    replaced = data_files.filter(F.col("replaced_at") < cutoff)
    stored = _distinct_objects(objects).withColumnRenamed("path", "file_path")
    matched = replaced.join(stored, "file_path")
    expired = materialize(
        matched.select("table_name", "file_path", "replaced_at", "size_bytes")
    )
    totals = expired.groupBy("table_name").agg(F.sum("size_bytes").alias("table_bytes"))
    return join_lookup(expired, totals, ["table_name"])


def find_storage_mismatches(
    data_files: DataFrame, objects: DataFrame, orphan_cutoff: datetime
) -> DataFrame:
    """Find paths where the object store and catalog disagree: orphan, missing or size_mismatch.

    Untracked data objects modified at or after ``orphan_cutoff`` are not reported as orphans, as
    they may belong to in-progress writes.
    """
    catalog_files = data_files.withColumnRenamed("file_path", "path")
    joined = catalog_files.join(_distinct_objects(objects), "path", "full")
    is_untracked = F.isnull("table_name")
    is_live = ~is_untracked & F.isnull("replaced_at")
    is_old_data_file = F.col("path").rlike(_DATA_OBJECT) & (
        F.col("modified_at") < orphan_cutoff
    )
    finding = (
        F.when(is_untracked & is_old_data_file, "orphan")
        .when(is_live & F.isnull("size_bytes"), "missing")
        .when(
            is_live & (F.col("size_bytes") != F.col("file_size_bytes")), "size_mismatch"
        )
    )
    return joined.select(
        "path",
        finding.alias("finding"),
        F.coalesce("table_name", F.regexp_extract("path", _DATA_OBJECT, 1)).alias(
            "table_name"
        ),
        F.col("file_size_bytes").alias("catalog_bytes"),
        F.col("size_bytes").alias("object_bytes"),
    ).filter("finding IS NOT NULL")


def rows_added_between(
    df: DataFrame, data_files: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return rows whose ``data_file`` was added at or after ``start`` and before ``end``."""
    added_files = data_files.filter(
        (F.col("added_at") >= start) & (F.col("added_at") < end)
    )
    file_lookup = added_files.selectExpr("file_path AS data_file", "added_at")
    return join_lookup(df, file_lookup, ["data_file"]).drop("data_file")


def _distinct_objects(objects: DataFrame) -> DataFrame:
    return objects.groupBy(F.col("object_path").alias("path")).agg(
        F.max("size_bytes").alias("size_bytes"),
        F.max("modified_at").alias("modified_at"),
    )
