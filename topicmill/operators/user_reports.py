"""Previews, profiling and data quality reports for user tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicmill.functions.columns import normalise_email, is_ascii


def first_rows(df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first rows sorted by all columns, nulls last, with a 1-based ``position``."""
    sort_columns = [F.asc_nulls_last(name) for name in df.columns]
    position = F.row_number().over(Window.orderBy(*sort_columns))
    return (
        df.orderBy(*sort_columns).limit(limit).select(position.alias("position"), "*")
    )


def profile(df: DataFrame) -> DataFrame:
    """Profile each string column: null, empty, padded, non-ASCII and distinct counts, and lengths."""
    flagged = df.withColumn("all_null", F.coalesce(*df.columns).isNull())
    unpivoted = flagged.unpivot("all_null", df.columns, "column_name", "text")
    value_counts = unpivoted.groupBy("column_name", "text").agg(
        F.count("*").alias("copies"), F.count_if("all_null").alias("all_null_rows")
    )
    text = F.col("text")
    frequency = F.col("copies")
    size = F.octet_length("text").cast("bigint")
    count_aggs = {
        "row_count": F.sum(frequency),
        "nulls": F.sum(F.when(text.isNull(), frequency)),
        "empties": F.sum(F.when(text == "", frequency)),
        "padded": F.sum(F.when(text.startswith(" ") | text.endswith(" "), frequency)),
        "non_ascii": F.sum(F.when(~is_ascii(text), frequency)),
        "distinct_values": F.count(text),
    }
    column_stats = value_counts.groupBy("column_name").agg(
        *[agg.alias(name) for name, agg in count_aggs.items()],
        F.max(size).alias("max_bytes"),
        (F.sum(size * frequency) / F.sum(F.when(text.isNotNull(), frequency))).alias(
            "mean_bytes"
        ),
        F.sum("all_null_rows").alias("all_null_rows"),
    )
    # Return one row per column even if the table is empty.
    column_names = df.sparkSession.tvf.explode(F.lit(df.columns)).toDF("column_name")
    return column_names.join(column_stats, "column_name", "left").fillna(
        0, [*count_aggs, "all_null_rows"]
    )


def domain_counts(df: DataFrame) -> DataFrame:
    """Count rows and distinct addresses per email domain. Malformed emails have a null domain."""
    per_address = df.groupBy(normalise_email().alias("address")).count()
    parts = F.split("address", "@")
    is_well_formed = (F.size(parts) == 2) & ~F.array_contains(parts, "")
    per_domain = per_address.groupBy(
        F.when(is_well_formed, F.get(parts, 1)).alias("domain")
    ).agg(F.sum("count").alias("row_count"), F.count("address").alias("addresses"))
    return per_domain.withColumn(
        "share", F.col("row_count") / df.select(F.count("*")).scalar()
    )


def name_conflicts(df: DataFrame) -> DataFrame:
    """Find email addresses with multiple names, and the most frequent name for each.

    Ties go to the name that sorts first.
    """
    users = df.select(
        normalise_email().alias("address"), "firstName", "lastName"
    ).dropna()
    per_name = users.groupBy("address", "firstName", "lastName").count()
    sort_key = F.struct((-F.col("count")).alias("rank"), "firstName", "lastName")
    per_address = per_name.groupBy("address").agg(
        F.count("*").alias("names"),
        F.sum("count").alias("row_count"),
        F.min(sort_key).alias("top"),
    )
    return per_address.filter("names > 1").selectExpr(
        "address",
        "names",
        "row_count",
        "top.firstName",
        "top.lastName",
        "-top.rank AS top_rows",
    )
