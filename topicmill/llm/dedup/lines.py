"""Corpus-wide removal of exact and near-duplicate lines, such as footers and menus.

Lines are bucketed by MinHash LSH over character shingles, verified by exact Jaccard similarity,
and grouped into connected components (``clustering``). One line per component is kept.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.llm.dedup.clustering import cluster_similar_texts
from topicmill.llm.dedup.minhash import CharacterShingles, Similarity
from topicmill.llm.support.rows import row_key, text_or_empty
from topicmill.operators.joins import join_lookup

LINE_SIMILARITY = Similarity(
    CharacterShingles(8), threshold=0.8, miss_probability=1e-3, band_rows=5
)
_TRIM_CHARS = " \t\r"


def drop_duplicate_lines(
    docs: DataFrame, similarity: Similarity = LINE_SIMILARITY
) -> DataFrame:
    """Return doc_id, the deduplicated ``text``, n_lines and n_removed for each input row.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns.
    Each component keeps its first line, ordered by doc_id (nulls last) and then position. Blank
    lines are always kept, so a null or empty text yields one empty line. Duplicate rows count as
    one document and get the same result. Other columns are ignored; empty input gives empty output.
    """
    duplicates = find_duplicate_lines(docs, similarity).groupBy("row_key")
    duplicates = duplicates.agg(F.collect_set("line_number").alias("removed"))
    df = join_lookup(docs.select(row_key(), "text"), duplicates, ["row_key"], "left")
    df = df.select(
        "row_key.doc_id", _split_lines().alias("lines"), F.nvl("removed", F.array())
    )
    return df.toDF("doc_id", "lines", "removed").selectExpr(
        "doc_id",
        "array_join(transform(array_except(sequence(0, size(lines) - 1), removed), "
        "number -> lines[number]), char(10)) AS text",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(removed)) AS n_removed",
    )


def find_duplicate_lines(
    docs: DataFrame, similarity: Similarity = LINE_SIMILARITY
) -> DataFrame:
    """Return the lines to drop: row_key, line_number (0-based), kept_doc_id and kept_line_number."""
    lines = docs.select(row_key(), _split_lines().alias("lines"))
    lines = lines.select(
        "row_key", F.posexplode_outer("lines").alias("line_number", "line")
    )
    lines = lines.withColumn("text", _trim_line(F.col("line")))
    sort_key = F.struct(
        F.col("row_key.doc_id").isNull().alias("lacks_id"), "row_key", "line_number"
    )
    clustered = cluster_similar_texts(lines.drop("line"), similarity, sort_key)
    return clustered.filter(sort_key != F.col("first")).selectExpr(
        "row_key",
        "line_number",
        "first.row_key.doc_id AS kept_doc_id",
        "first.line_number AS kept_line_number",
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _trim_line(line: Column) -> Column:
    """Trim a line only if it is padded, because Spark scans the entire string to trim it."""
    is_padded = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _TRIM_CHARS)
    )
    return F.when(is_padded, F.btrim(line, F.lit(_TRIM_CHARS))).otherwise(line)
