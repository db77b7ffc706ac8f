"""Join per-document decisions back to the source rows.

Decisions omit the text and use ``row_key`` as the join key. It combines the ID with a hash of the
text, so it distinguishes documents even when their IDs are null or not unique. Rows that match on
both are *duplicates* of the same document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.operators.joins import Lookup, join_lookup


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def sanitized_text() -> Column:
    """Return the text with invalid UTF-8 replaced by U+FFFD, so it can be decoded safely."""
    return F.make_valid_utf8(text_or_empty())


def text_digest() -> Column:
    """Return the SHA-256 digest of the text as bytes."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def row_key() -> Column:
    """Return the (doc_id, text_hash) join key. It is a struct so that null IDs also match."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "row_key"
    )


def exclude_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in ``rejected``."""
    rows = join_lookup(
        _wrap_with_row_key(docs), rejected.select("row_key"), ["row_key"], "anti"
    )
    return rows.select("row.*")


def apply_keep_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter documents by their (row_key, kept) decisions and deduplicate the kept rows.

    Only rejected or duplicate keys are joined, so texts are not shuffled as long as those are few.
    """
    per_key = decisions.groupBy("row_key").agg(
        F.bool_or("kept").alias("kept"), F.count("*")
    )
    rejected_or_duplicate = Lookup.computed(
        per_key.toDF("row_key", "kept", "repeats")
        .filter("NOT kept OR repeats > 1")
        .drop("repeats")
    )
    rows = rejected_or_duplicate.join_to(_wrap_with_row_key(docs), ["row_key"], "anti")
    duplicate_keys = rejected_or_duplicate.rows.filter("kept")
    if not duplicate_keys.isEmpty():
        duplicate_rows = join_lookup(
            _wrap_with_row_key(docs), duplicate_keys, ["row_key"], "semi"
        )
        rows = rows.unionByName(duplicate_rows.dropDuplicates(["row_key"]))
    return rows.select("row.*")


def _wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key`` and nest the input columns in a struct to avoid column name collisions."""
    return docs.select(row_key(), F.struct("*").alias("row"))
