"""Exact deduplication, using quotient filters to compare only texts with duplicate fingerprints.

Each task counts its documents' fingerprints in one filter per shard, at about seven bytes per
distinct text, and each shard's filters are then merged. A text whose fingerprint occurs once is
unique and is never shuffled. The rest are grouped by their raw bytes. Both steps aggregate before
the shuffle, so a text with a billion duplicates costs one entry per task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.llm.dedup.quotient_filter import FILTER_SCHEMA, CountingQuotientFilter
from topicmill.llm.support.arrays import run_bounds
from topicmill.llm.support.rows import (
    apply_keep_decisions,
    row_key,
    text_digest,
    text_or_empty,
)
from topicmill.llm.support.sharding import group_by_shard, shard_count
from topicmill.llm.support.workers import coalesce_batches, ship_library
from topicmill.operators.joins import join_lookup
from topicmill.sources.scratch import materialize_with_metrics

_MAX_IN_MEMORY_FINGERPRINTS = 2**22


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for each input row.

    Texts are compared byte for byte, with null treated as empty. The largest doc_id in each group
    is kept. A null ID is kept only if all IDs in its group are null. Duplicate rows all count
    towards ``group_size`` and get the same result. Other columns are ignored, and empty input gives
    empty output. Lowering ``fingerprint_bits`` compares more texts but does not change the result.
    """
    return _mark_duplicates(docs, fingerprint_bits).drop("row_key")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per text, as chosen by ``find_exact_duplicates``, preserving all columns."""
    return apply_keep_decisions(docs, _mark_duplicates(docs, 64))


def _mark_duplicates(docs: DataFrame, fingerprint_bits: int) -> DataFrame:
    fingerprint = _fingerprint(fingerprint_bits).alias("fingerprint")
    digests, metrics = materialize_with_metrics(
        docs.select(row_key(), fingerprint, text_digest().alias("digest")),
        rows=F.count("*"),
    )
    duplicate_fingerprints = _find_duplicate_fingerprints(
        digests.select("fingerprint"), metrics["rows"]
    )
    texts = docs.select(
        "doc_id", fingerprint, text_or_empty().cast("binary").alias("content")
    )
    duplicate_groups = (
        join_lookup(texts, duplicate_fingerprints, ["fingerprint"], "semi")
        .groupBy("content")
        .agg(F.max("doc_id").alias("largest_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .select(F.unhex(F.sha2("content", 256)).alias("digest"), "largest_id", "copies")
    )
    doc_id = F.col("row_key.doc_id")
    keep_id = F.coalesce("largest_id", doc_id)
    return join_lookup(digests, duplicate_groups, ["digest"], "left").select(
        doc_id.alias("doc_id"),
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        doc_id.eqNullSafe(keep_id).alias("kept"),
        F.translate(F.hex("digest"), "ABCDEF", "abcdef").alias("text_sha256"),
        "row_key",
    )


def _fingerprint(num_bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(text_or_empty()), 64 - num_bits)


def _find_duplicate_fingerprints(fingerprints: DataFrame, num_rows: int) -> DataFrame:
    """Return the fingerprints that occur more than once in the merged filters."""
    ship_library(fingerprints.sparkSession)
    num_shards = np.uint64(shard_count(fingerprints.sparkSession, num_rows))

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, _MAX_IN_MEMORY_FINGERPRINTS):
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            values = values[np.argsort(values % num_shards)]
            bounds = run_bounds(values % num_shards)
            shards = np.split(values, bounds[1:-1])
            filters = [CountingQuotientFilter.of(shard)._asdict() for shard in shards]
            shard_ids = pa.array(values[bounds[:-1]] % num_shards, pa.int32())
            yield pa.RecordBatch.from_pylist(filters).append_column("shard", shard_ids)

    def merge_filters(filters: pa.Table) -> pa.Table:
        partial_filters = (
            CountingQuotientFilter(**row)
            for row in filters.drop_columns("shard").to_pylist()
        )
        values, counts = CountingQuotientFilter.merge(partial_filters).entries()
        return pa.table({"fingerprint": values[counts > 1].view(np.int64)})

    filters = fingerprints.mapInArrow(build_filters, f"{FILTER_SCHEMA}, shard INT")
    return group_by_shard(filters).applyInArrow(merge_filters, "fingerprint BIGINT")
