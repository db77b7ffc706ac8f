"""Separate texts that collide in the same LSH buckets because they share a passage or template.

Each text's shingles are ranked by descending frequency. The rarest shingle two texts share has a
rank of at least their overlap in both, so similar texts must share one of their rarer shingles
(prefix and positional filtering, Xiao et al., 2008). Boilerplate ranks first, so it does not
connect texts. The cost is linear in the number of shingles, and pairs are never enumerated.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicmill.llm.dedup.components import connected_components
from topicmill.llm.dedup.minhash import Similarity
from topicmill.llm.support.arrays import to_list_array
from topicmill.llm.support.workers import map_texts
from topicmill.operators.joins import join_lookup
from topicmill.sources.scratch import materialize


def assign_neighbourhoods(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Map (node, text) rows to node, ``neighbourhood`` and mean shingle ``commonness``.

    Similar texts always share a neighbourhood. A text missing from the output is similar to no other.
    """
    prefix_shingles = materialize(_select_prefix_shingles(texts, similarity))
    # The smaller of two similar texts could match one of its own size, so it is eligible as the hub
    # of their shared shingle. The chosen hub is therefore no larger, and both texts link to it.
    hubs = prefix_shingles.filter("size <= largest_partner").groupBy("shingle")
    hubs = hubs.agg(F.min(F.struct("size", "node")).alias("hub"))
    edges = join_lookup(prefix_shingles, hubs, ["shingle"]).filter(
        "hub.size <= largest_partner"
    )
    components = connected_components(edges.selectExpr("node AS a", "hub.node AS b"))
    nodes = prefix_shingles.groupBy("node").agg(F.max("commonness").alias("commonness"))
    return components.withColumnRenamed("component", "neighbourhood").join(
        nodes, "node"
    )


def _select_prefix_shingles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Select the shingles that could be the rarest one a text shares with a similar text.

    The text has ``size`` shingles, and the similar text can have at most ``largest_partner``.
    """
    shingles = _explode_shingles(texts, similarity)
    shared_counts = shingles.groupBy("shingle").count().filter("count > 1")
    rank_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = join_lookup(shingles, shared_counts, ["shingle"]).select(
        *("node", "size", "shingle"),
        F.row_number().over(rank_window).cast("bigint").alias("rank"),
        (F.sum("count").over(full_window) / F.col("size")).alias("commonness"),
    )
    numerator, denominator = similarity.ratio.as_integer_ratio()
    max_match_size = F.expr(f"rank * {numerator + denominator} div {numerator} - size")
    prefix_shingles = ranked.filter(
        F.col("rank") * denominator >= F.col("size") * numerator
    )
    return prefix_shingles.withColumn("largest_partner", max_match_size).drop("rank")


def _explode_shingles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per ``node`` and distinct ``shingle``, with the shingle set's ``size``."""

    def hash_shingles(batch: pa.StringArray) -> pa.ListArray:
        hashes, bounds = similarity.shingles(batch)
        return to_list_array(hashes.view(np.int64), bounds)

    shingle_hashes = map_texts(
        hash_shingles, "ARRAY<BIGINT>", similarity.shingles.slice_bytes
    )
    shingle_sets = texts.select(
        "node", F.array_distinct(shingle_hashes).alias("members")
    )
    shingle_sets = shingle_sets.withColumn("size", F.size("members").cast("bigint"))
    return shingle_sets.select(
        "node", "size", F.explode_outer("members").alias("shingle")
    )
