"""Distributed union-find: tasks contract bounded partitions of the edges until few edges remain."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.llm.support.arrays import mix64
from topicmill.llm.support.workers import ship_library
from topicmill.operators.joins import Lookup, join_lookup
from topicmill.sources.scratch import materialize, materialize_with_metrics

LINKS_PER_TASK = 2**20


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` that is connected to another with the smallest node in its ``component``.

    Edges (a, b) are partitioned by edge hash, so a high-degree node causes no skew. Every node is
    merged into a root that some task found for it, and the edges between different roots are then
    processed recursively. Roots are chosen by hash, so even chains shrink geometrically.
    """
    ship_library(edges.sparkSession)
    distinct_edges = (
        edges.filter("a != b")
        .selectExpr("least(a, b) a", "greatest(a, b) b")
        .distinct()
    )
    edges, metrics = materialize_with_metrics(distinct_edges, links=F.count("*"))
    num_tasks = max(1, -(-metrics["links"] // links_per_task))
    partitions = edges.withColumn(
        "share", F.pmod(F.xxhash64("a", "b"), F.lit(num_tasks))
    ).groupBy("share")

    def label_partition(partition: pa.Table) -> pa.Table:
        return _find_local_components(
            partition["a"].to_numpy(), partition["b"].to_numpy(), seed=metrics["links"]
        )

    local_components = partitions.applyInArrow(
        label_partition, "node BIGINT, smallest BIGINT, root BIGINT, rank BIGINT"
    )
    if num_tasks == 1:
        return local_components.selectExpr("node", "smallest AS component")

    roots = Lookup.computed(
        local_components.groupBy("node").agg(F.min_by("root", "rank").alias("root"))
    )
    root_edges = _replace(materialize(_replace(edges, "a", roots)), "b", roots)
    root_components = Lookup.computed(connected_components(root_edges, links_per_task))
    members = materialize(_replace(roots.rows, "root", root_components))
    component_ids = members.groupBy("root").agg(F.min("node").alias("component"))
    return join_lookup(members, component_ids, ["root"]).select("node", "component")


def _find_local_components(src: np.ndarray, dst: np.ndarray, seed: int) -> pa.Table:
    """Return each node with the smallest and the lowest-ranked node reachable via these edges."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    labels = _union_find(len(nodes), endpoints[: len(src)], endpoints[len(src) :])
    ranks = mix64(nodes ^ seed).view(np.int64)
    rank_order = np.argsort(ranks)
    min_positions = np.full(len(nodes), len(nodes))
    np.minimum.at(min_positions, labels[rank_order], np.arange(len(nodes)))
    roots = rank_order[min_positions[labels]]
    return pa.table(
        {
            "node": nodes,
            "smallest": nodes[labels],
            "root": nodes[roots],
            "rank": ranks[roots],
        }
    )


def _union_find(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run vectorized union-find: attach higher-numbered roots to lower ones, then compress paths."""
    parents = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        is_unmerged = parents[src] != parents[dst]
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
    return parents


def _replace(df: DataFrame, column: str, mapping: Lookup) -> DataFrame:
    """Remap the node IDs in ``column``, leaving unmapped IDs unchanged."""
    joined = mapping.renamed(column, "target").join_to(df, [column], "left")
    return joined.withColumn(column, F.coalesce("target", column)).select(*df.columns)
