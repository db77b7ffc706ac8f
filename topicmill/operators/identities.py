"""Identity resolution: group addresses into one user when they share message keys.

A single key, address or identity may account for a third of all rows. To handle this skew, every
join on those columns uses a ``Lookup``, which is broadcast if small and salted otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.operators.joins import Lookup, join_lookup
from topicmill.sources.scratch import (
    materialize,
    scratch_path,
    temporary_results,
    write_and_read_back,
)


def link_identities(records: DataFrame) -> DataFrame:
    """Return each address with its ``identity`` (the smallest linked address) and component size.

    Addresses sharing a key are linked to the smallest of them rather than pairwise, so a key with
    a million addresses produces a million edges. Unlinked addresses bypass the graph computation.
    """
    key_addresses = materialize(records.select("key", "address").distinct())
    per_key = key_addresses.groupBy("key").agg(
        F.min("address").alias("smallest"), F.max("address").alias("greatest")
    )
    shared_keys = per_key.filter("key IS NOT NULL AND smallest != greatest").drop(
        "greatest"
    )
    with temporary_results(records.sparkSession):
        edges = join_lookup(key_addresses, shared_keys, ["key"]).select(
            "address", "smallest"
        )
        members = connected_components(edges.toDF("a", "b")).toDF(
            "address", "component"
        )
        members = write_and_read_back(
            members, scratch_path(records.sparkSession, "identities")
        )
    identities = members.groupBy("component").agg(
        F.min("address").alias("identity"), F.count("*").alias("addresses")
    )
    linked = join_lookup(members, identities, ["component"])
    all_addresses = (
        key_addresses.select("address").distinct().join(linked, "address", "left")
    )
    return all_addresses.selectExpr(
        "address",
        "coalesce(identity, address) AS identity",
        "coalesce(addresses, 1) AS addresses",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` with an edge (a, b) to another node to its ``component`` representative.

    Each iteration contracts nodes into lower-ranked nodes up to two hops away and keeps only the
    edges between contracted nodes. Ranks are hashes, so even a long chain roughly halves each time.
    """
    mappings = []
    remaining = Lookup.computed(_distinct_links(edges))
    while remaining.size:
        parents = Lookup.computed(_lowest_neighbours(remaining.rows))
        mapping = Lookup.computed(_relabel_nodes(parents.rows, "component", parents))
        mappings.append(mapping)
        a_relabelled = _relabel_nodes(remaining.rows, "a", mapping)
        # A salted join scans its left side twice; materialize to avoid recomputing the prior join.
        relabelled = _relabel_nodes(
            a_relabelled if mapping.is_small else materialize(a_relabelled),
            "b",
            mapping,
        )
        remaining = Lookup.computed(_distinct_links(relabelled))

    # Resolve the mappings in reverse order, so that only the final join is as large as the graph.
    components = (
        mappings.pop().rows if mappings else remaining.rows.toDF("node", "component")
    )
    for mapping in reversed(mappings):
        components = _relabel_nodes(
            mapping.rows, "component", Lookup.computed(components)
        )
    return components


def _distinct_links(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` the lowest-ranked of itself and its neighbours as its ``component``."""
    pairs = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    node_rank, neighbour_rank = (
        F.expr(f"struct(xxhash64({c}) AS rank, {c} AS node)") for c in pairs.columns
    )
    return pairs.groupBy("node").agg(
        F.least(node_rank, F.min(neighbour_rank))["node"].alias("component")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: Lookup) -> DataFrame:
    """Replace each node in ``column`` with its merge target, leaving unmapped nodes unchanged."""
    joined = mapping.renamed(column, "_target").join_to(df, [column], "left")
    return joined.withColumn(column, F.coalesce("_target", column)).select(*df.columns)
