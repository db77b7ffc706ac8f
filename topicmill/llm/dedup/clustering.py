"""Skew-tolerant clustering of similar texts into connected components.

1. Compute LSH band keys for every text. Texts that share no bucket with a different text need no
   comparison and are never shuffled. The rest are the *candidates*, one node per distinct text.
2. Assign each candidate to one tile based on its leader, which is chosen from its buckets. This
   connects nearly all duplicates while shuffling each text only once.
3. A bucket stays *open* while it has texts from different components that have not been compared.
   A small open bucket becomes one tile. A large one first compares one representative per
   component, if they fit in a tile, which cheaply merges the fragments of a large cluster.
4. A bucket is *crowded* if more than one block lies outside its largest component, as with pages
   that share a template. ``assign_neighbourhoods`` splits it into groups with no possible links
   between them. Each group is compared with its most typical text, which connects variants that
   are similar to their original but not to each other.
5. In large buckets that are still open, compare every text outside the largest component with all
   others, block by block. All similar candidates get connected, and no task holds a whole bucket.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.llm.dedup.components import connected_components
from topicmill.llm.dedup.minhash import Similarity
from topicmill.llm.dedup.neighbourhoods import assign_neighbourhoods
from topicmill.llm.dedup.tiles import ANY_BAND, link_tiles
from topicmill.llm.support.arrays import (
    to_list_array,
    positions_in_row,
    row_indices,
    run_bounds,
)
from topicmill.llm.support.rows import text_digest, text_or_empty
from topicmill.llm.support.sharding import (
    BUNDLE_SCHEMA,
    ROWS_PER_SHARD,
    Shards,
    shard_count,
)
from topicmill.llm.support.texts import from_utf8_buffer, to_utf8_buffer
from topicmill.llm.support.workers import coalesce_batches, map_texts
from topicmill.operators.joins import Lookup, join_lookup, filter_by_batch_keys
from topicmill.sources.scratch import materialize, materialize_with_metrics

# Approximate block size; a block holds fewer texts if they are long. A tile is one or two blocks.
BLOCK_TEXTS = 256
BLOCK_BYTES = 2**21


def cluster_similar_texts(
    texts: DataFrame,
    similarity: Similarity,
    order: Column,
    count_shingles: bool = False,
) -> DataFrame:
    """Return the rows without ``text``, adding each component's minimum ``order`` as ``first``.

    A text without shingles is never linked, even to its exact duplicates. ``count_shingles`` adds
    the number of distinct shingles in each text as ``n_shingles``.
    """
    passthrough_cols = [name for name in texts.columns if name != "text"]
    fields = ["packed_bands", "n_shingles"] if count_shingles else ["packed_bands"]
    sketches = texts.select(
        *passthrough_cols,
        _text_fingerprint(),
        text_digest().alias("digest"),
        _compute_sketch(similarity, fields),
    )
    sketches = sketches.select(*passthrough_cols, "tag", "digest", "sketch.*")
    # Store this flag so the final pass can skip the band keys, which make up most of the data.
    sketches = sketches.withColumn("has_shingles", F.length("packed_bands") > 0)
    df, metrics = materialize_with_metrics(sketches, rows=F.count("*"))
    has_shingles = F.col("has_shingles")
    leaders = _find_bucket_leaders(
        df.filter(has_shingles), similarity.bands, metrics["rows"]
    )
    components = _ComponentLinker(
        _candidates(texts, leaders, similarity), similarity
    ).linked_texts()

    # A component ID is shorter than a digest, so the two kinds of key cannot collide.
    key = F.coalesce(F.col("component").cast("string").cast("binary"), "digest")
    df = join_lookup(df, components, ["digest"], "left")
    df = materialize(
        df.select(
            *passthrough_cols, *fields[1:], F.when(has_shingles, key).alias("key")
        )
    )
    first_per_key = df.groupBy("key").agg(
        F.min(order).alias("first"), F.count("*").alias("members")
    )
    first_per_key = first_per_key.filter("key IS NOT NULL AND members > 1").drop(
        "members"
    )
    df = join_lookup(df, first_per_key, ["key"], "left")
    return df.withColumn("first", F.coalesce("first", order)).drop("key")


def _text_fingerprint() -> Column:
    """Hash the text for bucket screening. A collision only adds an unnecessary candidate."""
    return F.xxhash64(text_or_empty()).alias("tag")


def _compute_sketch(similarity: Similarity, fields: list[str]) -> Column:
    """Build a struct of ``fields``: any of bands, packed_bands, n_shingles and signature.

    Packed keys are a single binary value, far cheaper for Spark to store and read than an array.
    """

    def sketch_batch(texts: pa.StringArray) -> pa.StructArray:
        hashes, bounds = similarity.shingles(texts)
        signatures = similarity.signatures(hashes, bounds)
        has_shingles = np.diff(bounds) > 0
        keys = similarity.band_keys(signatures[has_shingles]).ravel()
        key_bounds = np.append(0, has_shingles.cumsum()) * similarity.bands
        columns = {
            "bands": to_list_array(keys, key_bounds),
            "packed_bands": from_utf8_buffer(keys.astype("<i8"), key_bounds * 8).view(
                pa.binary()
            ),
        }
        if "n_shingles" in fields:
            columns["n_shingles"] = pa.array(_count_distinct_per_row(hashes, bounds))
        if "signature" in fields:
            # Truncation is safe: a collision in the low bits can only keep a pair from being pruned.
            columns["signature"] = pa.array(
                [row.tobytes() for row in signatures.astype("<u2")]
            )
        return pa.StructArray.from_arrays([columns[name] for name in fields], fields)

    field_types = {"bands": "ARRAY<BIGINT>", "n_shingles": "BIGINT"}
    schema = ", ".join(f"{name} {field_types.get(name, 'BINARY')}" for name in fields)
    return map_texts(sketch_batch, schema, similarity.shingles.slice_bytes).alias(
        "sketch"
    )


def _count_distinct_per_row(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sorted_hashes = np.concatenate(
        [np.sort(row) for row in np.split(hashes, bounds[1:-1])]
    )
    row_ids = row_indices(bounds)
    return np.bincount(
        row_ids[run_bounds(row_ids, sorted_hashes)[:-1]], minlength=len(bounds) - 1
    )


def _find_bucket_leaders(sketches: DataFrame, bands: int, num_texts: int) -> DataFrame:
    """Return each ``tag`` that shares a bucket, with a low-valued ``leader`` tag from its buckets.

    To avoid hot keys, a task sends only two tags per bucket to that bucket's shard. Any others are
    already known to be candidates, so they take the task-local leader and are sharded by tag.
    """
    shards = Shards(shard_count(sketches.sparkSession, num_texts * bands))

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, ROWS_PER_SHARD // bands):
            tags, row_ids = np.unique(batch["tag"].to_numpy(), return_index=True)
            keys = np.frombuffer(to_utf8_buffer(batch["packed_bands"])[0], "<i8")
            keys = keys.reshape(-1, bands)[row_ids].ravel()
            order = np.argsort(keys, kind="stable")
            keys, tags = keys[order], tags[order // bands]
            positions = positions_in_row(run_bounds(keys))
            has_leader = positions >= 2
            keys[has_leader] = tags[np.flatnonzero(has_leader) - positions[has_leader]]
            shard_ids = np.where(has_leader, tags, keys) % shards.count
            yield shards.bundle(shard_ids, [tags, keys, has_leader])

    def find_shard_leaders(
        _: int, tags: np.ndarray, keys: np.ndarray, has_leader: np.ndarray
    ) -> pa.Table:
        assigned = np.flatnonzero(has_leader)
        pending = np.flatnonzero(has_leader == 0)
        pending = pending[np.argsort(keys[pending])]
        pending_tags = tags[pending]
        bucket_bounds = run_bounds(keys[pending])
        min_tags, max_tags = (
            np.repeat(
                ufunc.reduceat(pending_tags, bucket_bounds[:-1]), np.diff(bucket_bounds)
            )
            for ufunc in (np.minimum, np.maximum)
        )
        is_shared = min_tags != max_tags
        columns = {
            "tag": np.concatenate([tags[assigned], pending_tags[is_shared]]),
            "leader": np.concatenate([keys[assigned], min_tags[is_shared]]),
        }
        return (
            pa.table(columns)
            .group_by("tag", use_threads=False)
            .aggregate([("leader", "min")])
        )

    bundles = sketches.select("tag", "packed_bands").mapInArrow(
        route_to_shards, BUNDLE_SCHEMA
    )
    shard_leaders = shards.apply(
        bundles, find_shard_leaders, "tag BIGINT, leader_min BIGINT"
    )
    return shard_leaders.groupBy("tag").agg(F.min("leader_min").alias("leader"))


def _candidates(
    texts: DataFrame, leaders: DataFrame, similarity: Similarity
) -> DataFrame:
    """Materialize one row per distinct text with a leader; ``weight`` is its size within a block."""
    distinct_texts = join_lookup(
        texts.select(_text_fingerprint(), "text"), leaders, ["tag"]
    ).distinct()
    weight = F.greatest(F.octet_length("text"), F.lit(BLOCK_BYTES // BLOCK_TEXTS))
    sketches = distinct_texts.select(
        "leader", "text", _compute_sketch(similarity, ["bands", "signature"])
    )
    return materialize(
        sketches.select(
            F.monotonically_increasing_id().alias("node"),
            F.least(weight, F.lit(BLOCK_BYTES)).alias("weight"),
            text_digest().alias("digest"),
            *("leader", "text", "sketch.*"),
        )
    )


class _ComponentLinker:
    """Runs steps 2 to 5. Each step verifies a set of tiles and updates the components."""

    def __init__(self, candidates: DataFrame, similarity: Similarity):
        self._similarity = similarity
        self._stored = candidates
        block_counts = candidates.groupBy("leader").agg(
            _count_blocks(F.sum("weight")).alias("blocks")
        )
        tile = F.xxhash64("leader", _block(F.coalesce("blocks", F.lit(1)), "leader"))
        joined = join_lookup(
            candidates, block_counts.filter("blocks > 1"), ["leader"], "left"
        )
        self._candidates = joined.withColumn("first_tile", tile).drop("blocks")
        self._components: Lookup | None = None

    def linked_texts(self) -> DataFrame:
        """Return the ``digest`` and ``component`` of every text that is similar to another."""
        first_pass_cols = {
            "tile": F.col("first_tile"),
            "is_target": F.lit(False),
            "band": F.lit(ANY_BAND),
        }
        self._verify(self._labelled().withColumns(first_pass_cols))

        buckets = self._open_buckets(self._members())
        if buckets.size:
            members = materialize(buckets.join_to(self._members(), ["bucket"]))
            large_buckets = members.filter("bucket_blocks > 1")
            tiles = _build_bucket_tiles(members.filter("bucket_blocks = 1"))
            if large_buckets.isEmpty():
                self._verify_placed(tiles)
            else:
                self._verify_placed(
                    tiles.unionByName(_build_representative_tiles(large_buckets))
                )
                large_buckets = self._without_crowds(
                    large_buckets.select("node", "weight", "band", "bucket")
                )
                self._verify_placed(
                    _build_block_pair_tiles(self._with_components(large_buckets))
                )
        return self._components.join_to(self._candidates, ["node"]).select(
            "digest", "component"
        )

    def _without_crowds(self, members: DataFrame) -> DataFrame:
        """Split all open buckets by neighbourhood if any of them is crowded (step 4)."""
        layouts = _compute_bucket_layouts(self._with_components(members)).filter(
            "outer_blocks > 0"
        )
        layouts, metrics = materialize_with_metrics(
            layouts, crowded=F.count_if(F.col("outer_blocks") > 1)
        )
        if not metrics["crowded"]:
            return members
        open_members = filter_by_batch_keys(members, layouts, ["bucket"])
        texts = filter_by_batch_keys(self._stored, open_members, ["node"])
        neighbourhoods = Lookup.computed(assign_neighbourhoods(texts, self._similarity))
        weighted_nodes = neighbourhoods.join_to(
            self._stored.select("node", "weight"), ["node"]
        )
        self._verify_placed(_build_centre_tiles(weighted_nodes))
        unbanded = weighted_nodes.withColumns(
            {"band": F.lit(ANY_BAND), "bucket": F.lit(0)}
        )
        bucketings = neighbourhoods.join_to(open_members, ["node"]).unionByName(
            unbanded
        )
        bucketings = bucketings.withColumn(
            "bucket", F.xxhash64("band", "bucket", "neighbourhood")
        )
        rebucketed = _choose_cheaper_bucketing(
            materialize(self._with_components(bucketings))
        )
        return materialize(rebucketed.select(*members.columns))

    def _labelled(self) -> DataFrame:
        return self._with_components(self._candidates)

    def _with_components(self, nodes: DataFrame) -> DataFrame:
        if self._components is None:
            return nodes.withColumn("component", F.col("node"))
        joined = self._components.join_to(nodes, ["node"], "left")
        return joined.withColumn("component", F.coalesce("component", "node"))

    def _members(self) -> DataFrame:
        buckets = F.posexplode("bands").alias("band", "bucket")
        return self._labelled().select(
            "node", "component", "weight", "first_tile", buckets
        )

    @staticmethod
    def _open_buckets(members: DataFrame) -> Lookup:
        is_open = (F.min("component") != F.max("component")) & (
            F.min("first_tile") != F.max("first_tile")
        )
        buckets = members.groupBy("bucket").agg(
            is_open.alias("is_open"),
            _count_blocks(F.sum("weight")).alias("bucket_blocks"),
        )
        return Lookup.computed(buckets.filter("is_open").drop("is_open"))

    def _verify_placed(self, tile_assignments: DataFrame) -> None:
        tile_lookup = Lookup.computed(tile_assignments)
        if tile_lookup.size:
            self._verify(tile_lookup.join_to(self._labelled(), ["node"]))

    def _verify(self, members: DataFrame) -> None:
        edges = link_tiles(members, self._similarity)
        if self._components is not None:
            edges = edges.union(self._components.rows)
        self._components = Lookup.computed(connected_components(edges))


def _build_bucket_tiles(members: DataFrame) -> DataFrame:
    return members.selectExpr("node", "bucket AS tile", "false AS is_target", "band")


def _build_representative_tiles(members: DataFrame) -> DataFrame:
    """For each bucket, sample one node per component and build a tile if they fit in a block."""
    representative = F.min_by(F.struct("node", "weight"), F.xxhash64("node", "bucket"))
    representatives = members.groupBy("bucket", "component").agg(
        representative.alias("chosen")
    )
    representatives = materialize(representatives.select("bucket", "chosen.*"))
    block_counts = representatives.groupBy("bucket").agg(
        _count_blocks(F.sum("weight")).alias("blocks")
    )
    return join_lookup(
        representatives, block_counts.filter("blocks = 1"), ["bucket"]
    ).selectExpr("node", "bucket AS tile", "false AS is_target", f"{ANY_BAND} AS band")


def _build_centre_tiles(nodes: DataFrame) -> DataFrame:
    """Build tiles pairing a neighbourhood's highest-``commonness`` text with each of its blocks."""
    centres = nodes.groupBy("neighbourhood").agg(
        F.max_by("node", "commonness").alias("centre"),
        _count_blocks(F.sum("weight")).alias("blocks"),
    )
    num_blocks = F.col("blocks")
    is_target = F.col("node") != F.col("centre")
    own_block = F.array(_block(num_blocks, "neighbourhood"))
    block_ids = F.when(is_target, own_block).otherwise(
        F.sequence(F.lit(0), num_blocks - 1)
    )
    assignments = join_lookup(nodes, centres, ["neighbourhood"]).withColumn(
        "block", F.explode(block_ids)
    )
    return assignments.select(
        "node",
        F.xxhash64("neighbourhood", "block").alias("tile"),
        is_target.alias("is_target"),
        F.lit(ANY_BAND).alias("band"),
    )


def _choose_cheaper_bucketing(bucketings: DataFrame) -> DataFrame:
    """Use one bucket or per-band buckets for each neighbourhood, whichever replicates less data."""
    bucketings = bucketings.withColumn("is_whole", F.col("band") == ANY_BAND)
    keys = ["neighbourhood", "is_whole"]
    replication_cost = F.expr(
        "sum(outer_blocks * (outer_blocks + 2 * inner_blocks)) AS copies"
    )
    costs = (
        _compute_bucket_layouts(bucketings, *keys).groupBy(keys).agg(replication_cost)
    )
    cheapest = costs.groupBy("neighbourhood").agg(
        F.min_by("is_whole", "copies").alias("is_whole")
    )
    return join_lookup(bucketings, cheapest, keys, "semi")


def _compute_bucket_layouts(members: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each bucket's ``largest`` component and the block counts inside and outside it."""
    component_weights = members.groupBy("bucket", *passthrough_cols, "component").agg(
        F.sum("weight").alias("weight")
    )
    return component_weights.groupBy("bucket", *passthrough_cols).agg(
        F.max_by("component", "weight").alias("largest"),
        _count_blocks(F.sum("weight") - F.max("weight")).alias("outer_blocks"),
        _count_blocks(F.max("weight")).alias("inner_blocks"),
    )


def _build_block_pair_tiles(members: DataFrame) -> DataFrame:
    """Build a tile for each pair of a bucket's blocks, unless both are in its largest component."""
    outer = F.col("outer_blocks")
    inner = F.col("inner_blocks")
    is_outer = F.col("component") != F.col("largest")
    own_block = F.when(is_outer, _block(outer, "bucket")).otherwise(
        outer + _block(inner, "bucket")
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_outer, outer + inner).otherwise(outer) - 1
    )
    assignments = join_lookup(
        members, _compute_bucket_layouts(members).filter(outer > 0), ["bucket"]
    ).select(
        "node",
        "bucket",
        "band",
        own_block.alias("own"),
        F.explode(paired_blocks).alias("other"),
    )
    return assignments.selectExpr(
        "node",
        "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
        "own > other AS is_target",
        "band",
    )


def _count_blocks(weight: Column) -> Column:
    return F.ceil(weight / BLOCK_BYTES)


def _block(num_blocks: Column, group: str) -> Column:
    return F.pmod(F.xxhash64(group, "node"), num_blocks)
