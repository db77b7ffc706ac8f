"""Candidate verification in *tiles*: small groups of texts compared pairwise within one task.

Candidate pairs are never materialized as rows. A tile emits only the edges needed to connect its
similar texts, and skips pairs that are already connected.
"""

from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from topicmill.llm.dedup.minhash import Similarity
from topicmill.llm.support.arrays import lengths_to_bounds, row_slices, run_bounds
from topicmill.llm.support.texts import to_utf8_buffer

ANY_BAND = -1
_COLUMNS = (
    "tile",
    "is_target",
    "band",
    "node",
    "component",
    "text",
    "bands",
    "signature",
)


def link_tiles(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return edges (a, b) between the nodes of similar texts in the same ``tile``.

    If some members of a tile are marked ``is_target``, the others are compared only with those.
    A tile built from one ``band``'s bucket considers only pairs that share no earlier band, so no
    pair is verified in multiple buckets.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches, similarity.shingles.slice_bytes):
            pairs = np.array(
                list(_find_similar_pairs(batch, similarity)), np.int64
            ).reshape(-1, 2)
            yield pa.record_batch(
                list(batch["node"].to_numpy()[pairs.T]), names=["a", "b"]
            )

    partitioned = members.select(*_COLUMNS).repartition("tile")
    partitioned = partitioned.sortWithinPartitions("tile", "is_target", "node")
    return partitioned.mapInArrow(find_edges, "a BIGINT, b BIGINT")


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile so that every batch ends on a tile boundary."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        starts = run_bounds(rows["tile"].to_numpy())[:-1]
        byte_offsets = lengths_to_bounds(pc.binary_length(rows["text"]).to_numpy())[
            starts
        ]
        for tile_slice in row_slices(byte_offsets, max_bytes):
            yield rows[starts[tile_slice.start] : starts[tile_slice.stop]]
        pending = [rows[starts[-1] :]]
    yield from pending


def _find_similar_pairs(
    batch: pa.RecordBatch, similarity: Similarity
) -> Iterator[tuple[int, int]]:
    """Yield row index pairs that share a band and pass both pruning and exact verification."""
    hashes, bounds = similarity.shingles(batch["text"])
    bands = batch["bands"].flatten().to_numpy().reshape(len(batch), -1)
    signatures = np.frombuffer(to_utf8_buffer(batch["signature"])[0], "<u2").reshape(
        len(batch), -1
    )
    components = batch["component"].to_numpy().copy()
    tile_bands = batch["band"].to_pylist()
    is_target = batch["is_target"].to_pylist()

    @cache
    def get_shingle_set(row: int) -> np.ndarray:
        shingles = np.sort(hashes[bounds[row] : bounds[row + 1]])
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    for tile_start, tile_end in pairwise(run_bounds(batch["tile"].to_numpy()).tolist()):
        first_target = tile_end - sum(is_target[tile_start:tile_end])
        for row in range(tile_start, min(first_target, tile_end - 1)):
            start = first_target if first_target < tile_end else row + 1
            candidates = start + np.flatnonzero(
                components[start:tile_end] != components[row]
            )
            band_matches = bands[candidates] == bands[row]
            is_candidate = band_matches.any(axis=1)
            if tile_bands[row] != ANY_BAND:
                is_candidate &= band_matches.argmax(axis=1) == tile_bands[row]
            candidates = similarity.survivors(signatures, row, candidates[is_candidate])
            if not len(candidates):
                continue
            candidate_sets = [get_shingle_set(other) for other in candidates.tolist()]
            for other in candidates[
                similarity.confirmed(get_shingle_set(row), candidate_sets)
            ].tolist():
                if components[other] != components[row]:
                    tile_components = components[tile_start:tile_end]
                    tile_components[tile_components == components[other]] = components[
                        row
                    ]
                    yield row, other
