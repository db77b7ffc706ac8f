"""Group large numbers of small integer tuples by shard.

As individual Spark rows, n-grams or band keys would take several times the space of their source
text. Instead, each task packs its tuples for a shard into a *bundle*, a single row of compressed
columns, and Spark shuffles the bundles.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession

from topicmill.llm.support.arrays import lengths_to_bounds, run_bounds
from topicmill.session import shuffle_partitions

BUNDLE_SCHEMA = "shard INT, size INT, planes ARRAY<BINARY>"
ROWS_PER_SHARD = 2**20


def shard_count(spark: SparkSession, rows: int) -> int:
    """Return the number of shards needed for each to fit in a worker's memory.

    The result is a multiple of the shuffle partition count, so all tasks get the same number.
    """
    num_partitions = shuffle_partitions(spark)
    return num_partitions * max(1, -(-rows // (num_partitions * ROWS_PER_SHARD)))


def group_by_shard(rows: DataFrame) -> GroupedData:
    """Group by ``shard``, assigning shards to partitions round-robin; hashing would cause skew."""
    return rows.repartitionById(shuffle_partitions(rows.sparkSession), "shard").groupBy(
        "shard"
    )


def compress(columns: Sequence[np.ndarray]) -> list[bytes]:
    """Compress each integer column as eight separate byte planes; unused high planes are empty."""
    planes = []
    for column in columns:
        values = np.ascontiguousarray(column, "<i8")
        byte_width = (int(values.view("<u8").max(initial=0)).bit_length() + 7) // 8
        raw_planes = np.ascontiguousarray(
            values.view(np.uint8).reshape(-1, 8)[:, :byte_width].T
        )
        planes += [pa.compress(plane, "zstd", asbytes=True) for plane in raw_planes]
        planes += [b""] * (8 - byte_width)
    return planes


def decompress(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Decode the ``size`` and ``planes`` of one or more rows into concatenated integer columns."""
    bounds = lengths_to_bounds(rows["size"].to_numpy())
    buffer = np.zeros((len(rows["planes"][0]) // 8, bounds[-1], 8), np.uint8)
    for (start, end), planes in zip(pairwise(bounds), rows["planes"].to_pylist()):
        for i, plane in enumerate(planes):
            if plane:
                content = pa.decompress(plane, end - start, "zstd")
                buffer[i // 8, start:end, i % 8] = np.frombuffer(content, np.uint8)
    return buffer.view("<i8")[:, :, 0]


@dataclass(frozen=True)
class Shards:
    """Shuffles tuples by shard: tasks pack them with ``bundle``, and ``apply`` processes each shard.

    With more shards than ``fan_out``, bundles would be too small to be efficient, so the shuffle
    takes multiple hops. Bundles first go to an intermediate shard in the target shard's group,
    which splits them further, one bounded chunk at a time.
    """

    count: int
    fan_out: int = 1024

    @property
    def hops(self) -> int:
        """The number of shuffles needed to route a tuple to its shard."""
        hops = 1
        while self.fan_out**hops < self.count:
            hops += 1
        return hops

    def bundle(
        self, shards: np.ndarray, columns: Sequence[np.ndarray]
    ) -> pa.RecordBatch:
        """Pack tuples into ``BUNDLE_SCHEMA`` rows, preserving their order within each shard."""
        return self._bundle([shards.astype(np.int64), *columns], self._group_sizes()[0])

    def apply(
        self, bundles: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Call ``func(shard, *columns)`` on each non-empty shard and return the resulting rows."""

        def process_shard(rows: pa.Table) -> pa.Table:
            return func(rows["shard"][0].as_py(), *decompress(rows)[1:])

        return group_by_shard(self._delivered(bundles)).applyInArrow(
            process_shard, schema
        )

    def apply_in_portions(
        self, bundles: DataFrame, func: Callable[..., pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Like ``apply``, but in chunks, for functions that do not need the whole shard at once.

        This makes worker memory usage independent of shard size.
        """

        def process_chunk(rows: pa.Table) -> pa.RecordBatch:
            return func(rows["shard"][0].as_py(), *decompress(rows)[1:])

        return _map_bundle_chunks(self._delivered(bundles), process_chunk, schema)

    def _group_sizes(self) -> list[int]:
        """Return the shard group size for each hop.

        All hops use the same fan-out, which keeps bundles large and intermediate shards balanced.
        """
        hops = self.hops
        hop_fan_out = next(
            n for n in range(1, self.fan_out + 1) if n**hops >= self.count
        )
        return [hop_fan_out**remaining_hops for remaining_hops in reversed(range(hops))]

    def _delivered(self, bundles: DataFrame) -> DataFrame:
        for group_size in self._group_sizes()[1:]:
            bundles = self._relay(bundles, group_size)
        return bundles

    def _relay(self, bundles: DataFrame, group_size: int) -> DataFrame:
        def rebundle(rows: pa.Table) -> pa.RecordBatch:
            return self._bundle(decompress(rows), group_size)

        return _map_bundle_chunks(bundles, rebundle, BUNDLE_SCHEMA)

    @staticmethod
    def _bundle(columns: Sequence[np.ndarray], group_size: int) -> pa.RecordBatch:
        groups = columns[0] // group_size
        order = np.argsort(
            groups.astype(np.min_scalar_type(groups.max(initial=0))), kind="stable"
        )
        bounds = run_bounds(groups[order])
        offset = TaskContext.get().partitionId() % group_size
        planes = [
            compress([c[order[a:b]] for c in columns]) for a, b in pairwise(bounds)
        ]
        return pa.record_batch(
            {
                "shard": pa.array(
                    groups[order[bounds[:-1]]] * group_size + offset, pa.int32()
                ),
                "size": pa.array(np.diff(bounds), pa.int32()),
                "planes": pa.array(planes, pa.list_(pa.binary())),
            }
        )


def _map_bundle_chunks(
    bundles: DataFrame, func: Callable[[pa.Table], pa.RecordBatch], schema: str
) -> DataFrame:
    """Stream each shard's bundles through ``func`` without loading them all into memory."""
    max_tuples = ROWS_PER_SHARD

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(func, _chunk_bundles(batches, max_tuples))

    return group_by_shard(bundles).applyInArrow(process_shard, schema)


def _chunk_bundles(
    batches: Iterator[pa.RecordBatch], max_tuples: int
) -> Iterator[pa.Table]:
    """Yield chunks of at most ``max_tuples`` tuples. An oversized bundle gets its own chunk."""
    pending, num_tuples = [], 0
    for batch in batches:
        start = 0
        for i, size in enumerate(batch["size"].to_pylist()):
            if num_tuples and num_tuples + size > max_tuples:
                yield pa.Table.from_batches([*pending, batch[start:i]])
                pending, num_tuples, start = [], 0, i
            num_tuples += size
        pending.append(batch[start:])
    if num_tuples:
        yield pa.Table.from_batches(pending)
