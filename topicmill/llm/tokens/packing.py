"""Pack tokenised documents into as few training sequences as possible, splitting only long ones.

``split_into_pieces`` tokenises the documents, ``pack`` assigns the pieces to sequences, and
``assemble_sequences`` concatenates their token ids. Bin packing itself shuffles only lengths.
"""

from collections.abc import Iterator
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.llm.support.arrays import (
    to_list_array,
    lengths_to_bounds,
    positions_in_row,
    row_indices,
)
from topicmill.llm.support.texts import from_utf8_buffer, to_utf8_buffer
from topicmill.llm.support.workers import (
    select_worker_input,
    split_batches_by_bytes,
    ship_library,
)
from topicmill.llm.tokens.bin_packing import DualFeasibleFunction, best_fit_decreasing
from topicmill.llm.tokens.words import (
    SLICE_BYTES,
    WordCache,
    encode,
    load_tokenizer,
    broadcast_tokenizer,
)
from topicmill.sources.scratch import materialize_with_metrics

_PLACEMENT_COLUMNS = ("sequence_id", "offset", "partition_sequences", "partition_bound")


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece (0-based), start, length, ``ids`` (little-endian uint32).

    ``end_id`` is appended to every document, so a null or empty text yields one single-token piece.
    Only documents longer than ``capacity`` are split, into full pieces and a remainder. Rows are
    processed independently, including null ids and duplicates. Other columns are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, SLICE_BYTES):
            tokens = _build_token_ids_cache(tokenizer_broadcast.value)(batch["text"])
            token_bounds = tokens.offsets.to_numpy()
            ids = np.insert(tokens.values.to_numpy(), token_bounds[1:], end_id).astype(
                "<u4"
            )
            doc_lengths = np.diff(token_bounds).astype(np.int64) + 1
            piece_bounds = lengths_to_bounds(-(-doc_lengths // capacity))
            doc_indices = row_indices(piece_bounds)
            piece_indices = positions_in_row(piece_bounds)
            lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": from_utf8_buffer(ids, lengths_to_bounds(lengths * 4)).view(
                        pa.binary()
                    ),
                }
            )

    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return select_worker_input(docs).mapInArrow(tokenize_and_split, schema)


def pack(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = 50_000,
    max_exchanges: int = 4,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset`` within that sequence.

    Pieces are hash-partitioned into groups of about ``partition_pieces``, each packed with best-fit
    decreasing. ``partition_bound`` is a partition's share of the best global lower bound. If
    ``partition_sequences`` exceeds it, the partition has an optimality gap and releases its
    underfilled sequences. All partitions also release some sequences of short pieces as filler.
    Released sequences are repartitioned and repacked, and a new packing is accepted only if it has
    fewer sequences. This repeats while gaps remain and the packing improves.

    Every row is placed exactly once, including duplicates; length ties are broken by input order. A
    ``length`` that is null, negative or above the capacity raises ``ValueError``. Existing output
    columns are overwritten and all others are preserved. Empty input yields empty output.
    """
    ship_library(pieces.sparkSession)
    length = F.col("length").cast("bigint")
    piece = F.struct("*").alias("piece")
    item_id = F.monotonically_increasing_id().alias("item")
    items, metrics = materialize_with_metrics(
        pieces.drop(*_PLACEMENT_COLUMNS).select(item_id, length, piece),
        released=F.count("*"),
        fitting=F.count_if(length.between(0, capacity)),
    )
    if metrics["fitting"] < metrics["released"]:
        raise ValueError(f"every piece needs a length from 0 to {capacity}")

    # Safe to collect: there are at most capacity + 1 distinct lengths.
    histogram = items.groupBy("length").count().toArrow().sort_by("length")
    dual_function = DualFeasibleFunction.strongest(
        *(c.to_numpy() for c in histogram), capacity
    )
    pending = items.selectExpr("item", "length", "item AS sequence_id", "0L AS offset")
    finalized = []
    for iteration in range(max_exchanges + 1):
        num_partitions = max(1, -(-metrics["released"] // partition_pieces))
        packed, metrics = materialize_with_metrics(
            _repack(pending, dual_function, num_partitions, seed=iteration),
            released=F.count_if("released"),
            improved=F.bool_or("improved"),
            has_gaps=F.expr("bool_or(partition_sequences > partition_bound)"),
        )
        stalled = iteration > 0 and not metrics["improved"]
        if (
            stalled
            or num_partitions == 1
            or not metrics["has_gaps"]
            or iteration == max_exchanges
        ):
            finalized.append(packed)
            break
        finalized.append(packed.filter("NOT released"))
        pending = packed.filter("released").select(*pending.columns)
    placements = reduce(DataFrame.union, finalized)
    return items.join(placements, "item").select("piece.*", *_PLACEMENT_COLUMNS)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: sequence_id, ``token_ids``, and its pieces' doc_ids and offsets."""
    ship_library(packed.sparkSession)

    @F.arrow_udf("ARRAY<INT>")
    def concat_token_ids(pieces: pa.Array) -> pa.Array:
        data, bounds = to_utf8_buffer(pieces.flatten())
        starts = lengths_to_bounds(pieces.value_lengths().to_numpy())
        return to_list_array(np.frombuffer(data, "<i4"), bounds[starts] // 4)

    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        concat_token_ids("parts.ids").alias("token_ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _repack(
    items: DataFrame,
    dual_function: DualFeasibleFunction,
    num_partitions: int,
    seed: int,
) -> DataFrame:
    """Hash-partition by sequence, repack each partition, and compute its lower bound."""
    capacity = dual_function.capacity

    def repack_partition(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("item")
        item_ids, lengths, sequence_ids, offsets = (
            rows[name].to_numpy()
            for name in ("item", "length", "sequence_id", "offset")
        )
        first_item_indices, new_offsets = best_fit_decreasing(lengths, capacity)
        improved = len(np.unique(first_item_indices)) < len(np.unique(sequence_ids))
        if improved:
            sequence_ids = item_ids[first_item_indices]
            offsets = new_offsets
        bins = np.unique(sequence_ids, return_inverse=True)[1]
        loads = np.bincount(bins, lengths)
        lower_bound = dual_function.bound(lengths)
        released = _filler_bin_mask(bins, lengths, capacity) | (
            (loads < capacity) & (len(loads) > lower_bound)
        )
        return pa.table(
            {
                "item": item_ids,
                "length": lengths,
                "sequence_id": sequence_ids,
                "offset": offsets,
                "partition_sequences": np.full(len(rows), len(loads)),
                "partition_bound": np.full(len(rows), lower_bound),
                "improved": np.full(len(rows), improved),
                "released": released[bins],
            }
        )

    bigint_fields = ", ".join(
        f"{name} BIGINT" for name in ("item", "length", *_PLACEMENT_COLUMNS)
    )
    partition = F.pmod(F.xxhash64("sequence_id", F.lit(seed)), F.lit(num_partitions))
    grouped = items.withColumn("partition", partition).groupBy("partition")
    return grouped.applyInArrow(
        repack_partition, f"{bigint_fields}, improved BOOLEAN, released BOOLEAN"
    )


def _filler_bin_mask(
    bins: np.ndarray, lengths: np.ndarray, capacity: int
) -> np.ndarray:
    """Flag the bottom sixth of bins by longest piece, except those with a piece over half capacity."""
    max_lengths = np.zeros(bins.max() + 1, np.int64)
    np.maximum.at(max_lengths, bins, lengths)
    ranks = np.argsort(np.argsort(max_lengths, kind="stable"))
    return (6 * ranks < len(max_lengths)) & (2 * max_lengths <= capacity)


@lru_cache(maxsize=1)
def _build_token_ids_cache(tokenizer_json: str) -> WordCache:
    return WordCache(partial(encode, load_tokenizer(tokenizer_json)))
