"""Encode a corpus as word IDs, using a vocabulary that is too large to broadcast.

Documents are stored in blocks of several megabytes. Only each block's distinct words are counted
and joined with the vocabulary, so a frequent word costs one row per block. IDs are frequency ranks,
so they compress well and a word's count can be looked up by ID in a small table.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.llm.support.arrays import to_list_array, lengths_to_bounds
from topicmill.llm.support.sharding import compress, decompress
from topicmill.llm.support.texts import Words
from topicmill.llm.support.workers import select_worker_input, split_batches_by_bytes
from topicmill.sources.scratch import materialize

# The same BOUNDARY ID marks both the start and the end of a document.
BOUNDARY, UNKNOWN, _FIRST_WORD = 0, 1, 2
BLOCK_BYTES = 14 * 2**20
_BLOCK_SCHEMA = (
    "first_row BIGINT, doc_ids ARRAY<BIGINT>, trains ARRAY<BOOLEAN>, lengths ARRAY<BIGINT>, "
    "size INT, planes ARRAY<BINARY>"
)


def split_into_blocks(docs: DataFrame, is_train: Column) -> DataFrame:
    """Split documents into materialized, dictionary-encoded blocks.

    Each block has its own dictionary of ``words``, with their ``counts`` in training documents.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, BLOCK_BYTES):
            words = Words.of(pc.ascii_lower(batch["text"]))
            encoded = words.strings().dictionary_encode()
            lengths = np.diff(words.bounds)
            local_ids = encoded.indices.to_numpy()
            train_mask = np.repeat(
                batch["trains"].to_numpy(zero_copy_only=False), lengths
            )
            counts = np.bincount(
                local_ids[train_mask], minlength=len(encoded.dictionary)
            )
            yield pa.record_batch(
                {
                    "first_row": batch["row"][:1],
                    "doc_ids": _as_single_list(batch["doc_id"]),
                    "trains": _as_single_list(batch["trains"]),
                    "lengths": _as_single_list(lengths),
                    "size": pa.array([len(local_ids)], pa.int32()),
                    "planes": pa.array([compress([local_ids])]),
                    "words": _as_single_list(encoded.dictionary),
                    "counts": _as_single_list(counts),
                }
            )

    cols = [
        is_train.eqNullSafe(True).alias("trains"),
        F.monotonically_increasing_id().alias("row"),
    ]
    schema = f"{_BLOCK_SCHEMA}, words ARRAY<STRING>, counts ARRAY<BIGINT>"
    return materialize(
        select_worker_input(docs, *cols).mapInArrow(encode_blocks, schema)
    )


def build_vocabulary(blocks: DataFrame) -> DataFrame:
    """Return each training ``word`` with its ``count`` and its word ID (``number``)."""
    block_counts = blocks.select(F.inline(F.arrays_zip("words", "counts"))).filter(
        "counts > 0"
    )
    counts = block_counts.groupBy(F.col("words").alias("word")).agg(
        F.sum("counts").alias("count")
    )
    sorted_words = materialize(counts).orderBy(F.desc("count"), "word")
    position_cols = {
        "part": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    sorted_words = materialize(sorted_words.withColumns(position_cols))

    # One row per partition keeps both the unpartitioned window and the broadcast small.
    stats = sorted_words.groupBy("part").agg(
        F.count("*").alias("words"), F.max("place").alias("last")
    )
    last_word_id = F.sum("words").over(Window.orderBy("part")) + _FIRST_WORD - 1
    partition_offsets = stats.select(
        "part", (last_word_id - F.col("last")).alias("shift")
    )
    words_with_offsets = sorted_words.join(F.broadcast(partition_offsets), "part")
    return words_with_offsets.selectExpr("word", "count", "place + shift AS number")


def remap_word_ids(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace block-local word IDs with global vocabulary IDs."""

    def remap_block(block: pa.Table, block_id_map: pa.Table) -> pa.Table:
        (local_ids,) = decompress(block)
        global_ids = np.full(local_ids.max(initial=0) + 1, UNKNOWN)
        global_ids[block_id_map["code"].to_numpy()] = block_id_map["number"].to_numpy()
        planes = pa.array([compress([global_ids[local_ids]])])
        return block.drop_columns("planes").append_column("planes", planes)

    words = blocks.select("first_row", F.posexplode("words").alias("code", "word"))
    id_map = materialize(
        words.join(vocabulary, "word").select("first_row", "code", "number")
    )
    grouped = blocks.drop("words", "counts").groupBy("first_row")
    return grouped.cogroup(id_map.groupBy("first_row")).applyInArrow(
        remap_block, _BLOCK_SCHEMA
    )


@dataclass(frozen=True)
class Block:
    """A decompressed block with global word IDs, as read by a task.

    A document's ``tokens`` are its word IDs followed by one boundary token.
    """

    doc_ids: pa.Array
    rows: np.ndarray
    trains: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def each(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["Block"]:
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            lengths = row["lengths"].flatten().to_numpy()
            yield cls(
                doc_ids=row["doc_ids"].flatten(),
                rows=row["first_row"][0].as_py() + np.arange(len(lengths)),
                trains=row["trains"].flatten().to_numpy(zero_copy_only=False),
                tokens=np.insert(decompress(row)[0], lengths.cumsum(), BOUNDARY),
                bounds=lengths_to_bounds(lengths + 1),
            )

    def per_token(self, values: np.ndarray) -> np.ndarray:
        """Repeat each document's value for every token in that document."""
        return np.repeat(values, np.diff(self.bounds))

    def trigrams(self) -> list[np.ndarray]:
        """Return the trigram (w1, w2, w3) ending at each token, as the columns [w2, w3, w1]."""
        w2 = np.roll(self.tokens, 1)
        w1 = np.where(w2 == BOUNDARY, BOUNDARY, np.roll(w2, 1))
        return [w2, self.tokens, w1]


@dataclass(frozen=True)
class WordCounts:
    """Run-length encoded training counts, indexed by word ID.

    N tokens have fewer than sqrt(2 N) distinct counts, which bounds the size of this table.
    """

    run_lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame, num_docs: int) -> "WordCounts":
        runs = vocabulary.groupBy("count").agg(F.count("*").alias("words")).toArrow()
        runs = runs.sort_by([("count", "descending")])
        return cls(
            np.concatenate([[1, 1], runs["words"].to_numpy()]),
            np.concatenate([[num_docs, 0], runs["count"].to_numpy()]),
        )

    @cached_property
    def tokens(self) -> int:
        return int(self.run_lengths @ self.counts)

    @cached_property
    def distinct(self) -> int:
        return int(self.run_lengths[self.counts > 0].sum())

    def __getitem__(self, word_ids: np.ndarray) -> np.ndarray:
        return self.counts[
            np.searchsorted(self.run_lengths.cumsum(), word_ids, "right")
        ]

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities with add-0.1 smoothing. Unknown words share one entry."""
        return (counts + 0.1) / (self.tokens + 0.1 * (self.distinct + 1))


def _as_single_list(items: np.ndarray | pa.Array) -> pa.ListArray:
    return to_list_array(items, np.array([0, len(items)]))
