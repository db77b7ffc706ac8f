"""Document scoring with a corpus-wide trigram model stored as Elias-Fano tries.

The model is unpruned, so it grows with the corpus and cannot fit in a single task. It is split into
shards of about a million n-grams, each a file in a shared directory. Scoring shuffles trigrams to
the task that has memory-mapped their shard, which returns only per-document sums.

Text is tokenized on ASCII whitespace, with A-Z lower-cased and one end token appended.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.llm.scoring.trigram_shards import ModelLayout, Smoothing, sum_counts
from topicmill.llm.scoring.word_numbers import (
    Block,
    WordCounts,
    build_vocabulary,
    remap_word_ids,
    split_into_blocks,
)
from topicmill.llm.support.arrays import hash_columns, row_sums, run_bounds
from topicmill.llm.support.sharding import BUNDLE_SCHEMA, Shards, shard_count
from topicmill.sources.files import Folder
from topicmill.sources.scratch import (
    materialize,
    scratch_path,
    temporary_results,
    write_and_read_back,
)

MAX_HEAVY_PAIRS = 2**20


def train_and_score(
    docs: DataFrame,
    trains: Column,
    model_dir: str | None = None,
    smoothing: Smoothing = Smoothing(),
) -> DataFrame:
    """Train a ``TrigramModel`` on the rows where ``trains`` is true, then score all rows.

    The texts are read only once. An extra ``trained_on`` column flags the training rows.
    """
    model, blocks = _train(docs, trains, model_dir, smoothing)
    return _score(model, blocks)


@dataclass(frozen=True)
class TrigramModel:
    """A persisted model. ``sizes`` holds the bigram, trigram and byte counts of each shard."""

    vocabulary: DataFrame
    sizes: DataFrame
    layout: ModelLayout

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        model_dir: str | None = None,
        smoothing: Smoothing = Smoothing(),
    ) -> "TrigramModel":
        """Train on all rows, including duplicates. Save to a new directory all executors share."""
        return _train(docs, F.lit(True), model_dir, smoothing)[0]

    @classmethod
    def open(cls, spark: SparkSession, model_dir: str) -> "TrigramModel":
        """Load a previously trained model."""
        store = Folder(spark, model_dir)
        settings = store.read("model.json")
        if settings is None:
            raise FileNotFoundError(f"{model_dir} holds no finished model")
        vocabulary, sizes, heavy_pairs = (
            spark.read.parquet(f"{store.path}/{name}")
            for name in ("vocabulary", "sizes", "heavy")
        )
        words = WordCounts.of(vocabulary, settings["documents"])
        smoothing = Smoothing(**settings["smoothing"])
        return cls(
            vocabulary,
            sizes,
            _build_layout(store, settings["shards"], smoothing, words, heavy_pairs),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_tokens, n_known, train_tokens, base_score and score for each row.

        ``score`` is the text's log10 probability, and ``base_score`` is its unigram baseline.
        A null or empty text consists of just the end token. A model trained on no documents has
        only the unknown word and scores 0. Null ids and duplicate rows are preserved, other columns
        are ignored, and empty input produces empty output.
        """
        spark = docs.sparkSession
        with temporary_results(spark):
            blocks = remap_word_ids(
                split_into_blocks(docs, F.lit(False)), self.vocabulary
            )
            blocks = write_and_read_back(blocks, scratch_path(spark, "numbered"))
        return _score(self, blocks).drop("trained_on")


def _train(
    docs: DataFrame, trains: Column, model_dir: str | None, smoothing: Smoothing
) -> tuple[TrigramModel, DataFrame]:
    """Train a model and return it along with all documents encoded as blocks of word ids."""
    spark = docs.sparkSession
    store = Folder(spark, model_dir or scratch_path(spark, "trigrams"))
    with temporary_results(spark):
        blocks = split_into_blocks(docs, trains)
        vocabulary = write_and_read_back(
            build_vocabulary(blocks), f"{store.path}/vocabulary"
        )
        blocks = write_and_read_back(
            remap_word_ids(blocks, vocabulary), scratch_path(spark, "numbered")
        )
    n_tokens, n_docs = _count_tokens_and_training_docs(blocks)
    shards = Shards(shard_count(spark, n_tokens))
    words = WordCounts.of(vocabulary, n_docs)
    min_fraction = 1 / min(4 * shards.count, MAX_HEAVY_PAIRS)
    heavy_pairs = write_and_read_back(
        _find_heavy_pairs(blocks, words, min_fraction), f"{store.path}/heavy"
    )
    layout = _build_layout(store, shards.count, smoothing, words, heavy_pairs)
    broadcast_layout = spark.sparkContext.broadcast(layout)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in Block.each(batches):
            is_training = block.per_token(block.trains)
            trigrams, counts = sum_counts(
                [column[is_training] for column in block.trigrams()]
            )
            yield shards.bundle(
                broadcast_layout.value.shard_of(*trigrams), [counts, *trigrams]
            )

    def build_shard(shard: int, counts: np.ndarray, *trigrams: np.ndarray) -> pa.Table:
        return pa.Table.from_pylist(
            [broadcast_layout.value.build(shard, list(trigrams), counts)]
        )

    store.make("tries")
    schema = "shard BIGINT, bigrams BIGINT, trigrams BIGINT, bytes BIGINT"
    sizes = shards.apply(
        blocks.mapInArrow(count_trigrams, BUNDLE_SCHEMA), build_shard, schema
    )
    sizes = write_and_read_back(sizes, f"{store.path}/sizes")
    settings = {
        "documents": n_docs,
        "shards": shards.count,
        "smoothing": asdict(smoothing),
    }
    store.write_once("model.json", settings)
    return TrigramModel(vocabulary, sizes, layout), blocks


def _count_tokens_and_training_docs(blocks: DataFrame) -> tuple[int, int]:
    count_exprs = ("size + size(lengths)", "size(filter(trains, trains -> trains))")
    return blocks.selectExpr(*[f"nvl(sum({expr}), 0)" for expr in count_exprs]).first()


def _build_layout(
    store: Folder,
    shards: int,
    smoothing: Smoothing,
    words: WordCounts,
    heavy_pairs: DataFrame,
) -> ModelLayout:
    pairs, counts = (
        column.to_numpy() for column in heavy_pairs.select("pair", "count").toArrow()
    )
    return ModelLayout(store.path, shards, smoothing, words, pairs, counts)


def _find_heavy_pairs(
    blocks: DataFrame, words: WordCounts, min_fraction: float
) -> DataFrame:
    """Find bigrams exceeding ``min_fraction`` of training tokens (at most 1 / ``min_fraction``)."""
    threshold = words.tokens * min_fraction
    # Both words of a heavy-hitter bigram are at least as frequent as it is, so they have low ids.
    id_cutoff = 2 + int(words.run_lengths[2:][words.counts[2:] > threshold].sum())

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in Block.each(batches):
            previous = np.roll(block.tokens, 1)
            current = block.tokens
            mask = (
                block.per_token(block.trains)
                & (previous < id_cutoff)
                & (current < id_cutoff)
            )
            pairs = hash_columns(previous[mask], current[mask]).view(np.int64)
            yield pa.record_batch(
                list(np.unique(pairs, return_counts=True)), ["pair", "count"]
            )

    partial_counts = blocks.mapInArrow(count_pairs, "pair BIGINT, count BIGINT")
    counts = partial_counts.groupBy("pair").agg(F.sum("count").alias("count"))
    return counts.filter(F.col("count") > threshold)


def _score(model: TrigramModel, blocks: DataFrame) -> DataFrame:
    layout = blocks.sparkSession.sparkContext.broadcast(model.layout)
    costs = _compute_trigram_costs(blocks, layout, model.sizes)
    scored = _compute_unigram_scores(blocks, layout).join(costs, "row")
    return scored.select(
        *("doc_id", "trained_on", "n_tokens", "n_known"),
        F.lit(model.layout.words.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        (-F.col("cost_sum") / model.layout.smoothing.steps_per_decade).alias("score"),
    )


def _compute_trigram_costs(
    blocks: DataFrame, layout: Broadcast, sizes: DataFrame
) -> DataFrame:
    """Return each ``row`` with ``cost_sum``, the negated sum of its quantised log probabilities.

    Any task can memory-map any trie, so a shard has multiple readers when the corpus is larger than
    the model. To limit skew, a block's lookups are rerouted to another reader if they would
    overload one shard.
    """
    spark = blocks.sparkSession
    n_shards = layout.value.shards
    n_tokens, _ = _count_tokens_and_training_docs(blocks)
    readers = Shards(n_shards * -(-shard_count(spark, n_tokens) // n_shards))
    # Shards without a trie occur only when there is almost no training data.
    empty_shards = {
        shard
        for (shard,) in spark.range(n_shards).subtract(sizes.select("shard")).collect()
    }

    def route_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in Block.each(batches):
            trigrams = block.trigrams()
            rows = block.per_token(block.rows)
            shard_ids = layout.value.shard_of(*trigrams)
            shard_loads = np.bincount(shard_ids, minlength=n_shards)
            salt = int(hash_columns(rows[:1])[0] % np.uint64(readers.count))
            is_skewed = shard_loads > 4 * shard_loads.mean() + 4096
            offsets = np.where(is_skewed, salt, salt - salt % n_shards)[shard_ids]
            yield readers.bundle(
                (shard_ids + offsets) % readers.count, [offsets, rows, *trigrams]
            )

    def look_up_costs(
        reader: int, offsets: np.ndarray, rows: np.ndarray, *trigrams
    ) -> pa.RecordBatch:
        log_probs = np.empty(len(rows), np.int64)
        shard_ids = (reader - offsets) % n_shards
        order = np.argsort(shard_ids, kind="stable")
        for start, end in pairwise(run_bounds(shard_ids[order])):
            indices, shard = order[start:end], int(shard_ids[order[start]])
            columns = [column[indices] for column in trigrams]
            log_probs[indices] = layout.value.look_up(
                None if shard in empty_shards else shard, columns
            )
        doc_bounds = run_bounds(rows)
        rows = rows[doc_bounds[:-1]]
        # Aggregate adjacent rows in the same task to keep their bundles compact.
        targets = hash_columns(rows >> 10) % np.uint64(readers.count)
        return readers.bundle(targets, [rows, -row_sums(log_probs, doc_bounds)])

    def sum_costs(_: int, rows: np.ndarray, costs: np.ndarray) -> pa.Table:
        partial_costs = pa.table({"row": rows, "cost": costs})
        return partial_costs.group_by("row", use_threads=False).aggregate(
            [("cost", "sum")]
        )

    def compute_costs(block_subset: DataFrame) -> DataFrame:
        lookups = block_subset.mapInArrow(route_lookups, BUNDLE_SCHEMA)
        partial_costs = readers.apply_in_portions(lookups, look_up_costs, BUNDLE_SCHEMA)
        return materialize(
            readers.apply(partial_costs, sum_costs, "row BIGINT, cost_sum BIGINT")
        )

    # Each shuffle hop leaves a copy of the trigrams on disk until the costs are written. Splitting
    # the blocks into as many passes as there are hops limits that to one copy of the corpus.
    pass_id = F.pmod(F.xxhash64("first_row"), F.lit(readers.hops))
    return reduce(
        DataFrame.union,
        [compute_costs(blocks.filter(pass_id == n)) for n in range(readers.hops)],
    )


def _compute_unigram_scores(blocks: DataFrame, layout: Broadcast) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = layout.value.words
        for block in Block.each(batches):
            counts = words[block.tokens]
            yield pa.record_batch(
                {
                    "row": block.rows,
                    "doc_id": block.doc_ids,
                    "trained_on": block.trains,
                    "n_tokens": np.diff(block.bounds),
                    "n_known": row_sums(counts > 0, block.bounds),
                    "base_score": row_sums(
                        np.log10(words.probabilities(counts)), block.bounds
                    ),
                }
            )

    metric_fields = "n_tokens BIGINT, n_known BIGINT, base_score DOUBLE"
    return blocks.mapInArrow(
        score_batches, f"row BIGINT, doc_id BIGINT, trained_on BOOLEAN, {metric_fields}"
    )
