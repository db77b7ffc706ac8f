"""Token counts for every prefix of a text, so length queries do not need to re-tokenize it.

Truncating a token list gives the wrong count for the truncated text, because its trailing tokens
change. ``prefix_counts`` stores the exact count at each character. Once that column is written, the
other functions evaluate any token budget from it in plain SQL.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.llm.support.arrays import to_list_array
from topicmill.llm.support.workers import select_worker_input, split_batches_by_bytes
from topicmill.llm.tokens.prefix_bpe import PrefixCounter, require_plain_byte_level
from topicmill.llm.tokens.words import SLICE_BYTES, WordCache, broadcast_tokenizer


def prefix_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return doc_id, text and ``prefix_tokens`` for each row.

    The n-th element of ``prefix_tokens`` is the token count of the first n characters.

    The tokenizer must be a byte-level BPE ``tokenizers`` file; no BOS or EOS token is added. Null
    text becomes an empty string with an empty list. Rows are independent, so null IDs and duplicate
    rows pass through. Other columns are ignored, and empty input produces empty output.
    """
    tokenizer_json = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    require_plain_byte_level(tokenizer_json.value)

    def count_prefix_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, SLICE_BYTES):
            deltas = _build_steps_cache(tokenizer_json.value)(batch["text"])
            bounds = deltas.offsets.to_numpy()
            prefix_sums = np.zeros(bounds[-1] + 1, np.int32)
            np.cumsum(deltas.values.to_numpy(), out=prefix_sums[1:])
            counts = prefix_sums[1:] - np.repeat(
                prefix_sums[bounds[:-1]], np.diff(bounds)
            )
            yield batch.append_column("prefix_tokens", to_list_array(counts, bounds))

    schema = "doc_id BIGINT, text STRING, prefix_tokens ARRAY<INT>"
    return select_worker_input(docs).mapInArrow(count_prefix_tokens, schema)


def total_tokens() -> Column:
    """Return the token count of the full text."""
    return tokens_in_prefix(F.size("prefix_tokens"))


def tokens_in_prefix(num_chars: Column | int) -> Column:
    """Return the token count of the text truncated to ``num_chars`` characters."""
    last_index = F.least(F.lit(num_chars), F.size("prefix_tokens")).cast("int") - 1
    return F.coalesce(F.get("prefix_tokens", last_index), F.lit(0)).cast("bigint")


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length in characters of the longest prefix with at most ``budget`` tokens.

    Counts can decrease as a word is completed, so the search starts from the end.
    """
    within_budget = F.transform(
        F.reverse("prefix_tokens"), lambda count: count <= budget
    )
    position_from_end = F.array_position(F.array_append(within_budget, True), True)
    return (F.size("prefix_tokens") + 1 - position_from_end).cast("int")


def truncate_to_budget(budget: Column | int) -> Column:
    """Truncate the text to its longest prefix with at most ``budget`` tokens."""
    return F.left("text", max_prefix_length(budget))


@lru_cache(maxsize=1)
def _build_steps_cache(tokenizer_json: str) -> WordCache:
    counter = PrefixCounter(tokenizer_json)
    return WordCache(lambda words: list(map(counter.steps, words)))
