"""Merge-on-read tables with one row per key, maintained by a stream.

The cost of rewriting a table for every batch scales with the table size, not the batch size.
Instead, each batch is reduced to one change per key and appended, and the table's view merges the
changes by key. Merging uses min, max or sum, so results are independent of batch boundaries and
arrival order, and partial aggregation reduces a hot key to one row per task before the shuffle.
Changes are periodically compacted on disk to keep reads fast.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicmill.sources.partitioned import BatchTable
from topicmill.streaming.runner import Batch, stream_batches


@dataclass(frozen=True)
class MergeRule:
    """The storage schema, per-key aggregation and view definition of a merge-on-read table.

    ``merged_by`` maps each non-key column in the ``stored`` schema to its aggregate function.
    Merged rows that fail ``kept_if`` are dropped; those that fail ``shown_if`` are only hidden from
    the view. Compacted files are sorted by ``sorted_by`` to enable data skipping on that column.
    """

    stored: str
    keys: tuple[str, ...]
    merged_by: Mapping[str, str]
    shown: tuple[str, ...]
    shown_if: str = "true"
    kept_if: str = "true"
    sorted_by: str | None = None

    def prepare(self, table: BatchTable) -> BatchTable:
        """Create the table if it does not exist."""
        keys_sql = ", ".join(self.keys)
        merge_sql = f"SELECT {keys_sql}, {', '.join(self._aggregates())} FROM stored GROUP BY {keys_sql}"
        view_sql = (
            f"SELECT {', '.join(self.shown)} FROM ({merge_sql}) WHERE {self.shown_if}"
        )
        return table.ensure(self.stored, shown=view_sql)

    def merge(self, changes: DataFrame) -> DataFrame:
        """Aggregate changes to one row per key, dropping rows that fail ``kept_if``."""
        merged = changes.groupBy(*self.keys).agg(*map(F.expr, self._aggregates()))
        return merged.filter(self.kept_if)

    def folded(self, changes: DataFrame) -> DataFrame:
        """Merge and sort stored changes for compaction, without affecting the view's results."""
        return self.merge(changes).sortWithinPartitions(self.sorted_by or self.keys[0])

    def _aggregates(self) -> list[str]:
        return [
            f"{aggregate}({name}) AS {name}"
            for name, aggregate in self.merged_by.items()
        ]


def stream_merge(
    stream: DataFrame,
    table: BatchTable,
    rule: MergeRule,
    compute_changes: Callable[[Batch], DataFrame] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each batch into the table exactly once.

    ``compute_changes`` reduces a batch to the rows to store. If omitted, the stream must match the
    storage schema, and each batch is aggregated with ``rule.merge``.
    """

    def write_changes(batch: Batch) -> None:
        table.write_batch(
            compute_changes(batch) if compute_changes else rule.merge(batch.rows),
            batch.number,
        )

    return stream_batches(
        stream, rule.prepare(table), write_changes, every, rule.folded
    )
