"""Maintain current-state tables of users and keys from a topic."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicmill.functions.columns import normalise_email
from topicmill.model import EVENT_ORDER, USER_SCHEMA
from topicmill.operators.decoding import decode_records_with_address, decode_by_id
from topicmill.operators.joins import Lookup
from topicmill.sources.partitioned import BatchTable
from topicmill.sources.registry import Registry
from topicmill.sources.scratch import materialize
from topicmill.streaming.merging import MergeRule, stream_merge
from topicmill.streaming.runner import Batch

# Events sort by timestamp, partition and offset. Seed rows have nulls for these and sort first.
_USER_EVENT_TYPE = "STRUCT<timestamp TIMESTAMP, partition INT, offset BIGINT, firstName STRING, lastName STRING>"
_USER_EVENT_COLUMNS = (*EVENT_ORDER, "firstName", "lastName")

CURRENT_USERS = MergeRule(
    stored=f"address STRING, latest {_USER_EVENT_TYPE}, seeded BOOLEAN",
    keys=("address",),
    merged_by={"latest": "max", "seeded": "max"},
    shown=(
        "address",
        "latest.firstName",
        "latest.lastName",
        "latest.timestamp AS updated_at",
        "CASE WHEN latest.timestamp IS NULL THEN 'kept' WHEN seeded THEN 'updated' "
        "ELSE 'inserted' END AS origin",
    ),
)

# Tombstones are retained so that a late-arriving older message cannot restore a deleted key.
CURRENT_KEYS = MergeRule(
    stored="partition INT, key BINARY, "
    f"latest STRUCT<offset BIGINT, deleted BOOLEAN, record STRUCT<{USER_SCHEMA}>>",
    keys=("key", "partition"),
    merged_by={"latest": "max"},
    shown=("partition", "hex(key) AS key_hex", "latest.offset", "latest.record.*"),
    shown_if="NOT latest.deleted",
)

NEW_USERS = MergeRule(
    stored=f"address STRING, earliest {_USER_EVENT_TYPE}, messages BIGINT",
    keys=("address",),
    merged_by={"earliest": "min", "messages": "sum"},
    shown=(
        "address",
        "earliest.timestamp AS first_seen_at",
        "earliest.firstName",
        "earliest.lastName",
        "messages",
    ),
)


def seed_current_users(table: BatchTable, users: DataFrame) -> None:
    """Seed the table once, keeping the name that sorts first (nulls last) per email address."""
    name_sort_key = F.struct(
        F.isnull("firstName"), "firstName", F.isnull("lastName"), "lastName"
    )
    deduplicated = users.groupBy(normalise_email().alias("address")).agg(
        F.min(name_sort_key).alias("name")
    )
    seed_rows = deduplicated.filter("address IS NOT NULL").selectExpr(
        "address",
        f"CAST(struct(NULL, NULL, NULL, name.firstName, name.lastName) AS {_USER_EVENT_TYPE}) AS latest",
        "true AS seeded",
    )
    CURRENT_USERS.prepare(table).write_batch(seed_rows, -1)


def upsert_users(
    messages: DataFrame, registry: Registry, table: BatchTable, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest name per email address. A late message never overwrites a newer one."""
    changes = decode_records_with_address(messages, registry).select(
        "address",
        F.struct(*_USER_EVENT_COLUMNS).alias("latest"),
        F.lit(False).alias("seeded"),
    )
    return stream_merge(changes, table, CURRENT_USERS, every=every)


def track_keys(
    messages: DataFrame, registry: Registry, table: BatchTable, every: str | None = None
) -> StreamingQuery:
    """Keep the highest-offset record per partition and key, treating null values as tombstones."""
    latest = F.struct("offset", F.isnull("value").alias("deleted"), "record")
    decoded = decode_by_id(messages.filter("key IS NOT NULL"), registry)
    changes = decoded.select("partition", "key", latest.alias("latest"))
    return stream_merge(changes, table, CURRENT_KEYS, every=every)


def track_new_users(
    messages: DataFrame,
    registry: Registry,
    read_known_users: Callable[[], DataFrame],
    table: BatchTable,
    every: str | None = None,
) -> StreamingQuery:
    """Track the earliest event and message count for each email address with no known user.

    ``read_known_users`` reloads the known users for every batch; pass a table's ``read`` method.
    """
    events = decode_records_with_address(messages, registry).select(
        "address",
        F.struct(*_USER_EVENT_COLUMNS).alias("earliest"),
        F.lit(1).alias("messages"),
    )

    def find_new_users(batch: Batch) -> DataFrame:
        batch_users = materialize(NEW_USERS.merge(batch.rows))
        known_users = (
            read_known_users().select(normalise_email().alias("address")).distinct()
        )
        # Broadcast a small batch to filter the known users at read time and avoid shuffling them.
        returning_users = known_users.join(
            Lookup.stored(batch_users.select("address")).hinted(), "address", "semi"
        )
        return batch_users.join(returning_users, "address", "anti")

    return stream_merge(events, table, NEW_USERS, find_new_users, every)
