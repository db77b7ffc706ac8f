"""Tables that are written one whole partition at a time, which makes writes idempotent."""

import json
import uuid
from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from topicmill.errors import TableExists
from topicmill.functions.sql_text import identifier, literal, qualified
from topicmill.model import USER_SCHEMA
from topicmill.sources.catalog import (
    WarehouseTable,
    as_columns,
    align_to_schema,
    new_columns,
)

BATCHES_PER_FOLD = 16
_PARTITION_KEYS = ("fold_level", "first_batch")


class PartitionedTable(WarehouseTable):
    """A standard partitioned Parquet table, obtained from ``Warehouse.partitioned_table``.

    A partition becomes visible to readers atomically when it is registered in the catalog.
    """

    def ensure(self, schema: StructType | str, keys: Sequence[str]) -> Self:
        """Create the table partitioned by ``keys``, or add any missing columns if it exists."""
        target_schema = as_columns(schema)
        if self.exists():
            current_schema = self.schema
            if not (added := new_columns(current_schema, target_schema)):
                return self
            self.spark.sql(
                f"ALTER TABLE {qualified(self.name)} ADD COLUMNS ({added.toDDL()})"
            )
            target_schema = StructType([*current_schema, *added])
        self.folder.make()
        statements = self.definition(target_schema, keys)
        self.spark.sql(statements[0])
        self._save(statements)
        return self

    def definition(self, schema: StructType, keys: Sequence[str]) -> list[str]:
        """Return the DDL that registers this table and its partitions in an empty catalog."""
        name = qualified(self.name)
        layout = (
            f"PARTITIONED BY ({', '.join(keys)}) LOCATION {literal(self.folder.path)}"
        )
        return [
            f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet {layout}",
            f"ALTER TABLE {name} RECOVER PARTITIONS",
        ]

    def has(self, **key: object) -> bool:
        """Return whether the partition is registered in the catalog."""
        partitions = self.spark.sql(
            f"SHOW PARTITIONS {qualified(self.name)} {_partition_spec(key)}"
        )
        return bool(partitions.collect())

    def add(self, rows: DataFrame, **key: object) -> bool:
        """Write the rows as a new partition. Return False without writing if it already exists."""
        if self.has(**key):
            return False
        with self.folder.temporary_subfolder() as staging_dir:
            rows.write.parquet(staging_dir)
            self.adopt(staging_dir, **key)
        return True

    def adopt(self, staging_dir: str, **key: object) -> None:
        """Move a directory staged by this job into the table and register it as a new partition."""
        subdir = _partition_path(key)
        # A failed attempt may have left partial output here if renames are not atomic.
        if self.folder.exists(subdir):
            subdir = f"again-{uuid.uuid4().hex}"
        self.folder.move_in(staging_dir, subdir)
        partition = (
            f"{_partition_spec(key)} LOCATION {literal(f'{self.folder.path}/{subdir}')}"
        )
        self.spark.sql(
            f"ALTER TABLE {qualified(self.name)} ADD IF NOT EXISTS {partition}"
        )


class BatchTable(WarehouseTable):
    """A table with one partition per micro-batch, obtained from ``Warehouse.batch_table``.

    The table is exposed as a view over those partitions, which may also merge rows by key. Every 16
    batches are compacted into one partition at the next level (see ``fold``). This keeps the active
    partition count low while rewriting each row only once per level. The batch ID alone determines
    which partitions are active. Negative IDs are for non-streaming loads and are never compacted.
    """

    @property
    def partitions(self) -> PartitionedTable:
        location = f"{self.folder.path}/batches"
        return PartitionedTable(
            self.spark, f"{self.name}__batches", location, self.checkpoint
        )

    @property
    def schema(self) -> StructType:
        """The schema of the stored rows."""
        return self.stored().schema

    def ensure(self, schema: StructType | str = USER_SCHEMA, **queries: str) -> Self:
        """Create the table, or add any missing columns if it exists.

        ``shown`` is an optional SQL query over the ``stored`` relation that overrides what readers
        see. Each additional query becomes a view named ``<table>_<keyword>``.
        """
        target_schema = as_columns(schema)
        num_compacted = 0
        if self.exists():
            if not self.spark.catalog.tableExists(self._stored_view):
                raise TableExists(
                    f"table {self.name} exists, and is not written batch by batch"
                )
            current_schema = self.schema
            if not (added := new_columns(current_schema, target_schema)):
                return self
            target_schema = StructType([*current_schema, *added])
            num_compacted = self._folded()
        self.partitions.ensure(_with_partition_keys(target_schema), _PARTITION_KEYS)
        columns = ", ".join(map(identifier, target_schema.names))
        self._define(
            target_schema,
            num_compacted,
            {"shown": f"SELECT {columns} FROM stored", **queries},
        )
        return self

    def has_batch(self, batch_id: int) -> bool:
        return self.partitions.has(fold_level=0, first_batch=batch_id)

    def write_batch(self, rows: DataFrame, batch_id: int) -> bool:
        """Write a batch idempotently and return whether it was new."""
        return self.partitions.add(
            align_to_schema(rows, self.schema), fold_level=0, first_batch=batch_id
        )

    def batch(self, batch_id: int, *extra_exprs: str) -> DataFrame:
        """Read one batch as it was written, with optional SQL expressions on ``_metadata``."""
        batch_df = self.partitions.read().filter(
            f"fold_level = 0 AND first_batch = {batch_id}"
        )
        return batch_df.selectExpr("*", *extra_exprs).drop(*_PARTITION_KEYS)

    def stored(self, before: int | None = None) -> DataFrame:
        """Read the stored rows. Set ``before`` to the current batch ID for earlier batches only."""
        self.refresh()
        return self._stored_where(
            "true" if before is None else f"first_batch < {before}"
        )

    def fold(
        self, num_completed: int, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact partitions if due after ``num_completed`` batches. Call between micro-batches.

        ``combine`` controls the layout of the compacted rows and must not change what readers see.
        """
        if num_completed % BATCHES_PER_FOLD or num_completed <= self._folded():
            return
        level = 1
        while num_completed % BATCHES_PER_FOLD ** (level + 1) == 0:
            level += 1
        first_batch = num_completed - BATCHES_PER_FOLD**level
        schema = self.schema
        df = self._stored_where(f"first_batch >= {first_batch}")
        self.partitions.add(
            combine(df).to(schema), fold_level=level, first_batch=first_batch
        )
        self._define(schema, num_completed, json.loads(self._properties()["queries"]))

    @property
    def _stored_view(self) -> str:
        return qualified(f"{self.name}__stored")

    def _stored_where(self, predicate: str) -> DataFrame:
        return self.spark.table(self._stored_view).filter(predicate).drop("first_batch")

    def _define(
        self, schema: StructType, num_compacted: int, queries: dict[str, str]
    ) -> None:
        columns = ", ".join(map(identifier, schema.names))
        properties = (
            f"folded = {num_compacted}, queries = {literal(json.dumps(queries))}"
        )
        views = [
            f"CREATE OR REPLACE VIEW {self._stored_view} TBLPROPERTIES ({properties}) AS "
            f"SELECT {columns}, first_batch FROM {qualified(self.partitions.name)} "
            f"WHERE {_active_partitions_predicate(num_compacted)}"
        ]
        # Create the main view last, since its presence marks the table as existing.
        for query_name, query in reversed(queries.items()):
            view = qualified(
                self.name if query_name == "shown" else f"{self.name}_{query_name}"
            )
            stored_cte = f"WITH stored AS (SELECT {columns} FROM {self._stored_view})"
            views.append(f"CREATE OR REPLACE VIEW {view} AS {stored_cte} {query}")
        self._run(views)
        self._save(
            [
                *self.partitions.definition(
                    _with_partition_keys(schema), _PARTITION_KEYS
                ),
                *views,
            ]
        )

    def _folded(self) -> int:
        return int(self._properties()["folded"])

    def _properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self._stored_view}").collect())


def _active_partitions_predicate(num_compacted: int) -> str:
    """Build a partition filter covering each batch once, given the number of compacted batches."""
    predicates, level = [], 0
    while level == 0 or BATCHES_PER_FOLD**level <= num_compacted:
        first_batch = num_compacted - num_compacted % BATCHES_PER_FOLD ** (level + 1)
        predicates.append(f"(fold_level = {level} AND first_batch >= {first_batch})")
        level += 1
    return " OR ".join(["first_batch < 0", *predicates])


def _with_partition_keys(schema: StructType) -> StructType:
    return StructType([*schema]).add("fold_level", "integer").add("first_batch", "long")


def _partition_spec(key: dict[str, object]) -> str:
    return f"PARTITION ({', '.join(f'{name} = {literal(str(key[name]))}' for name in key)})"


def _partition_path(key: dict[str, object]) -> str:
    return "/".join(f"{name}={value}" for name, value in key.items())
