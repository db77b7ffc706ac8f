"""Standard, unpartitioned Parquet tables in the Spark catalog.

Batch jobs append with ``INSERT INTO``, streams append through Spark's file sink, and rewrites
write a new directory and then switch to it with a single ``ALTER TABLE SET LOCATION``.

A single directory is not enough in two cases: the file sink hides files it did not write, and a
partial rewrite must leave the other files in place. The table then becomes a view over *parts*,
each a standard table with a filter excluding replaced files. Files are never modified or deleted.

A table supports one streaming writer, plus one concurrent batch writer or rewrite.
"""

import json
import uuid
from collections.abc import Mapping
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from topicmill.errors import TableExists, TopicmillError
from topicmill.functions.sql_text import identifier, literal, qualified
from topicmill.model import USER_SCHEMA
from topicmill.sources.catalog import (
    WarehouseTable,
    as_columns,
    align_to_schema,
    new_columns,
    table_details,
)
from topicmill.sources.files import SINK_LOG

# Maps each part's subdirectory to its exclusions: named ``_metadata`` predicates for replaced files.
Parts = Mapping[str, Mapping[str, str]]


class Table(WarehouseTable):
    """An unpartitioned Parquet table, obtained from ``Warehouse.table``."""

    provider = "parquet"

    def create(self, schema: StructType | str = USER_SCHEMA) -> Self:
        """Create an empty table. Raises ``TableExists``, changing nothing, if it already exists."""
        if self.exists():
            raise TableExists(f"table {self.name} already exists")
        part = _new_part_name()
        self.folder.make(part)
        self._create(as_columns(schema), part)
        return self

    def ensure(self, schema: StructType | str = USER_SCHEMA) -> Self:
        """Create the table if it does not exist."""
        return self if self.exists() else self.create(schema)

    def refresh(self) -> None:
        super().refresh()
        for name in self._table_names():
            self.spark.catalog.refreshTable(qualified(name))

    def is_unused(self) -> bool:
        """Return True if no batch job or stream has ever written to the table."""
        return not any(
            self.is_streamed(part) or self.count_files(part) for part in self.parts()
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name and filling missing columns with nulls."""
        df = align_to_schema(df, self.schema)
        parts = self.parts()
        if self._view_parts() is None and not any(map(self.is_streamed, parts)):
            df.write.insertInto(qualified(self.name))
        else:
            self.switch_to({**parts, self.write_part(df): {}})

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table's contents in a single swap, creating the table if needed."""
        if not self.exists():
            self._create(as_columns(df.schema), self.write_part(df))
            return
        self.add_columns(df.schema)
        if any(map(self.is_streamed, self.parts())):
            raise TopicmillError(
                f"table {self.name} belongs to a stream and cannot be overwritten"
            )
        self.switch_to({self.write_part(df): {}})

    def add_columns(self, schema: StructType) -> list[str]:
        """Add any missing columns without rewriting data files, and return the column names."""
        current_schema = self.schema
        if added := new_columns(current_schema, schema):
            target_schema = StructType([*current_schema, *added])
            for name in map(qualified, self._table_names()):
                if missing := new_columns(self.spark.table(name).schema, target_schema):
                    self.spark.sql(
                        f"ALTER TABLE {name} ADD COLUMNS ({missing.toDDL()})"
                    )
            self._define(target_schema, self.parts())
        return added.names

    def sink_table(self) -> str:
        """Return the target table name for Spark's file sink: this table or one of its parts."""
        self.refresh()
        if self._view_parts() is None and self.is_unused():
            return self.name
        if not any(map(self.is_streamed, self.parts())):
            part = _new_part_name()
            self.folder.make(f"{part}/{SINK_LOG}")
            self.switch_to({**self.parts(), part: {}})
        table_by_part = dict(zip(self.parts(), self._table_names()))
        return table_by_part[next(filter(self.is_streamed, table_by_part))]

    def parts(self) -> Parts:
        """Return the table's data subdirectories. There is only one unless the table is a view."""
        if parts := self._view_parts():
            return parts
        part = (
            table_details(self.spark, self.name).get("Location", "").rpartition("/")[2]
        )
        if not (part and self.folder.exists(part)):
            raise TopicmillError(
                f"{self.name} is not an ordinary table in {self.folder.path}"
            )
        return {part: {}}

    def path(self, part: str) -> str:
        return f"{self.folder.path}/{part}"

    def is_streamed(self, part: str) -> bool:
        return self.folder.exists(f"{part}/{SINK_LOG}")

    def count_files(self, part: str) -> int:
        return self.folder.count(f"{part}/part-*")

    def write_part(self, df: DataFrame) -> str:
        """Stage a new part, one file per task, and return its name. Readers cannot see it yet."""
        part = _new_part_name()
        df.write.option("maxRecordsPerFile", 0).parquet(self.path(part))
        return part

    def switch_to(self, parts: Parts) -> None:
        """Point the table at the given parts."""
        self._define(self.schema, parts)

    def _create(self, schema: StructType, part: str) -> None:
        statements = [self._table_ddl(self.name, schema, part)]
        self._run(statements)
        self._save(statements)

    def _define(self, schema: StructType, parts: Parts) -> None:
        name = qualified(self.name)
        was_view = self._view_parts() is not None
        (first_part, exclusions), *other_parts = parts.items()
        if not (was_view or other_parts or exclusions):
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION {literal(self.path(first_part))}"
            )
            self._save([self._table_ddl(self.name, schema, first_part)])
            return

        table_ddls = [
            self._table_ddl(self._part_name(p), schema, p, "IF NOT EXISTS")
            for p in parts
        ]
        columns = ", ".join(map(identifier, schema.names))
        query = " UNION ALL ".join(
            f"SELECT {columns} FROM {qualified(self._part_name(part))} WHERE {live_files_predicate(exclusions)}"
            for part, exclusions in parts.items()
        )
        properties = f"TBLPROPERTIES (parts = {literal(json.dumps(parts))})"
        view_ddl = f"CREATE OR REPLACE VIEW {name} {properties} AS {query}"
        # The table is external, so dropping it frees the name without deleting any data.
        self._run(
            [*table_ddls, view_ddl]
            if was_view
            else [*table_ddls, f"DROP TABLE {name}", view_ddl]
        )
        self._save([*table_ddls, view_ddl])

    def _table_ddl(
        self, name: str, schema: StructType, part: str, exists_clause: str = ""
    ) -> str:
        storage_clause = f"USING parquet LOCATION {literal(self.path(part))}"
        return f"CREATE TABLE {exists_clause} {qualified(name)} ({schema.toDDL()}) {storage_clause}"

    def _view_parts(self) -> Parts | None:
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {qualified(self.name)}").collect()
        )
        return json.loads(properties.get("parts", "null"))

    def _table_names(self) -> list[str]:
        return list(map(self._part_name, self._view_parts() or ())) or [self.name]

    def _part_name(self, part: str) -> str:
        return f"{self.name}__{part}"


def live_files_predicate(exclusions: Mapping[str, str]) -> str:
    """Build a predicate for a part's live files. Spark prunes the rest without opening them."""
    return (
        " AND ".join(f"NOT ({predicate})" for predicate in exclusions.values())
        or "true"
    )


def _new_part_name() -> str:
    return f"data_{uuid.uuid4().hex[:12]}"
