"""Select, read and replace a subset of a table's data files."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicmill.errors import ConcurrentChange
from topicmill.functions.sql_text import identifier, is_in, literal
from topicmill.sources.table import Parts, Table, live_files_predicate

_FILE_NAME_EXPR = "_metadata.file_name"
_FILE_MTIME_EXPR = "unix_micros(_metadata.file_modification_time)"


@dataclass(frozen=True)
class FileSelection:
    """A set of live files, defined by one ``_metadata`` predicate per part instead of a file list.

    A later selection of the same ``kind`` is a superset of this one, so its predicate supersedes
    this one's and the table definition does not grow with every compaction.
    """

    table: Table
    columns: StructType
    parts: Parts
    conditions: Mapping[str, str]
    kind: str
    batch_files: Mapping[str, int]

    @classmethod
    def of(cls, table: Table, below_bytes: int | None = None) -> "FileSelection":
        """Snapshot the live files, or those under ``below_bytes``. A stream may keep appending."""
        schema, parts = table.schema, table.parts()
        size_filter = (
            "true" if below_bytes is None else f"_metadata.file_size < {below_bytes}"
        )
        predicates = {
            part: (
                _committed_files_predicate(table, part, exclusions, size_filter)
                if table.is_streamed(part)
                else size_filter
            )
            for part, exclusions in parts.items()
        }
        return cls(
            table,
            schema,
            parts,
            predicates,
            size_filter,
            _count_batch_files(table, parts),
        )

    def only(self, file_names: Sequence[str]) -> "FileSelection":
        """Narrow the selection to the named files. Spark generates a unique name for each file."""
        predicates = dict.fromkeys(self.parts, is_in(_FILE_NAME_EXPR, file_names))
        return replace(self, conditions=predicates, kind=uuid.uuid4().hex)

    def files(self) -> DataFrame:
        """List all live files without opening them: part, file_path, file_size_bytes, selected."""
        listings = [
            _list_files(self.table, part)
            .filter(live_files_predicate(exclusions))
            .selectExpr(
                f"{literal(part)} AS part",
                "path AS file_path",
                "length AS file_size_bytes",
                f"{self.conditions[part]} AS selected",
            )
            for part, exclusions in self.parts.items()
        ]
        return reduce(DataFrame.union, listings)

    def rows(
        self,
        *extra_exprs: str,
        spark: SparkSession | None = None,
        parts: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the selected files, with optional SQL expressions on ``_metadata``.

        ``parts`` restricts the scan to the given parts. All parts are read by default.
        """
        reader = (spark or self.table.spark).read.schema(self.columns)
        scans = [
            reader.parquet(self.table.path(part))
            .filter(
                f"{live_files_predicate(self.parts[part])} AND {self.conditions[part]}"
            )
            .selectExpr(*map(identifier, self.columns.names), *extra_exprs)
            for part in parts or self.parts
        ]
        return reduce(DataFrame.union, scans)

    def replace_by(self, new_part: str) -> None:
        """Replace all selected files with an already written part in a single swap.

        Raises ``ConcurrentChange`` if another batch job wrote to the table after the selection.
        """
        flags_by_part = (
            self.files().groupBy("part").agg(F.collect_set("selected")).collect()
        )
        retained_parts = {}
        for part, exclusions in self.parts.items():
            selected_flags = dict(flags_by_part).get(part, [])
            if False in selected_flags or self.table.is_streamed(part):
                new_exclusions = (
                    {self.kind: self.conditions[part]} if True in selected_flags else {}
                )
                retained_parts[part] = {**exclusions, **new_exclusions}
        current_parts = self.table.parts()
        if (current_parts, _count_batch_files(self.table, current_parts)) != (
            self.parts,
            self.batch_files,
        ):
            raise ConcurrentChange(
                f"another job has written to {self.table.name}; nothing changed"
            )
        self.table.switch_to({**retained_parts, new_part: {}})


def _list_files(table: Table, part: str) -> DataFrame:
    return table.spark.read.load(table.path(part), "binaryFile")


def _count_batch_files(table: Table, parts: Parts) -> dict[str, int]:
    return {
        part: table.count_files(part) for part in parts if not table.is_streamed(part)
    }


def _committed_files_predicate(
    table: Table, part: str, exclusions: Mapping[str, str], size_filter: str
) -> str:
    """Build a predicate for committed files matching ``size_filter`` that excludes future files.

    Micro-batches are sequential, so only files with the latest mtime need to be listed by name.
    """
    by_mtime = (
        _list_files(table, part)
        .filter(live_files_predicate(exclusions))
        .groupBy(F.expr(_FILE_MTIME_EXPR).alias("at"))
    )
    latest = (
        by_mtime.agg(F.collect_list(_FILE_NAME_EXPR).alias("names"))
        .orderBy(F.desc("at"))
        .first()
    )
    if latest is None:
        return "false"
    prefix = f"{size_filter} AND ({_FILE_MTIME_EXPR} < {latest.at} OR "
    # With coarse timestamps, an earlier selection may have listed other files with the same mtime.
    previous_predicate = exclusions.get(size_filter, "")
    previous_clause = (
        f" OR {previous_predicate}" if previous_predicate.startswith(prefix) else ""
    )
    return f"{prefix}{is_in(_FILE_NAME_EXPR, latest.names)}{previous_clause})"
