"""A catalog database with its table storage directory and streaming checkpoints."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from topicmill.functions.sql_text import identifier, literal
from topicmill.model import DEFAULT_TABLE
from topicmill.sources.files import Folder
from topicmill.sources.partitioned import BatchTable, PartitionedTable
from topicmill.sources.scratch import scratch_path
from topicmill.sources.table import Table


class Warehouse:
    """A factory for table handles. Creates the directory and database if they do not exist."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        database: str = "default",
        checkpoints: str | None = None,
    ):
        self.spark = spark
        self.database = database
        self.folder = Folder(spark, path)
        self.checkpoints = checkpoints or self.path("_checkpoints")
        self.folder.make()
        location = literal(self.folder.path)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(database)} LOCATION {location}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse for a single run in the cluster's shared directory."""
        return cls(
            spark, scratch_path(spark, "warehouse"), f"run_{uuid.uuid4().hex[:16]}"
        )

    def table(self, name: str = DEFAULT_TABLE) -> Table:
        """Return a handle to the named table, with its own checkpoint location."""
        return Table(*self._handle(name))

    def partitioned_table(self, name: str) -> PartitionedTable:
        """Return a handle to a table that is written one whole partition at a time."""
        return PartitionedTable(*self._handle(name))

    def batch_table(self, name: str = DEFAULT_TABLE) -> BatchTable:
        """Return a handle to a table that stores a stream's state or side output."""
        return BatchTable(*self._handle(name))

    def path(self, name: str) -> str:
        return f"{self.folder.path}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoints}/{name}"

    def sql(self, query: str) -> DataFrame:
        """Run a SQL statement, refreshing the tables first so that it sees all committed data."""
        for table in map(self.table, self.folder.names()):
            if table.exists():
                table.refresh()
        return self.spark.sql(query)

    def _handle(self, name: str) -> tuple[SparkSession, str, str, str]:
        name = name.lower()
        return (
            self.spark,
            f"{self.database}.{name}",
            self.path(name),
            self.checkpoint(name),
        )
