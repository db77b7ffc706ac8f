"""Tables whose format manages its own commits, written by Spark's built-in streaming sink.

Use these when the cluster supports a table format such as Iceberg. The ``parquet`` provider gives
a plain table that a single stream appends to, and that cannot be backfilled or rewritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from topicmill.errors import TableExists, TableNotFound, TopicmillError
from topicmill.functions.sql_text import identifier, literal, qualified
from topicmill.model import TARGET_FILE_BYTES, USER_SCHEMA
from topicmill.sources.catalog import new_columns, table_details
from topicmill.sources.files import Folder


class ProviderTable:
    """A handle to a table, named ``[catalog.]database.table``, and its streaming checkpoint."""

    def __init__(self, spark: SparkSession, name: str, provider: str, checkpoint: str):
        self.spark = spark
        self.name = name
        self.provider = provider
        self.checkpoint = checkpoint

    @property
    def schema(self) -> StructType:
        return self.read().schema

    @property
    def folder(self) -> Folder:
        return Folder(self.spark, table_details(self.spark, self.name)["Location"])

    def create(self, schema: str = USER_SCHEMA) -> "ProviderTable":
        """Create an empty, unpartitioned table. Raises ``TableExists`` if it already exists."""
        if self.spark.catalog.tableExists(qualified(self.name)):
            raise TableExists(f"table {self.name} already exists")
        table_schema = StructType.fromDDL(schema)
        self.spark.catalog.createTable(
            qualified(self.name), source=self.provider, schema=table_schema
        )
        return self

    def read(self) -> DataFrame:
        """Read all rows committed so far."""
        self.refresh()
        return self.spark.table(qualified(self.name))

    def refresh(self) -> None:
        """Refresh the cached file listing. Raises ``TableNotFound`` if the table is missing."""
        if not self.spark.catalog.tableExists(qualified(self.name)):
            raise TableNotFound(f"table {self.name} does not exist")
        self.spark.catalog.refreshTable(qualified(self.name))

    def sink_table(self) -> str:
        return self.name

    def add_columns(self, schema: StructType) -> list[str]:
        """Add any missing columns to the table and return their names."""
        added = new_columns(self.schema, schema)
        if added:
            self.spark.sql(
                f"ALTER TABLE {qualified(self.name)} ADD COLUMNS ({added.toDDL()})"
            )
        return added.names

    def compaction_call(
        self, target_bytes: int = TARGET_FILE_BYTES, min_input_files: int = 2
    ) -> str:
        """Build the Iceberg ``CALL`` statement that compacts small files and reports counts."""
        if self.provider != "iceberg":
            raise TopicmillError(f"{self.provider} tables have no compaction procedure")
        catalog, table = self.name.split(".", 1)
        settings = {
            "target-file-size-bytes": target_bytes,
            "min-input-files": min_input_files,
        }
        options = ", ".join(f"'{key}', '{value}'" for key, value in settings.items())
        procedure = f"{identifier(catalog)}.system.rewrite_data_files"
        return f"CALL {procedure}(table => {literal(table)}, options => map({options}))"
