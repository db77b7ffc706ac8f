"""Base class and schema helpers for catalog tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from topicmill.errors import IncompatibleColumns, TableExists, TableNotFound
from topicmill.functions.sql_text import qualified
from topicmill.sources.files import Folder

_DEFINITION_FILE = "_definition.json"


class WarehouseTable:
    """A handle to a table that may not exist yet, with its location and streaming checkpoint.

    The catalog is the source of truth for a table's contents. Spark's in-memory catalog does not
    survive a restart, so the DDL is also saved in the table's folder and replayed if the table is
    not registered.
    """

    def __init__(self, spark: SparkSession, name: str, location: str, checkpoint: str):
        self.spark = spark
        self.name = name
        self.folder = Folder(spark, location)
        self.checkpoint = checkpoint

    @property
    def schema(self) -> StructType:
        return self.read().schema

    def exists(self) -> bool:
        """Return whether the table exists, registering it from its saved DDL if needed."""
        if self.spark.catalog.tableExists(qualified(self.name)):
            if not self.folder.exists():
                raise TableExists(
                    f"the name {self.name} belongs to a table in another folder"
                )
            return True
        definition = self.folder.read(_DEFINITION_FILE)
        if definition is None:
            return False
        if definition["name"] != self.name:
            raise TableExists(
                f"{self.folder.path} holds the table {definition['name']}"
            )
        self._run(definition["statements"])
        return True

    def read(self) -> DataFrame:
        """Return all committed rows, equivalent to ``SELECT * FROM <name>``."""
        self.refresh()
        return self.spark.table(qualified(self.name))

    def refresh(self) -> None:
        """Make new files visible to the session; raise ``TableNotFound`` if there is no table."""
        if not self.exists():
            raise TableNotFound(
                f"table {self.name} does not exist at {self.folder.path}"
            )

    def _run(self, statements: list[str]) -> None:
        for statement in statements:
            self.spark.sql(statement)

    def _save(self, statements: list[str]) -> None:
        """Persist the DDL statements needed to register this table in an empty catalog."""
        self.folder.write(
            _DEFINITION_FILE, {"name": self.name, "statements": statements}
        )


def as_columns(schema: StructType | str) -> StructType:
    """Convert a schema or DDL string to a ``StructType`` with all fields nullable."""
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()


def new_columns(table_schema: StructType, source_schema: StructType) -> StructType:
    """Return the source columns missing from the table. Raise if a shared column changes type."""
    table_types = {
        column.name.lower(): column.dataType.simpleString() for column in table_schema
    }
    for column in source_schema:
        source_type = column.dataType.simpleString()
        if table_types.get(column.name.lower(), source_type) != source_type:
            raise IncompatibleColumns(
                f"column {column.name} cannot become {source_type}"
            )
    return StructType(
        [c for c in source_schema if c.name.lower() not in table_types]
    ).toNullable()


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align ``df`` to ``schema`` by column name, filling missing columns with nulls."""
    if extra_columns := new_columns(schema, df.schema):
        raise IncompatibleColumns(f"the table has no column {extra_columns[0].name}")
    return df.to(schema)


def table_details(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a table's catalog metadata, such as its Type and Location."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(name)}").collect()
    return {row.col_name: row.data_type for row in details}
