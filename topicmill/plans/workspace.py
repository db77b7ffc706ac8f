"""Inputs and output locations for the built-in jobs that write data."""

from pyspark.sql import SparkSession

from topicmill.errors import TopicmillError
from topicmill.model import DEFAULT_TABLE
from topicmill.sources.inputs import Inputs
from topicmill.sources.messages import MessageFolder
from topicmill.sources.partitioned import BatchTable
from topicmill.sources.table import Table
from topicmill.sources.warehouse import Warehouse


class Workspace(Inputs):
    """Input tables plus an output warehouse, which defaults to a new scratch warehouse."""

    def __init__(
        self, spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
    ):
        super().__init__(spark, data_dir)
        self.warehouse = warehouse or Warehouse.scratch(spark)

    def table(self, name: str = DEFAULT_TABLE) -> Table:
        return self.warehouse.table(name)

    def batch_table(self, name: str) -> BatchTable:
        return self.warehouse.batch_table(name)

    def store(self, name: str, extra_columns: str | None = None) -> MessageFolder:
        return MessageFolder(self.spark, self.warehouse.path(name), extra_columns)

    def new_store(self, name: str, extra_columns: str | None = None) -> MessageFolder:
        """Return a message store, raising if it is not empty so reruns cannot write duplicates."""
        store = self.store(name, extra_columns)
        if store.folder.names():
            raise TopicmillError(f"{store.folder.path} already holds messages")
        return store

    def user_table(self) -> Table:
        """Return the user table, seeding it with the input users if it has no prior writes."""
        table = self.table().ensure()
        if table.is_unused():
            table.overwrite(self.users())
        return table
