"""Readers for the input tables (``<name>.parquet``) in a data directory, with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.model import COMMIT_SCHEMA, REGISTRY_SCHEMA, REQUEST_SCHEMA, USER_SCHEMA
from topicmill.sources.files import Folder
from topicmill.sources.messages import MessageFolder
from topicmill.sources.registry import Registry

DATA_FILE_SCHEMA = (
    "file_path STRING, table_name STRING, file_size_bytes BIGINT, record_count BIGINT, "
    "added_at TIMESTAMP, replaced_at TIMESTAMP"
)
BUCKET_OBJECT_SCHEMA = "object_path STRING, size_bytes BIGINT, modified_at TIMESTAMP"


class Inputs:
    """Reads input tables, each stored as a single Parquet file or a directory of Parquet files."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def messages(self) -> MessageFolder:
        """Return the store of retained messages for all topics."""
        return MessageFolder(self.spark, self._path("topic_messages"))

    def registry(self) -> Registry:
        """Load the registered key and value schemas."""
        return Registry.load(self._read("schema_versions", REGISTRY_SCHEMA))

    def requests(self) -> DataFrame:
        """Read the JSON records that senders submitted for publishing."""
        return self._read("send_requests", REQUEST_SCHEMA)

    def request_stream(self) -> DataFrame:
        """Read the send requests as a stream."""
        return Folder(self.spark, self._path("send_requests")).stream(REQUEST_SCHEMA)

    def commits(self) -> DataFrame:
        """Read the history of consumer group offset commits."""
        return self._read("offset_commits", COMMIT_SCHEMA)

    def users(self) -> DataFrame:
        """Read the stored user records."""
        return self._read("user_records", USER_SCHEMA)

    def users_with_files(self) -> DataFrame:
        """Read the user records, including the ``data_file`` that contains each one."""
        return self._read("user_records", f"{USER_SCHEMA}, data_file STRING")

    def data_files(self) -> DataFrame:
        """Read the catalog's data file listing. Live files have a null ``replaced_at``."""
        return self._read("data_files", DATA_FILE_SCHEMA)

    def bucket_objects(self) -> DataFrame:
        """Read the object store listing."""
        return self._read("bucket_objects", BUCKET_OBJECT_SCHEMA)

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))
