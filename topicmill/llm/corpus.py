"""Read corpus tables stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.sources.files import Folder

# Below this size, repartitioning a single file is cheaper than processing it on one core.
_SMALL_FILE_BYTES = 128 * 2**20


class Corpus:
    """Reader for corpus tables, each a single Parquet file or a directory of Parquet files."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def documents(self) -> DataFrame:
        """Read the documents table: doc_id, text and any additional columns."""
        docs = self._read("documents")
        size_bytes = Folder(self.spark, self.data_dir).file_size("documents.parquet")
        if size_bytes is not None and size_bytes < _SMALL_FILE_BYTES:
            num_partitions = min(
                self.spark.sparkContext.defaultParallelism, 1 + size_bytes // 2**20
            )
            return docs.repartition(num_partitions) if num_partitions > 1 else docs
        return docs

    def labels(self) -> DataFrame:
        """Read labels for a subset of documents: doc_id, plus quality and toxic (0, 1 or null)."""
        return self._read("labels")

    def benchmark(self) -> DataFrame:
        """Read the evaluation items (item_id, text) that must be excluded from training data."""
        return self._read("benchmark")

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{table_name}.parquet")
