"""Folder and small-file operations on any file system Spark is configured for."""

import json
import posixpath
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Metadata log of Spark's streaming file sink. When present, readers ignore files not listed in it.
SINK_LOG = "_spark_metadata"
# By default, the file source silently skips new files over a week older than the latest file seen.
_NO_AGE_LIMIT_OPTIONS = {"maxfileage": "3650000d"}
# Limit reprocessing after a failure. Spark does not allow this together with maxFilesPerTrigger.
_LARGE_BATCH_OPTIONS = {"maxbytespertrigger": 2**40}


class Folder:
    """A folder on HDFS, an object store or a local disk. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._hadoop_path(str(path))
        self._fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        # Fully qualify: the catalog resolves relative paths differently from readers and writers.
        self.path = self._fs.makeQualified(raw_path).toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._child(name))

    def file_size(self, name: str) -> int | None:
        """Return the file size in bytes, or None for a folder."""
        status = self._fs.getFileStatus(self._child(name))
        return status.getLen() if status.isFile() else None

    def stream(
        self, schema: str, options: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Stream Parquet files from this path as they arrive, regardless of modification time.

        ``options`` are passed to Spark's file source. Unless they set a batch limit, each
        micro-batch reads up to 1 TiB.
        """
        overrides = {name.lower(): value for name, value in (options or {}).items()}
        defaults = (
            _NO_AGE_LIMIT_OPTIONS
            if "maxfilespertrigger" in overrides
            else _NO_AGE_LIMIT_OPTIONS | _LARGE_BATCH_OPTIONS
        )
        # The file source only accepts folders and globs, so express a single file as a glob.
        is_file = self._fs.isFile(self._child(""))
        path = f"{self.path[:-1]}[{self.path[-1]}]" if is_file else self.path
        return (
            self._spark.readStream.schema(schema)
            .options(**defaults | overrides)
            .parquet(path)
        )

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._child(name))

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Yield the path of a randomly named subfolder and delete it on exit."""
        name = f"temporary-{uuid.uuid4().hex}"
        try:
            yield f"{self.path}/{name}"
        finally:
            self._fs.delete(self._child(name), True)

    def move_in(self, source: str, name: str) -> None:
        """Move a folder written by this job to the subfolder path ``name``."""
        self.make(posixpath.dirname(name))
        if not self._fs.rename(self._hadoop_path(source), self._child(name)):
            raise OSError(f"could not move {source} to {self.path}/{name}")

    def names(self, name: str = "") -> list[str]:
        """Return a subfolder's sorted non-hidden entries, or an empty list if it is missing."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._child(name))
        )
        return sorted(entry for entry in entries if not entry.startswith((".", "_")))

    def count(self, pattern: str) -> int:
        """Count the entries matching a glob pattern."""
        return len(self._fs.globStatus(self._child(pattern)))

    def read(self, name: str) -> dict | None:
        """Parse a JSON file, or return None if it is missing."""
        if not self.exists(name):
            return None
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes, overwrite: bool = False) -> None:
        stream = self._fs.create(self._child(name), overwrite)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write(self, name: str, content: dict) -> None:
        """Create or overwrite a JSON file."""
        self.write_bytes(name, json.dumps(content).encode(), overwrite=True)

    def write_once(self, name: str, content: dict) -> bool:
        """Create a JSON file atomically. Return False if it already exists."""
        if self.exists(name):
            return False
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write(temp_name, content)
        return not self.exists(name) and self._fs.rename(
            self._child(temp_name), self._child(name)
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
