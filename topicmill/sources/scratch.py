"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from topicmill.errors import TopicmillError
from topicmill.sources.files import Folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    checkpoint_dir = checkpoint_dir or spark.sparkContext.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise TopicmillError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_folder()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to scratch storage and reading it back.

    This truncates the lineage and gives Spark accurate size statistics for planning later joins.
    """
    scratch_dir = _temporary_folder.get() or _scratch_root(df.sparkSession)
    return write_and_read_back(df, f"{scratch_dir}/rows-{uuid.uuid4().hex}")


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and return it with aggregate metrics computed in the same pass."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(df.observe(observation, *metric_exprs)), observation.get


def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back.

    The write's shuffle files are cleaned up eagerly instead of waiting for garbage collection.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a temporary path in the shared directory, deleted on exit."""
    return Folder(spark, _scratch_root(spark)).temporary_subfolder()


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Delete results materialized in this context on exit. They must not be read afterwards."""
    with temporary_folder(spark) as temp_dir:
        token = _temporary_folder.set(temp_dir)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame of literals (e.g. counts or schema IDs) without a Python worker."""
    structs = F.array(*[F.struct(*map(F.lit, row)) for row in rows])
    return spark.tvf.inline(structs.cast(ArrayType(StructType.fromDDL(schema))))


def _scratch_root(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/topicmill"


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="topicmill-")
