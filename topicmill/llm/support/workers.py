"""Helpers for running this package's vectorized code in the executors' Python workers."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import topicmill
from topicmill.llm.support.rows import sanitized_text
from topicmill.llm.support.texts import text_slices
from topicmill.sources.files import Folder
from topicmill.sources.scratch import scratch_path

_shipped_applications: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on workers, even if it is only installed on the driver."""
    sc = spark.sparkContext
    package_dir = Path(topicmill.__file__).parent
    # If the library was loaded from an archive, it was already distributed via --py-files.
    if sc.applicationId in _shipped_applications or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, scratch_path(spark, "code"))
    folder.write_bytes("topicmill-modules.zip", buffer.getvalue())
    sc.addPyFile(f"{folder.path}/topicmill-modules.zip")
    _shipped_applications.add(sc.applicationId)


def map_texts(
    func: Callable[[pa.StringArray], pa.Array], return_type: str, max_bytes: int = 2**20
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, treating nulls as empty strings.

    Each call receives at most ``max_bytes`` of text, or a single oversized text, which bounds
    worker memory regardless of Spark's batch size.
    """
    ship_library(SparkSession.active())

    @F.arrow_udf(return_type)
    def map_texts_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in text_slices(texts, max_bytes)]
        )

    return map_texts_udf(sanitized_text())


def select_worker_input(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select IDs, sanitized text (null as empty) and ``extra_cols`` for a batch function."""
    ship_library(docs.sparkSession)
    return docs.select(
        F.col("doc_id").cast("bigint"), sanitized_text().alias("text"), *extra_cols
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most ``max_bytes`` of ``text``, or a single oversized text."""
    for batch in batches:
        for chunk in text_slices(batch["text"], max_bytes):
            yield batch[chunk]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches so each has at least ``min_rows`` rows. The last may have fewer."""
    pending, num_rows = [], 0
    for batch in batches:
        pending.append(batch)
        num_rows += len(batch)
        if num_rows >= min_rows:
            yield pa.concat_batches(pending)
            pending, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(pending)
