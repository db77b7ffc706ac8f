"""Builders for small test inputs. All names and addresses here and in the tests are fictional."""

import json
import os
import time
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests import wire
from topicmill import model
from topicmill.sources.inputs import BUCKET_OBJECT_SCHEMA, DATA_FILE_SCHEMA
from topicmill.sources.messages import MessageFolder

NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)
ANN = ("ann@a.test", "Ann", "Ash")
BO = ("bo@b.test", "Bo", "Birch")
CY = ("cy@c.test", "Cy", "Cedar")
NULL_USER = (None, None, None)

TABLE_SCHEMAS = {
    "topic_messages": model.MESSAGE_SCHEMA,
    "schema_versions": model.REGISTRY_SCHEMA,
    "send_requests": model.REQUEST_SCHEMA,
    "offset_commits": model.COMMIT_SCHEMA,
    "user_records": f"{model.USER_SCHEMA}, data_file STRING",
    "data_files": DATA_FILE_SCHEMA,
    "bucket_objects": BUCKET_OBJECT_SCHEMA,
}
_ARROW_TYPES = {
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def make_record_schema(*required: str, **optional: list[str]) -> str:
    fields = [{"name": name, "type": "string"} for name in required]
    fields += [
        {"name": name, "type": union, "default": None}
        for name, union in optional.items()
    ]
    return json.dumps({"type": "record", "name": "User", "fields": fields})


NULLABLE_STRING = ["null", "string"]
USER_ID = 1
KEY_ID = 2
PHONE_ID = 3
SWAPPED_ID = 7
LOCALE_ID = 0xFFFF_FFFE
SCHEMAS = {
    USER_ID: make_record_schema(*model.USER_FIELDS),
    258: make_record_schema(*model.USER_FIELDS).replace(
        '"User"', '"User", "doc": "Same bytes"'
    ),
    KEY_ID: '"string"',
    PHONE_ID: make_record_schema(*model.USER_FIELDS, phone=NULLABLE_STRING),
    SWAPPED_ID: make_record_schema("email", "lastName", "firstName"),
    LOCALE_ID: make_record_schema(
        *model.USER_FIELDS, phone=NULLABLE_STRING, locale=NULLABLE_STRING[::-1]
    ),
}
SCHEMA_VERSIONS = [
    (subject, version, schema_id, SCHEMAS[schema_id])
    for subject, version, schema_id in [
        ("my-topic-key", 1, KEY_ID),
        ("my-topic-value", 1, USER_ID),
        ("my-topic-value", 2, 258),
        ("signups-key", 1, KEY_ID),
        ("signups-value", 1, USER_ID),
        ("signups-value", 2, PHONE_ID),
        ("signups-value", 10, LOCALE_ID),
        ("Partner.users-value", 3, USER_ID),
        ("Partner.users-value", 4, USER_ID),
        ("Partner.users-value", 5, SWAPPED_ID),
        ("unused-value-value", 1, USER_ID),
    ]
]


class Message(NamedTuple):
    key: bytes | None
    value: bytes | None
    topic: str
    partition: int
    offset: int
    timestamp: datetime
    timestamp_type: int = 0


def encode_key(text: str) -> bytes:
    return wire.encode_frame(KEY_ID, wire.string(text))


def encode_value(
    user: Iterable[str], schema_id: int = USER_ID, trailing_bytes: bytes = b""
) -> bytes:
    return wire.encode_frame(
        schema_id, b"".join(map(wire.string, user)) + trailing_bytes
    )


def make_message(
    offset: int,
    value: bytes | tuple | None,
    key: str | None = "k",
    *,
    topic: str = model.MAIN_TOPIC,
    partition: int = 0,
    second: float = 0,
) -> Message:
    """Build a message whose value is given as raw bytes or as a tuple of the three user fields."""
    return Message(
        None if key is None else encode_key(key),
        encode_value(value) if isinstance(value, tuple) else value,
        topic,
        partition,
        offset,
        NEW_YEAR + timedelta(seconds=second),
    )


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    column_types = dict(column.split() for column in schema.split(","))
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in column_types.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = model.USER_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_messages_df(spark: SparkSession, *messages: Message) -> DataFrame:
    return make_df(spark, messages, model.MESSAGE_SCHEMA)


def write_tables(output_dir: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write all input tables. Omitted tables are empty, except for the default schema versions."""
    rows_by_table.setdefault("schema_versions", SCHEMA_VERSIONS)
    for name, schema in TABLE_SCHEMAS.items():
        table = make_arrow_table(rows_by_table.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=300)
    return str(output_dir)


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect the rows as tuples and count the occurrences of each."""
    return Counter(map(tuple, df.collect()))


def local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


class Feed(MessageFolder):
    """A file-based message source that delivers each ``send`` as one micro-batch, in order."""

    def __init__(self, spark: SparkSession, source_dir: Path):
        source_dir.mkdir()
        super().__init__(
            spark, str(source_dir), stream_options={"maxFilesPerTrigger": 1}
        )
        self._local = source_dir
        self._sent = 0
        self._opened = time.time()

    def send(self, *messages: Message, dated_back: timedelta = timedelta()) -> "Feed":
        self._sent += 1
        staging_path = self._local / f"_{self._sent}"
        pq.write_table(make_arrow_table(messages, model.MESSAGE_SCHEMA), staging_path)
        os.utime(
            staging_path,
            (self._opened, self._opened + self._sent - dated_back.total_seconds()),
        )
        staging_path.rename(self._local / f"{self._sent}.parquet")
        return self
