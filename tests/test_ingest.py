import json
import os
import time
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import (
    ANN,
    BO,
    CY,
    LOCALE_ID,
    NEW_YEAR,
    NULL_USER,
    SWAPPED_ID,
    make_arrow_table,
    collect_row_counts,
    make_df,
    local_path,
    make_message,
    encode_value,
)
from tests.failures import (
    SimulatedCrash,
    simulate_crash,
    reset_catalog,
    delete_last_commit,
)
from topicmill.errors import (
    CheckpointMismatch,
    IncompatibleColumns,
    SchemaNotFound,
    TableExists,
    TableNotFound,
    UnsupportedSchema,
)
from topicmill.functions import avro_connector
from topicmill.model import MAIN_TOPIC, REQUEST_SCHEMA, USER_SCHEMA
from topicmill.operators.compaction import Compaction, compact, find_unused_files
from topicmill.sources.inputs import Inputs
from topicmill.sources.messages import MessageFolder
from topicmill.sources.partitioned import PartitionedTable
from topicmill.sources.provider_table import ProviderTable
from topicmill.sources.registry import Registry, SchemaVersion
from topicmill.streaming.dead_letters import (
    read_dead_letters,
    ingest_with_dead_letters,
    retry_dead_letters,
)
from topicmill.streaming.ingest import (
    backfill_and_stream,
    ingest,
    ingest_readable,
    ingest_topics,
    encode_table_name_part,
    ensure_topic_tables,
    find_unregistered_topics,
)
from topicmill.streaming.progress import ingest_with_log
from topicmill.streaming.runner import await_all, stream_append


def _run_ingest(feed, registry, table, topic=MAIN_TOPIC, **options):
    query = ingest(feed, topic, registry, table, **options)
    query.awaitTermination()
    return sum(progress.numInputRows for progress in query.recentProgress)


def test_restart_reads_only_new_messages(warehouse, registry, feed):
    table = warehouse.table().create()
    assert (
        _run_ingest(
            feed.send(make_message(0, ANN), make_message(1, b"noise")), registry, table
        )
        == 2
    )
    reset_catalog(warehouse)
    assert (
        _run_ingest(feed.send(make_message(2, ANN)), registry, warehouse.table()) == 1
    )
    assert _run_ingest(feed, registry, warehouse.table()) == 0
    assert collect_row_counts(table.read()) == {ANN: 2, NULL_USER: 1}


def test_ingest_is_exactly_once_on_crash_before_or_after_batch_write(
    warehouse, registry, feed
):
    table = warehouse.table().create()
    with pytest.raises(StreamingQueryException):
        _run_ingest(
            feed.send(make_message(0, ANN), make_message(9, b"noise")),
            registry,
            table,
            strict=True,
        )
    _run_ingest(feed, registry, table)
    delete_last_commit(table.checkpoint)
    _run_ingest(feed.send(make_message(1, BO)), registry, table)
    assert collect_row_counts(table.read()) == {ANN: 1, BO: 1, NULL_USER: 1}
    assert table.spark.catalog.getTable(table.name).tableType == "EXTERNAL"


@pytest.mark.parametrize(
    "options", [None, {"maxFilesPerTrigger": 1}, {"MAXBYTESPERTRIGGER": 9}]
)
def test_messages_in_backdated_files_are_read_once(
    spark, warehouse, registry, feed, options
):
    table = warehouse.table().create()
    source = MessageFolder(spark, feed.folder.path, stream_options=options)
    for offset, (user, days) in enumerate([(ANN, 0), (BO, 30), (CY, 15_000)]):
        feed.send(make_message(offset, user), dated_back=timedelta(days=days))
        _run_ingest(source, registry, table)
    assert collect_row_counts(table.read()) == {ANN: 1, BO: 1, CY: 1}


def test_requests_in_backdated_files_are_read_once(spark, warehouse, tmp_path):
    table = warehouse.table().create(REQUEST_SCHEMA)
    (input_dir := tmp_path / "send_requests.parquet").mkdir()
    for days in (0, 30):
        pq.write_table(
            make_arrow_table([(days, "t", None, "{}")], REQUEST_SCHEMA),
            input_dir / f"{days}",
        )
        os.utime(
            input_dir / f"{days}",
            (0, time.time() - timedelta(days=days).total_seconds()),
        )
        stream_append(
            Inputs(spark, tmp_path).request_stream(), table
        ).awaitTermination()
    assert collect_row_counts(table.read().select("request_id")) == {(0,): 1, (30,): 1}


def _make_typed_schema_version(**extra_fields):
    field_types = {"age": "int", "email": "string", "id": "long", "firstName": "string"}
    field_types |= {"active": "boolean", "lastName": "string", **extra_fields}
    fields = [
        {"name": name, "type": field_type} for name, field_type in field_types.items()
    ]
    schema = json.dumps({"type": "record", "name": "User", "fields": fields})
    return SchemaVersion(f"{MAIN_TOPIC}-value", 3, 40, schema)


def test_decodes_string_fields_from_schema_with_numbers_and_booleans(
    spark, warehouse, feed
):
    avro = spark._jvm.org.apache.avro
    version = _make_typed_schema_version()
    schema = getattr(avro, "Schema$Parser")().parse(version.schema_json)
    fields = dict(
        zip(("email", "firstName", "lastName"), ANN), age=-7, id=2**63 - 1, active=True
    )
    decoder = avro.io.DecoderFactory.get().jsonDecoder(schema, json.dumps(fields))
    record = avro.generic.GenericDatumReader(schema).read(None, decoder)
    body = spark._jvm.java.io.ByteArrayOutputStream()
    encoder = avro.io.EncoderFactory.get().directBinaryEncoder(body, None)
    avro.generic.GenericDatumWriter(schema).write(record, encoder)
    value = encode_value([], version.schema_id, bytes(body.toByteArray()))

    table = warehouse.table().create()
    _run_ingest(
        feed.send(make_message(0, value), make_message(1, value[:-1])),
        Registry([version]),
        table,
    )
    assert collect_row_counts(table.read()) == {ANN: 1, NULL_USER: 1}


def test_complex_types_and_numeric_columns_require_spark_avro(
    warehouse, feed, monkeypatch
):
    nested_registry = Registry(
        [_make_typed_schema_version(tags={"type": "array", "items": "string"})]
    )
    table = warehouse.table().create("email STRING, age INT")
    for registry in (nested_registry, Registry([_make_typed_schema_version()])):
        with pytest.raises(UnsupportedSchema):
            _run_ingest(feed, registry, table)

    # Stub spark-avro with a decoder that returns the length of its input in bytes.
    monkeypatch.setattr(avro_connector, "is_loaded", lambda spark: True)
    monkeypatch.setattr(
        avro_connector,
        "from_avro",
        lambda body, *_: F.struct(F.length(body).alias("age")),
    )
    _run_ingest(feed.send(make_message(0, bytes(8))), nested_registry, table)
    assert collect_row_counts(table.read()) == {(None, 3): 1}


def test_rejects_mismatched_table_and_checkpoint(warehouse, registry, feed):
    table = warehouse.table().create()
    other_table = warehouse.table("other")
    _run_ingest(feed.send(make_message(0, ANN)), registry, table)
    other_table.checkpoint = table.checkpoint
    table.checkpoint = warehouse.checkpoint("fresh")
    with pytest.raises(CheckpointMismatch, match="another checkpoint"):
        _run_ingest(feed, registry, table)
    with pytest.raises(TableNotFound):
        _run_ingest(feed, registry, other_table)
    with pytest.raises(CheckpointMismatch, match="gone"):
        _run_ingest(feed, registry, other_table.create())


def test_rejects_checkpoint_reuse_for_different_topic(warehouse, registry, feed):
    table = warehouse.table().create()
    _run_ingest(
        feed.send(make_message(0, ANN), make_message(0, BO, topic="signups")),
        registry,
        table,
    )
    with pytest.raises(CheckpointMismatch, match="follows"):
        _run_ingest(feed, registry, table, "signups")
    assert _run_ingest(feed.send(make_message(1, CY)), registry, table) == 1


def test_strict_ingest_fails_on_corrupt_batch_without_data_loss(
    warehouse, registry, feed
):
    table = warehouse.table().create()
    feed.send(make_message(0, ANN)).send(make_message(1, BO), make_message(2, b"noise"))
    with pytest.raises(StreamingQueryException, match="at offset 2"):
        _run_ingest(feed, registry, table, strict=True)
    assert collect_row_counts(table.read()) == {ANN: 1}
    _run_ingest(feed, registry, table)
    assert collect_row_counts(table.read()) == {ANN: 1, BO: 1, NULL_USER: 1}


def test_rejects_unregistered_topic_before_stream_starts(warehouse, registry, feed):
    with pytest.raises(SchemaNotFound):
        _run_ingest(feed, registry, warehouse.table().create(), "unknown")


def test_ingest_continues_during_compaction(spark, warehouse, registry, feed):
    table = warehouse.table().create()
    table.append(make_df(spark, [NULL_USER]))
    query = ingest(feed, MAIN_TOPIC, registry, table, every="50 milliseconds")
    try:
        feed.send(make_message(0, ANN))
        query.processAllAvailable()
        compaction = Compaction(warehouse.table())
        feed.send(make_message(1, BO))
        query.processAllAvailable()
        assert compaction.run().rewritten_files == 2
        feed.send(make_message(2, CY))
        query.processAllAvailable()
    finally:
        query.stop()
    _run_ingest(feed.send(make_message(3, ANN)), registry, warehouse.table())
    assert collect_row_counts(table.read()) == {NULL_USER: 1, ANN: 2, BO: 1, CY: 1}


def test_repeated_compaction_does_not_grow_streaming_table_metadata(
    spark, warehouse, registry, feed
):
    table = warehouse.table().create()
    metadata_sizes = set()
    for offset in range(3):
        _run_ingest(
            feed.send(make_message(offset, ANN)).send(make_message(offset, BO)),
            registry,
            table,
        )
        assert compact(table).files_after == 1
        metadata_sizes.add(len(json.dumps(table.parts())))
        # Replaced files must never be read again, even though the sink's log still lists them.
        for row in find_unused_files(table, older_than=timedelta()).collect():
            local_path(row.file_path).unlink()
        reset_catalog(warehouse)
    table.append(make_df(spark, [CY]))
    _run_ingest(feed.send(make_message(9, ANN, topic="signups")), registry, table)
    table.add_columns(registry.value("signups", 2).schema.spark_type())
    assert len(metadata_sizes) == 1
    assert collect_row_counts(table.read()) == {
        (*ANN, None): 3,
        (*BO, None): 3,
        (*CY, None): 1,
    }
    assert len(collect_row_counts(table.read().selectExpr("input_file_name()"))) == 2


def test_new_schema_takes_effect_after_restart(warehouse, registry, feed):
    table = warehouse.table().create()
    latest_value = encode_value(BO, LOCALE_ID, b"\x02\x025\x02")
    initial_registry = Registry([registry.value("signups", 1)])
    _run_ingest(
        feed.send(make_message(0, ANN, topic="signups")),
        initial_registry,
        table,
        "signups",
    )
    feed.send(
        make_message(1, CY, topic="signups"),
        make_message(2, latest_value, topic="signups"),
    )
    _run_ingest(feed, registry, table, "signups", merge_schema=True)
    assert collect_row_counts(table.read()) == {
        (*ANN, None, None): 1,
        (None,) * 5: 1,
        (*BO, "5", None): 1,
    }


def test_column_matching_is_case_insensitive(warehouse, registry, feed):
    table = warehouse.table().create("EMAIL STRING, firstname STRING")
    _run_ingest(feed.send(make_message(0, ANN)), registry, table, merge_schema=True)
    assert table.read().columns == ["EMAIL", "firstname", "lastName"]
    assert collect_row_counts(table.read()) == {ANN: 1}


def test_schema_merge_rejects_column_type_change(warehouse, registry, feed):
    table = warehouse.table().create(f"{USER_SCHEMA}, phone BIGINT")
    with pytest.raises(IncompatibleColumns):
        ingest_readable(feed, "signups", registry, table, merge_schema=True)


def test_messages_are_ingested_or_dead_lettered_once_across_crashes(
    warehouse, registry, feed
):
    table = warehouse.batch_table()
    messages = [
        make_message(0, ANN),
        make_message(1, encode_value(BO, SWAPPED_ID)),
        make_message(2, None),
    ]
    partial_registry = Registry(registry.value_versions(MAIN_TOPIC))
    feed.send(*messages)
    with simulate_crash(PartitionedTable, "adopt"), pytest.raises(
        StreamingQueryException
    ):
        ingest_with_dead_letters(
            feed, MAIN_TOPIC, partial_registry, table
        ).awaitTermination()
    query = ingest_with_dead_letters(feed, MAIN_TOPIC, partial_registry, table)
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(
        messages
    )
    delete_last_commit(table.checkpoint)
    ingest_with_dead_letters(feed, MAIN_TOPIC, registry, table).awaitTermination()
    assert collect_row_counts(table.read()) == {ANN: 1}
    assert collect_row_counts(
        read_dead_letters(table).select("key", "value", "error")
    ) == {
        (*messages[1][:2], "unknown_schema"): 1,
        (*messages[2][:2], "null_value"): 1,
    }


def test_dead_letter_retry_resumes_after_crash_without_duplicates(
    warehouse, registry, feed
):
    table = warehouse.batch_table()
    swapped_value = encode_value((ANN[0], ANN[2], ANN[1]), SWAPPED_ID)
    duplicates = [make_message(2, encode_value(BO, 258))] * 2
    feed.send(
        make_message(0, swapped_value), make_message(1, swapped_value[:-1]), *duplicates
    )
    initial_registry = Registry([registry.value(MAIN_TOPIC, 1)])
    ingest_with_dead_letters(
        feed, MAIN_TOPIC, initial_registry, table
    ).awaitTermination()

    with simulate_crash(PartitionedTable, "adopt"), pytest.raises(SimulatedCrash):
        retry_dead_letters(table, registry)
    assert retry_dead_letters(table, Registry(registry.value_versions(MAIN_TOPIC))) == 2
    assert retry_dead_letters(table, registry) == 1
    assert retry_dead_letters(table, registry) == 0
    assert collect_row_counts(table.read()) == {ANN: 1, BO: 2}
    assert collect_row_counts(read_dead_letters(table).select("offset", "error")) == {
        (1, "bad_body"): 1
    }


def test_dead_letter_ingest_supports_schema_evolution(warehouse, registry, feed):
    table = warehouse.batch_table()
    latest_value = encode_value(BO, LOCALE_ID, b"\x02\x025\x02")
    for merge_schema in (False, True):
        feed.send(make_message(0, latest_value, topic="signups"))
        query = ingest_with_dead_letters(
            feed, "signups", registry, table, merge_schema=merge_schema
        )
        query.awaitTermination()
    assert collect_row_counts(table.read()) == {
        (*BO, None, None): 1,
        (*BO, "5", None): 1,
    }


def test_multi_topic_ingest_scans_source_once_and_restarts_without_duplicates(
    spark, warehouse, registry, feed
):
    feed.send(make_message(0, ANN), make_message(0, ANN, topic="stray"))
    staging = MessageFolder(spark, warehouse.path("divided"))
    for _ in range(2):
        tables = ensure_topic_tables(warehouse, registry)
        streams = ingest_topics(
            feed, registry, tables, staging, warehouse.checkpoint("divided")
        )
        await_all(streams)
        sources = [stream.lastProgress.sources[0].description for stream in streams]
        assert sum(feed.folder.path in source for source in sources) == 1
    counts = {topic: table.read().count() for topic, table in tables.items()}
    assert counts == dict.fromkeys(registry.topics(), 0) | {MAIN_TOPIC: 1}
    assert collect_row_counts(find_unregistered_topics(staging.read(), registry)) == {
        ("stray", 1): 1
    }


def test_await_all_stops_all_streams_when_one_fails(warehouse, registry, feed):
    tables = [warehouse.table(name).create() for name in ("healthy", "failing")]
    feed.send(make_message(0, b"noise"))
    streams = [
        ingest(feed, MAIN_TOPIC, registry, table, strict=strict, every="1 second")
        for table, strict in zip(tables, (False, True))
    ]
    with pytest.raises(StreamingQueryException):
        await_all(streams)
    assert not any(stream.isActive for stream in streams)


def test_similar_topics_get_distinct_table_names():
    topics = ["a-b", "a_b", "a.b", "A-b", "a_2db", "é"]
    assert len({encode_table_name_part(topic).lower() for topic in topics}) == len(
        topics
    )


def test_backfill_to_stream_cutover_is_stable_across_reruns(warehouse, registry, feed):
    table = warehouse.table().create("partition INT, offset BIGINT, loaded_by STRING")
    job_args = (
        feed,
        MAIN_TOPIC,
        registry,
        table,
        warehouse.table("handover"),
        NEW_YEAR,
    )
    feed.send(
        make_message(0, ANN, second=-1),
        make_message(1, ANN),
        make_message(7, BO, partition=1, second=-1),
    )
    backfill_and_stream(*job_args).awaitTermination()
    feed.send(
        *[make_message(8, CY, partition=partition, second=-1) for partition in range(3)]
    )
    backfill_and_stream(*job_args).awaitTermination()
    backfilled = [(0, 0), (1, 7)]
    streamed = [(0, 1), (0, 8), (1, 8), (2, 8)]
    expected = [(*position, "backfill") for position in backfilled] + [
        (*position, "stream") for position in streamed
    ]
    assert collect_row_counts(table.read()) == dict.fromkeys(expected, 1)


def test_progress_log_records_each_batch_once(warehouse, registry, feed):
    table, log, arrivals = map(warehouse.batch_table, ("users", "log", "arrivals"))
    feed.send(
        make_message(3, ANN),
        make_message(9, b"noise"),
        make_message(0, BO, partition=1),
    )
    feed.send(make_message(0, ANN, topic="other")).send(make_message(10, CY))
    ingest_with_log(feed, MAIN_TOPIC, registry, table, log, arrivals).awaitTermination()
    delete_last_commit(table.checkpoint)
    ingest_with_log(feed, MAIN_TOPIC, registry, table, log, arrivals).awaitTermination()
    timed_batches = log.read().filter("batch_seconds > 0")
    assert collect_row_counts(
        timed_batches.drop("topic", "batch_seconds", "finished_at")
    ) == {
        (0, 0, 3, 9, 2, 1, 3, 1, 1): 1,
        (0, 1, 0, 0, 1, 0, 3, 1, 1): 1,
        (2, 0, 10, 10, 1, 0, 1, 1, 0): 1,
    }
    assert table.read().count() == 4


def test_logged_backlog_is_exact_when_files_arrive_mid_batch(
    warehouse, registry, feed, monkeypatch
):
    table, log, arrivals = map(warehouse.batch_table, ("users", "log", "arrivals"))
    arrival_sizes_by_batch = {0: [2, 3], 1: [4]}
    write_batch = table.write_batch

    def write_batch_with_arrivals(batch_df, batch_id):
        for size in arrival_sizes_by_batch.get(batch_id, []):
            feed.send(*[make_message(10 * size + n, ANN) for n in range(size)])
        return write_batch(batch_df, batch_id)

    monkeypatch.setattr(table, "write_batch", write_batch_with_arrivals)
    feed.send(make_message(0, ANN))
    query = ingest_with_log(
        feed, MAIN_TOPIC, registry, table, log, arrivals, "50 milliseconds"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    log_rows = sorted(
        log.read().select("batch_id", "batch_rows", "backlog_messages").collect()
    )
    assert log_rows == [(0, 1, 5), (1, 2, 7), (2, 3, 4), (3, 4, 0)]


def test_provider_table_is_created_once_and_resumes_from_checkpoint(
    spark, warehouse, registry, feed
):
    name = f"{warehouse.database}.plain"
    table = ProviderTable(
        spark, name, "parquet", warehouse.checkpoint("plain")
    ).create()
    _run_ingest(feed.send(make_message(0, ANN)), registry, table)
    assert collect_row_counts(table.read()) == {ANN: 1}
    delete_last_commit(table.checkpoint)
    _run_ingest(feed.send(make_message(1, BO)), registry, table)
    with pytest.raises(TableExists):
        table.create()
    with pytest.raises(CheckpointMismatch):
        _run_ingest(
            feed,
            registry,
            ProviderTable(spark, name, "parquet", warehouse.checkpoint("fresh")),
        )
    assert collect_row_counts(table.read()) == {ANN: 1, BO: 1}


def test_iceberg_compaction_call_is_valid_sql(spark):
    call = ProviderTable(spark, "lake.crm.users", "iceberg", "unused").compaction_call(
        1000, 3
    )
    parsed = spark._jsparkSession.sessionState().sqlParser().parsePlan(call).toString()
    assert "[lake, system, rewrite_data_files]" in parsed
    assert "'crm.users'" in call and "'min-input-files', '3'" in call
