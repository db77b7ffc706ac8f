import json
import re
from collections import Counter
from pathlib import Path

import pytest

from tests import wire
from tests.builders import (
    ANN,
    BO,
    KEY_ID,
    LOCALE_ID,
    NULL_USER,
    PHONE_ID,
    SWAPPED_ID,
    collect_row_counts,
    make_df,
    encode_key,
    make_message,
    make_messages_df,
    encode_value,
)
from tests.comparing import run_sql
from tests.failures import delete_last_commit
from topicmill.errors import CheckpointMismatch, SchemaNotFound, TopicmillError
from topicmill.model import (
    LEGACY_TOPIC,
    MAIN_TOPIC,
    REQUEST_SCHEMA,
    SIGNUP_FIELDS,
    USER_FIELDS,
)
from topicmill.operators.copying import (
    migrate_messages,
    reencode_latest,
    recover_misframed_messages,
)
from topicmill.operators.json_files import export_json_lines, load_json_lines
from topicmill.operators.publishing import (
    RECEIPT_SCHEMA,
    Encoding,
    publication_totals,
    publish_requests,
    publish_rows,
)
from topicmill.plans import publishing
from topicmill.plans.equivalent_sql import with_shared_relations
from topicmill.sources.inputs import Inputs
from topicmill.sources.messages import KafkaCluster, MessageFolder
from topicmill.streaming.ingest import ingest
from topicmill.streaming.publishing import Outbox, archive_topics

FRAMED_UUID_PATTERN = (
    rb"\x00\x00\x00\x00\x02\x48[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
)


def _make_user_json(user, **overrides):
    return json.dumps(dict(zip(USER_FIELDS, user)) | overrides)


def test_published_bytes_match_reference_encoder(spark, awkward_dir):
    statement = with_shared_relations(
        "SELECT * FROM checked_requests WHERE reason IS NULL"
    )
    requests = {
        row["request_id"]: row for row in run_sql(awkward_dir, statement).to_pylist()
    }
    published = publishing.publish_records(spark, awkward_dir)
    rows = published.collect()
    assert sorted(row.request_id for row in rows) == sorted(requests)
    for row in rows:
        request, key = requests[row.request_id], bytes.fromhex(row.key_hex)
        assert (row.topic, row.key_generated) == (
            request["topic"],
            not request["record_key"],
        )
        assert bytes.fromhex(row.value_hex) == encode_value(
            request[name] for name in USER_FIELDS
        )
        if row.key_generated:
            assert re.fullmatch(FRAMED_UUID_PATTERN, key) and row.given_key_hex is None
        else:
            assert (
                key == encode_key(request["record_key"])
                and row.given_key_hex == row.key_hex
            )
    generated_keys = [row.key_hex for row in rows if row.key_generated]
    assert len(set(generated_keys)) == len(generated_keys) > 0
    assert collect_row_counts(published.select("*")) == Counter(map(tuple, rows))


def test_invalid_requests_are_quarantined_and_optional_fields_published(
    spark, warehouse, registry
):
    rows = [
        (1, "signups", "k", _make_user_json(ANN, locale="fr")),
        (2, "signups", "k", "{bad"),
    ]
    store = MessageFolder(spark, warehouse.path("out"))
    quarantine = warehouse.table("bad")
    requests = make_df(spark, rows, REQUEST_SCHEMA)
    publish_requests(requests, Encoding.of(registry, "signups"), store, quarantine)
    value = encode_value(ANN, LOCALE_ID, b"\x00\x00" + wire.string("fr"))
    assert collect_row_counts(store.read().select("key", "value")) == {
        (encode_key("k"), value): 1
    }
    assert collect_row_counts(quarantine.read()) == {(*rows[1], "invalid_json"): 1}


def _expected_published_value(request, registry):
    """Encode the request's value with its topic's latest schema, or return None if invalid."""
    try:
        latest = registry.value(request.topic)
        document = json.loads(request.record_value)
        field_values = [document.get(name) for name in latest.schema.names]
    except (SchemaNotFound, ValueError, TypeError, AttributeError):
        return None
    for field, value in zip(latest.schema.fields, field_values):
        if not (isinstance(value, str) or value is None and field.nullable):
            return None
    return wire.encode_frame(latest.schema_id, wire.encode(latest.schema, field_values))


def test_requests_are_encoded_with_their_topic_schema(
    spark, warehouse, registry, awkward_dir
):
    requests = Inputs(spark, awkward_dir).requests().collect()
    values = {
        request.request_id: _expected_published_value(request, registry)
        for request in requests
    }
    keys = {
        r.request_id: encode_key(r.record_key).hex().upper()
        for r in requests
        if r.record_key
    }
    published = publishing.publish_under_topic_schemas(
        spark, awkward_dir, warehouse=warehouse
    )
    assert collect_row_counts(
        published.select("request_id", "given_key_hex", "value_hex")
    ) == {
        (n, keys.get(n), value.hex().upper()): 1 for n, value in values.items() if value
    }
    assert published.select("topic").distinct().count() == 3

    rejected_rows = warehouse.table("rejected_requests").read().collect()
    assert sorted(row.request_id for row in rejected_rows) == sorted(
        n for n in values if not values[n]
    )
    unknown_topics = {
        row.topic for row in rejected_rows if row.reason == "unknown_topic"
    }
    assert unknown_topics == {LEGACY_TOPIC, "My-Topic"}


def test_header_repair_recovers_only_intact_bodies_with_invalid_headers(
    spark, registry
):
    unknown_id_value = encode_value(ANN, 99)
    recoverable = [
        unknown_id_value,
        b"\x01" + encode_value(ANN)[1:],
        encode_value(ANN, KEY_ID),
    ]
    recoverable += [encode_value(ANN, PHONE_ID)]
    # These values are deliberately corrupted beyond the header, or need no repair.
    skipped = [
        unknown_id_value[:-1],
        unknown_id_value + b"\x00",
        unknown_id_value[:-1] + b"\xff",
        b"",
        None,
        encode_value(ANN),
    ]
    messages = make_messages_df(
        spark,
        *[make_message(n, value) for n, value in enumerate(recoverable + skipped)],
    )
    recovered = recover_misframed_messages(messages, registry, MAIN_TOPIC).select(
        "offset", "value", "reason"
    )
    assert collect_row_counts(recovered) == {
        (n, encode_value(ANN, 258), None): 1 for n in range(4)
    }


def test_header_repair_does_not_swap_names_when_schema_fields_are_reordered(
    spark, registry
):
    email, first, last = ANN
    latest_value = encode_value((email, last, first), SWAPPED_ID)
    same_name_user = (email, first, first)
    values = [b"\x01" + encode_value(ANN)[1:], b"\x01" + latest_value[1:]]
    values += [encode_value(ANN, 99), encode_value(same_name_user, 99)]
    messages = make_messages_df(
        spark, *[make_message(n, value) for n, value in enumerate(values)]
    )
    recovered = recover_misframed_messages(messages, registry, "Partner.users").orderBy(
        "offset"
    )
    assert recovered.select("value", "reason").collect() == [
        (latest_value, None),
        (latest_value, None),
        (values[2], "ambiguous_layout"),
        (encode_value(same_name_user, SWAPPED_ID), None),
    ]


def test_header_repair_job_recovers_undecodable_messages_with_intact_bodies(
    spark, warehouse, registry, awkward_dir
):
    schema = registry.value(MAIN_TOPIC).schema
    undecodable_sql = with_shared_relations(
        f"SELECT * FROM named_records WHERE topic = '{MAIN_TOPIC}' AND error <> 'null_value'"
    )
    expected = {}
    for row in run_sql(awkward_dir, undecodable_sql).to_pylist():
        body = row["value"][5:]
        record = wire.decode(schema, body)
        if record and wire.encode(schema, list(record.values())) == body:
            expected[
                row["partition"],
                row["offset"],
                wire.encode_frame(258, body).hex().upper(),
            ] = 1
    recovered = publishing.mend_message_headers(spark, awkward_dir, warehouse=warehouse)
    assert (
        expected
        and collect_row_counts(recovered.select("partition", "offset", "value_hex"))
        == expected
    )
    with pytest.raises(TopicmillError, match="already holds"):
        publishing.mend_message_headers(spark, awkward_dir, warehouse=warehouse)


def test_publishing_requires_value_schema(registry):
    with pytest.raises(SchemaNotFound):
        Encoding.of(registry, LEGACY_TOPIC)


def test_publishing_raises_on_write_failure(spark, warehouse, registry, tmp_path):
    (tmp_path / "file").touch()
    requests = make_df(
        spark, [(1, MAIN_TOPIC, "k", _make_user_json(ANN))], REQUEST_SCHEMA
    )
    store = MessageFolder(spark, str(tmp_path / "file" / "store"))
    with pytest.raises(Exception, match="not a directory"):
        publish_requests(
            requests, Encoding.of(registry, MAIN_TOPIC), store, warehouse.table("bad")
        )


def test_rows_with_missing_key_or_field_are_quarantined(spark, warehouse, registry):
    users = make_df(spark, [ANN, ("", "a", "b"), ("c@x.test", None, "b")])
    store = MessageFolder(spark, warehouse.path("out"))
    quarantine = warehouse.table("bad")
    publish_rows(
        users, "email", "t", Encoding.of(registry, MAIN_TOPIC), store, quarantine
    )
    assert collect_row_counts(store.read().select("key", "value")) == {
        (encode_key(ANN[0]), encode_value(ANN, 258)): 1
    }
    assert collect_row_counts(quarantine.read().select("reason")) == {
        ("missing_key",): 1,
        ("missing_field",): 1,
    }


def test_migration_loses_no_messages_and_is_idempotent(
    spark, warehouse, registry, awkward_dir
):
    source = Inputs(spark, awkward_dir).messages().read(*registry.topics())
    store = MessageFolder(spark, warehouse.path("out"))
    quarantine = warehouse.table("bad")
    migrate_messages(source, registry, store, quarantine)
    original = collect_row_counts(source)
    migrated = collect_row_counts(store.read())
    quarantined = collect_row_counts(quarantine.read().drop("reason"))
    assert (
        quarantined < original
        and migrated.total() + quarantined.total() == original.total()
    )
    assert collect_row_counts(reencode_latest(store.read(), registry)) == migrated


def test_converted_json_messages_are_readable_by_standard_ingest(
    spark, warehouse, registry, awkward_dir
):
    expected, user_counts = {}, Counter()
    for row in Inputs(spark, awkward_dir).messages().read(LEGACY_TOPIC).collect():
        try:
            key = None if row.key is None else encode_key(row.key.decode())
            document = row.value and json.loads(row.value.decode())
            field_values = row.value and [
                str.encode(document[name]) for name in USER_FIELDS
            ]
        except (ValueError, KeyError, TypeError):
            continue
        expected[row.offset] = (
            key and key.hex(),
            field_values and encode_value(field_values, 258).hex(),
        )
        user_counts[
            tuple(map(bytes.decode, field_values)) if field_values else NULL_USER
        ] += 1
    converted = publishing.convert_json_topic(spark, awkward_dir, warehouse=warehouse)
    actual = converted.selectExpr(
        "source_offset", "(lower(key_hex), lower(value_hex))"
    ).collect()
    assert dict(actual) == expected and len(actual) == len(expected) > 100

    table = warehouse.table().create()
    store = MessageFolder(spark, warehouse.path("converted_messages"))
    ingest(store, MAIN_TOPIC, registry, table).awaitTermination()
    assert collect_row_counts(table.read()) == user_counts


def test_publisher_restart_preserves_keys_without_duplicates(
    spark, warehouse, registry
):
    input_dir = warehouse.path("in")
    store = MessageFolder(spark, warehouse.path("out"), RECEIPT_SCHEMA)

    def publish(*rows):
        make_df(spark, rows, REQUEST_SCHEMA).write.mode("append").parquet(input_dir)
        requests = spark.readStream.schema(REQUEST_SCHEMA).parquet(input_dir)
        outbox = Outbox(warehouse)
        outbox.fill(requests, Encoding.of(registry, MAIN_TOPIC)).awaitTermination()
        outbox.send(store).awaitTermination()
        return collect_row_counts(store.read().select("request_id", "key"))

    before_restart = publish((1, "t", None, _make_user_json(ANN)), (2, "t", None, "[]"))
    for stream in ("fill", "send"):
        delete_last_commit(warehouse.checkpoint(f"outbox/{stream}"))
    after_restart = publish((3, "t", "", _make_user_json(ANN)))
    assert before_restart < after_restart and after_restart.total() == 2
    totals = publication_totals(store.read(), Outbox(warehouse).quarantined())
    assert collect_row_counts(totals) == {("t", 2, 1, 2, 2 * len(encode_value(ANN))): 1}


def test_outbox_fill_and_send_can_run_concurrently(
    spark, warehouse, registry, tmp_path
):
    store = MessageFolder(spark, warehouse.path("out"))
    outbox = Outbox(warehouse)
    requests = spark.readStream.schema(REQUEST_SCHEMA).parquet(str(tmp_path))
    fill_query = outbox.fill(
        requests, Encoding.of(registry, MAIN_TOPIC), "50 milliseconds"
    )
    send_query = outbox.send(store, "50 milliseconds")
    try:
        request = make_df(spark, [(1, "t", "k", _make_user_json(ANN))], REQUEST_SCHEMA)
        request.write.mode("append").parquet(str(tmp_path))
        fill_query.processAllAvailable()
        send_query.processAllAvailable()
    finally:
        fill_query.stop()
        send_query.stop()
    assert collect_row_counts(store.read().select("key")) == {(encode_key("k"),): 1}


def test_archive_stores_each_message_once_and_can_be_ingested(
    spark, warehouse, registry, feed
):
    archive = MessageFolder(spark, warehouse.path("archive"))
    checkpoint = warehouse.checkpoint("a")
    feed.send(make_message(0, ANN), make_message(0, None, None, topic="007", second=-1))
    archive_topics(feed, archive, checkpoint).awaitTermination()
    delete_last_commit(checkpoint)
    archive_topics(
        feed.send(make_message(1, BO)), archive, checkpoint
    ).awaitTermination()
    assert collect_row_counts(
        archive.read().select(*feed.read().columns)
    ) == collect_row_counts(feed.read())
    assert archive.folder.names("topic=007") == ["day=2023-12-31"]

    table = warehouse.table().create()
    ingest(archive, MAIN_TOPIC, registry, table).awaitTermination()
    assert collect_row_counts(table.read()) == {ANN: 1, BO: 1}
    with pytest.raises(CheckpointMismatch):
        archive_topics(feed, archive, warehouse.checkpoint("fresh"))
    with pytest.raises(TopicmillError, match="unseen"):
        archive.append(feed.read())


def test_json_lines_load_quarantines_invalid_records(warehouse, tmp_path):
    (tmp_path / "a.jsonl").write_text(
        f"{_make_user_json(ANN)}\n\n \t\n{_make_user_json(BO, email=1)}\n{_make_user_json(ANN)}"
    )
    table = warehouse.table().create()
    quarantine = warehouse.table("bad")
    load_json_lines(str(tmp_path), table, quarantine)
    assert collect_row_counts(table.read()) == {ANN: 2}
    assert collect_row_counts(quarantine.read().drop("file")) == {
        (_make_user_json(BO, email=1), "wrong_type"): 1
    }


def test_exported_lines_are_strict_json(spark, registry, tmp_path):
    user = (' "q"\r\n', "null", "")
    messages = make_messages_df(
        spark,
        make_message(0, user, "é "),
        make_message(1, b"noise"),
        make_message(2, None),
    )
    export = export_json_lines(messages, registry, SIGNUP_FIELDS, str(tmp_path / "out"))
    (line,) = b"".join(
        map(Path.read_bytes, (tmp_path / "out").glob("*.json"))
    ).splitlines()
    assert list(json.loads(line).values()) == [0, 0, "é ", *user, None, None]
    assert export.skipped == 2


def test_kafka_reads_from_earliest_offset_by_default(spark):
    assert KafkaCluster(spark, "broker.test:9092").read_options("a", "b") == {
        "kafka.bootstrap.servers": "broker.test:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "maxRecordsPerPartition": 5_000_000,
    }
    options = KafkaCluster(
        spark, "broker.test:9092", {"startingOffsets": "latest"}
    ).read_options()
    assert options["startingOffsets"] == "latest" and "subscribePattern" in options
