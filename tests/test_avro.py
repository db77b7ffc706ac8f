import json
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import wire
from tests.builders import (
    ANN,
    KEY_ID,
    NULL_USER,
    PHONE_ID,
    SWAPPED_ID,
    make_df,
    make_message,
    make_messages_df,
    encode_value,
)
from topicmill.errors import SchemaNotFound, UnsupportedSchema
from topicmill.functions.avro import avro_decode, avro_encode
from topicmill.functions.avro_schema import AvroSchema, Field
from topicmill.functions.frames import (
    add_header,
    extract_valid_header,
    header_schema_id,
    strip_header,
)
from topicmill.operators.decoding import (
    decode_by_id,
    decode_fixed,
    decode_strictly,
    flatten_record,
)
from topicmill.operators.validation import USER_RECORD
from topicmill.sources.registry import Registry, SchemaVersion

SCHEMA_WITH_PHONE = AvroSchema(
    (*USER_RECORD.fields, Field("phone", ("null", "string")))
)
MIXED_UNION_SCHEMA = AvroSchema(
    (Field("a", ("string", "null")), Field("b"), Field("c", ("string",)))
)
KNOWN_ENCODINGS = [
    (("", "", "", None), "00000000"),
    (("z@x.io", "Zoë", "李", None), "0c7a40782e696f085a6fc3ab06e69d8e00"),
    (("x" * 64, "A", "B", "555"), "8001" + "78" * 64 + "024102420206353535"),
]


def _decode_bodies(spark, bodies, schemas, schema_indices=None):
    rows = [
        (n, body, schema_indices[n] if schema_indices else 0)
        for n, body in enumerate(bodies)
    ]
    df = make_df(spark, rows, "n INT, body BINARY, choice INT")
    result = (
        avro_decode(df, "body", schemas, choice=F.col("choice")).toArrow().sort_by("n")
    )
    return result["record"].to_pylist()


def _encode_records(spark, records, schema):
    df = make_df(spark, records, ", ".join(f"{name} STRING" for name in schema.names))
    return [row[0] for row in df.select(avro_encode(schema)).collect()]


def test_encode_and_decode_match_known_encodings(spark):
    records = [r for r, _ in KNOWN_ENCODINGS]
    bodies = [bytes.fromhex(b) for _, b in KNOWN_ENCODINGS]
    assert _encode_records(spark, records, SCHEMA_WITH_PHONE) == bodies
    assert [
        tuple(r.values()) for r in _decode_bodies(spark, bodies, [SCHEMA_WITH_PHONE])
    ] == records


def test_string_lengths_at_varint_boundaries_match_avro_library(spark):
    lengths = [0, 1, 63, 64, 127, 128, 8191, 8192, 2**20 - 1, 2**20]
    texts = ["x" * length for length in lengths]
    schema = AvroSchema.of_strings("t")
    jvm = spark._jvm
    expected = []
    for text in texts:
        out = jvm.java.io.ByteArrayOutputStream()
        jvm.org.apache.avro.io.EncoderFactory.get().directBinaryEncoder(
            out, None
        ).writeString(text)
        expected.append(bytes(out.toByteArray()))
    assert _encode_records(spark, [(text,) for text in texts], schema) == expected
    assert [
        record["t"] for record in _decode_bodies(spark, expected, [schema])
    ] == texts


def test_encode_returns_null_when_required_field_is_null(spark):
    records = [(None, "b", "c"), ("a", None, "c"), ("a", "b", None)]
    assert _encode_records(spark, records, MIXED_UNION_SCHEMA) == [
        wire.encode(MIXED_UNION_SCHEMA, records[0]),
        None,
        None,
    ]


def test_decoding_corrupt_bytes_matches_reference_decoder(spark):
    # Deliberately corrupt valid bodies by splicing in edge-case bytes at random positions.
    rng = random.Random(3)
    schemas = [USER_RECORD, SCHEMA_WITH_PHONE, MIXED_UNION_SCHEMA]
    fragments = [
        bytes([b])
        for b in b"\x00\x01\x02\x04\x7f\x80\x82\xa0\xbf\xc2\xe0\xed\xf0\xf4\xff"
    ]
    fragments += [
        b"\x80" * n + last for n in range(1, 11) for last in (b"\x00", b"\x01", b"\x02")
    ]
    fragments += [b"\x82" + b"\x80" * n + b"\x00" for n in range(10)] + [
        b"\xfe\xff\xff\xff\x0f",
        b"",
    ]
    bodies = []
    schema_indices = [rng.randrange(len(schemas)) for _ in range(30_000)]
    words = ["", "é", "abcd", "y" * 70]
    for schema_index in schema_indices:
        fields = schemas[schema_index].fields
        values = [
            rng.choice([*words, None if field.nullable else "z"]) for field in fields
        ]
        body = wire.encode(schemas[schema_index], values)
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(body) + 1)
            body = (
                body[:pos]
                + rng.choice(fragments)
                + body[pos + rng.choice([0, 1, 1, 99]) :]
            )
        bodies.append(body)

    null_record = dict.fromkeys((*SCHEMA_WITH_PHONE.names, *MIXED_UNION_SCHEMA.names))
    expected = [
        wire.decode(schemas[schema_index], body)
        for schema_index, body in zip(schema_indices, bodies)
    ]
    assert 5000 < expected.count(None) < 25_000
    assert _decode_bodies(spark, bodies, schemas, schema_indices) == [
        r and null_record | r for r in expected
    ]


def test_decodes_wide_records_with_special_characters_in_field_names(spark):
    schema = AvroSchema(
        tuple(Field(f"f.`{n}'", ("null", "string") * (n % 2)) for n in range(20))
    )
    values = [None if n % 4 == 1 else "v" * (7 * n) for n in range(20)]
    (record,) = _decode_bodies(spark, [wire.encode(schema, values)], [schema])
    assert record == dict(zip(schema.names, values))


def test_skipping_non_string_primitives_matches_reference_decoder(spark):
    union = ("null", "long", "float", "bytes", "boolean")
    fields = (Field("n", kind="int"), Field("a"), Field("u", union), Field("b"))
    schemas = [
        AvroSchema(fields),
        AvroSchema((Field("d", kind="double"), *fields[:2])),
        MIXED_UNION_SCHEMA,
    ]
    # Random combinations of these bytes often form valid varints, short strings and union indices.
    fragments = [
        b"\x00",
        b"\x02",
        b"\x04",
        b"\x06",
        b"\x08",
        b"\x02a",
        b"\x01",
        b"\x00\x00",
    ]
    fragments += [b"\xff" * n + b"\x01" for n in (1, 4, 5, 9, 10)]
    rng = random.Random(8)
    bodies = [
        b"".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(20_000)
    ]
    schema_indices = [rng.randrange(len(schemas)) for _ in bodies]
    expected = [
        wire.decode(schemas[schema_index], body)
        for schema_index, body in zip(schema_indices, bodies)
    ]
    assert 1000 < len(expected) - expected.count(None) < 15_000
    null_record = dict.fromkeys(MIXED_UNION_SCHEMA.names)
    assert _decode_bodies(spark, bodies, schemas, schema_indices) == [
        r and null_record | r for r in expected
    ]
    with pytest.raises(UnsupportedSchema):
        avro_encode(schemas[0])


@pytest.mark.parametrize(
    "kind", ["User", ["null", "User"], {"type": "array", "items": "string"}]
)
def test_nested_and_named_types_are_rejected(kind):
    with pytest.raises(UnsupportedSchema):
        AvroSchema.parse(
            json.dumps({"type": "record", "fields": [{"name": "n", "type": kind}]})
        )
    with pytest.raises(UnsupportedSchema):
        AvroSchema.parse(json.dumps(kind))


def test_unsupported_schema_only_fails_jobs_on_its_topic(spark, registry):
    sales_schema = json.dumps(
        {"type": "record", "fields": [{"name": "price", "type": "Money"}]}
    )
    shared_registry = Registry(
        [
            registry.value("signups", 1),
            SchemaVersion("sales-value", 1, 50, sales_schema),
        ]
    )
    messages = make_messages_df(
        spark, make_message(0, ANN), make_message(1, encode_value(ANN, 50))
    )
    decoded = (
        decode_by_id(messages, shared_registry).select("record", "error").collect()
    )
    assert decoded == [(ANN, None), (None, "unknown_schema")]
    with pytest.raises(UnsupportedSchema):
        decode_fixed(messages, shared_registry.value("sales").schema)


def test_shorthand_and_object_string_schemas_are_equal():
    assert AvroSchema.parse('"string"') == AvroSchema.parse('{"type": "string"}')


def test_registry_defaults_to_highest_version(registry):
    assert registry.value("signups").version == 10
    with pytest.raises(SchemaNotFound):
        registry.value("signups", version=3)


def test_header_round_trips_max_schema_id(spark):
    framed = add_header(F.lit(b"body"), 0xFFFF_FFFF)
    columns = (
        framed,
        strip_header(framed),
        header_schema_id(extract_valid_header(framed)),
    )
    actual = spark.range(1).select(*columns).first()
    assert actual == (b"\0\xff\xff\xff\xffbody", b"body", 2**32 - 1)


def test_decode_fixed_ignores_header_and_decode_by_id_uses_it(spark, registry):
    email, first_name, last_name = ANN
    cases = [
        (None, NULL_USER, "null_value"),
        (encode_value(ANN)[:5], NULL_USER, "too_short"),
        (b"\x01" + encode_value(ANN)[1:], ANN, "bad_magic"),
        (encode_value(ANN, 99), ANN, "unknown_schema"),
        (encode_value(ANN, KEY_ID), ANN, "unknown_schema"),
        (encode_value(ANN)[:-2], NULL_USER, "bad_body"),
        (encode_value(ANN, PHONE_ID, b"\x04"), ANN, "bad_body"),
        (encode_value(ANN, PHONE_ID, b"\x00"), ANN, None),
        (
            encode_value((email, last_name, first_name), SWAPPED_ID),
            (email, last_name, first_name),
            None,
        ),
    ]
    messages = make_messages_df(
        spark, *[make_message(n, case[0]) for n, case in enumerate(cases)]
    )
    decoded_fixed = flatten_record(
        decode_fixed(messages, USER_RECORD).select("record")
    ).collect()
    assert decoded_fixed == [record for _, record, _ in cases]
    decoded_by_id = decode_by_id(messages, registry).select("record", "error").collect()
    assert decoded_by_id == [(None if error else ANN, error) for _, _, error in cases]


def test_strict_decoding_allows_tombstones_and_fails_on_corrupt_records(spark):
    valid_messages = [make_message(0, ANN), make_message(1, None)]
    assert (
        len(
            decode_strictly(
                make_messages_df(spark, *valid_messages), USER_RECORD
            ).collect()
        )
        == 2
    )
    with pytest.raises(PySparkException, match="my-topic-0 at offset 2"):
        decode_strictly(
            make_messages_df(spark, *valid_messages, make_message(2, b"cut")),
            USER_RECORD,
        ).collect()
