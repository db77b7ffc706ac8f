"""Generate small synthetic input tables with a high rate of edge cases.

A third of the messages share one hot key and email, timestamps tie and fall exactly on window
boundaries, offsets span block boundaries, and many values, requests and rows are deliberately
malformed.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from tests import wire
from tests.builders import KEY_ID, NEW_YEAR, SCHEMAS, Message, encode_key, write_tables
from topicmill.functions.avro_schema import AvroSchema
from topicmill.model import USER_FIELDS

EDGE_CASE_NAMES = [
    "Ann",
    "ann",
    "",
    " Bo ",
    "Zoë",
    "李",
    "😀",
    "～",
    'a"b\\c\nd',
    "null",
    "x" * 64,
    "é" * 4200,
]
EDGE_CASE_EMAILS = [
    *[f"user{i}@host{i % 3}.test" for i in range(40)],
    *[" USER1@Host1.test ", "", " ", "É@x.test", "é@x.test", "K@x.test", "k@x.test"],
    *["no-at", "@x", "x@", "a@b@c", "tab@x.test\t", "line@x.test\n"],
]
TOPIC_PARTITION_COUNTS = {
    "my-topic": 3,
    "signups": 2,
    "Partner.users": 1,
    "legacy-users": 1,
}
BAD_JSON = [
    *[
        None,
        "",
        " \n",
        "{",
        "null",
        "1",
        '"text"',
        "[]",
        "[1,]",
        "{}",
        "{'email': 'a'}",
        "NaN",
    ],
    *[
        '{"email": 1, "firstName": "a", "lastName": "b"}',
        '{"email": 1, "firstName": null}',
    ],
]
MEBIBYTE = 1024 * 1024


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    messages = generate_edge_case_messages(rng)
    files = _generate_data_files(rng)
    paths = [row[0] for row in files[:12]] + ["unlisted"]
    users = [
        (
            *[None if rng.random() < 0.1 else value for value in _random_user(rng)],
            rng.choice(paths),
        )
        for _ in range(300)
    ]
    return write_tables(
        output_dir,
        topic_messages=messages,
        send_requests=[
            (
                request_id,
                rng.choice([*TOPIC_PARTITION_COUNTS, "My-Topic"]),
                rng.choice([None, "", " ", "k"]),
                payload,
            )
            for request_id, payload in enumerate(
                BAD_JSON + [_random_json_text(rng) for _ in range(300)]
            )
        ],
        offset_commits=_generate_offset_commits(rng, messages),
        user_records=[row for row in users if row[0] not in EDGE_CASE_EMAILS[30:40]]
        + [(None, None, None, paths[0])] * 3,
        data_files=files,
        bucket_objects=_generate_bucket_objects(rng, files),
    )


def generate_edge_case_messages(
    rng: random.Random, messages_per_partition: int = 220
) -> list[Message]:
    messages = []
    for topic, num_partitions in TOPIC_PARTITION_COUNTS.items():
        for partition in range(num_partitions):
            offset = rng.choice([0, 65_500, 2**32 - 40])
            record = None
            for _ in range(messages_per_partition):
                if record is None or rng.random() > 0.1:
                    record = (
                        *_random_key_and_value(rng, topic),
                        _random_timestamp(rng),
                    )
                messages.append(
                    Message(record[0], record[1], topic, partition, offset, record[2])
                )
                offset += rng.choices([1, 2, 130, 65_536, 200_000], [90, 4, 3, 2, 1])[0]
    messages.append(
        Message(None, None, "my-topic", 9, 5, NEW_YEAR.replace(year=1969, minute=20))
    )
    rng.shuffle(messages)
    return messages


def _random_timestamp(rng: random.Random):
    return NEW_YEAR + timedelta(
        days=rng.choice([0, 0, 13, 14, 20, 21]),
        minutes=5 * rng.randrange(-3, 26),
        microseconds=rng.choice([0, 0, 0, 1, -1]),
    )


def _random_user(rng: random.Random) -> list[str]:
    if rng.random() < 1 / 3:
        return ["probe@watch.test", rng.choices(["Up", "Down"], [9, 1])[0], "Probe"]
    return [
        rng.choice(EDGE_CASE_EMAILS),
        rng.choice(EDGE_CASE_NAMES),
        rng.choice(EDGE_CASE_NAMES[:3]),
    ]


def _random_key_and_value(
    rng: random.Random, topic: str
) -> tuple[bytes | None, bytes | None]:
    fields = dict(zip(USER_FIELDS, _random_user(rng)))
    fields |= {
        "phone": rng.choice([None, "", "555"]),
        "locale": rng.choice([None, "fr"]),
    }
    key_email = fields["email"] if rng.random() < 0.98 else rng.choice(EDGE_CASE_EMAILS)
    edge_case_keys = [
        None,
        b"",
        b"\xff",
        encode_key(key_email)[:-1],
        encode_key(key_email * 9),
    ]
    key = encode_key(key_email) if rng.random() < 0.97 else rng.choice(edge_case_keys)
    if topic == "legacy-users":
        payloads = [_random_json_text(rng).encode(), None, b'{"email": "\xff"}']
        return (
            rng.choice([key_email.encode(), key]),
            rng.choices(payloads, [8, 1, 1])[0],
        )

    schema_id = rng.choice(
        [registered_id for registered_id in SCHEMAS if registered_id != KEY_ID]
    )
    schema = AvroSchema.parse(SCHEMAS[schema_id])
    body = wire.encode(schema, [fields[name] for name in schema.names])
    value = wire.encode_frame(schema_id, body)
    edge_case_values = [
        *[
            None,
            None,
            None,
            b"",
            value[:5],
            value[:-1],
            value + b"\x07",
            b"\x01" + value[1:],
        ],
        *[wire.encode_frame(wrong_id, body) for wrong_id in (KEY_ID, 0xFFFF_FFFF)],
        *[
            wire.encode_frame(schema_id, prefix + body)
            for prefix in (b"\x01", b"\xff" * 11, b"\xfe\x7f")
        ],
        wire.encode_frame(schema_id, bytes([body[0] | 128, 128, 0]) + body[1:]),
        value.replace(b"test", b"\xed\xa0\x80\xc3"),
    ]
    return key, value if rng.random() < 0.7 else rng.choice(edge_case_values)


def _random_json_text(rng: random.Random) -> str:
    extra_fields = rng.choice(
        [{}, {"phone": 5}, {"phone": "5"}, {"a.b": [{"email": None}], "": True}]
    )
    document = dict(zip(USER_FIELDS, _random_user(rng))) | extra_fields
    text = json.dumps(
        document, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    variants = [
        *[
            text + " ok",
            text + text,
            text[:-1],
            text[:-1] + ",}",
            f"[{text}]",
            f"\r\n{text}\t",
        ],
        *['{"email": {}, ' + text[1:], text[:-1] + ', "email": null}', text + "]}"],
        *[text.replace("email", "Email"), text.replace("email", "\\u0065mail")],
        text.replace("Probe", "Pro\nbe"),
    ]
    return text if rng.random() < 0.6 else rng.choice(variants)


def _generate_offset_commits(
    rng: random.Random, messages: list[Message]
) -> list[tuple]:
    commits = [
        ("idle", "unused-value", 0, 3, NEW_YEAR),
        ("idle", "signups", 7, 0, NEW_YEAR),
    ]
    for group, count in {"default-consumer-group": 60, "audit": 120, "rare": 3}.items():
        for message in rng.sample(messages, count):
            committed_offset = max(
                message.offset + rng.choice([0, 1, 1, 1, 7, -(2**33), 2**33]), 0
            )
            commits.append(
                (
                    group,
                    message.topic,
                    message.partition,
                    committed_offset,
                    _random_timestamp(rng),
                )
            )
    tied_commits = [
        (*commit[:3], commit[3] + 2, commit[4]) for commit in rng.sample(commits, 20)
    ]
    return commits + tied_commits + commits[:20]


def _generate_data_files(rng: random.Random) -> list[tuple]:
    sizes = [
        1,
        1,
        900,
        5 * MEBIBYTE,
        200 * MEBIBYTE,
        384 * MEBIBYTE - 1,
        384 * MEBIBYTE,
        2**33,
    ]
    files = []
    for i in range(200):
        table = rng.choice(["users", "users", "Users", f"tiny{i % 23}"])
        added_at = NEW_YEAR - timedelta(
            days=rng.choice([25, 24, 17, 10]), microseconds=i % 2
        )
        replaced_at = rng.choice(
            [None, None, None, added_at, NEW_YEAR + timedelta(days=23)]
        )
        path = f"warehouse/{table}/data/{i}.parquet"
        files.append(
            (path, table, rng.choice(sizes), rng.choice([0, 9]), added_at, replaced_at)
        )
    return files


def _generate_bucket_objects(rng: random.Random, files: list[tuple]) -> list[tuple]:
    objects = [(row[0], row[2] - (rng.random() < 0.1), NEW_YEAR) for row in files[20:]]
    untracked_paths = [
        "t/data/x",
        "t/data/x\n",
        "t/data/x/y",
        "/data/x",
        "t/data/",
        "t/metadata/x",
    ]
    objects += [(f"warehouse/{path}", 5, NEW_YEAR) for path in untracked_paths]
    objects += [("warehouse/t/data/running", 5, NEW_YEAR + timedelta(days=25))]
    return objects + objects[-30:]
