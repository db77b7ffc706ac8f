import json
import random
from collections import Counter

from tests.builders import collect_row_counts, make_df
from topicmill.functions.avro_schema import AvroSchema, Field
from topicmill.functions.strict_json import explode_members
from topicmill.model import USER_FIELDS
from topicmill.operators.validation import filter_accepted, filter_rejected, validate

VALID_JSON = '{"email": "a@x.test", "firstName": "A \\" b", "lastName": ""}'
DEEPLY_NESTED_JSON = VALID_JSON[:-1] + ', "n": ' + "[" * 1200 + "]" * 1200 + "}"
_JSON_TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}
_INVALID = object()


def _parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant, parse_int=float)
    except ValueError:
        return _INVALID


def _expected_validation_result(text):
    document = _parse_strict_json(text)
    if not isinstance(document, dict):
        return (
            "invalid_json" if document is _INVALID else "wrong_type",
            None,
            None,
            None,
        )
    members = [document.get(name) for name in USER_FIELDS]
    if all(isinstance(member, str) for member in members):
        return (None, *members)
    return ("missing_field" if None in members else "wrong_type", None, None, None)


def _generate_mutated_texts():
    # Deliberately corrupted: valid documents with JSON fragments spliced in at random.
    rng = random.Random(5)
    seeds = [
        VALID_JSON,
        '{"email":"1","firstName":" x","lastName":"null","n":[1,{"a":1,"a":2}],"email":"b"}',
        '{"email":{"a":1,"a":"}"},"firstName":1e999,"lastName":true}',
        *['["a"]', '"text"', "12", "null"],
    ]
    fragments = [
        *"{}[],:\"\\' \n\t\x00\x0b\xa0﻿0-.e+é",
        "",
        "null",
        "NaN",
        "Infinity",
        "/**/",
    ]
    fragments += [
        '"end"',
        ',"end"]}',
        ',{"end":"end"}]}',
        '"corrupt":1,',
        "\\u0022 ",
        "\\x",
        "\\/",
    ]
    texts = {
        VALID_JSON[:-1] + f', "n": {large_value}}}'
        for large_value in ("9" * 3000, "[" * 1000 + "]" * 1000)
    }
    texts |= {VALID_JSON.replace("A ", '\\"' * 100_000), '"' + '\\"' * 100_000}
    while len(texts) < 12_000:
        text = rng.choice(seeds)
        for _ in range(rng.choice([1, 1, 2, 3])):
            pos = rng.choice(
                [len(text), rng.randrange(len(text) + 1), rng.randrange(40)]
            )
            text = (
                text[:pos]
                + rng.choice(fragments)
                + text[pos + rng.choice([0, 0, 1, 3]) :]
            )
        texts.add(text)
    return sorted(texts)


def _make_indexed_df(spark, texts):
    return make_df(spark, enumerate(texts), "n INT, record_value STRING").repartition(8)


def test_validate_matches_strict_parser(spark):
    texts = [*_generate_mutated_texts(), DEEPLY_NESTED_JSON]
    results = (
        validate(_make_indexed_df(spark, texts))
        .select("n", "reason", *USER_FIELDS)
        .collect()
    )
    assert len({row.reason for row in results}) == 4
    mismatches = [
        (texts[n][:200], actual)
        for n, *actual in results
        if tuple(actual) != _expected_validation_result(texts[n])
    ]
    assert mismatches == []


def test_explode_members_matches_strict_parser(spark):
    texts = _generate_mutated_texts()
    expected = Counter(
        (n, name, _JSON_TYPE_NAMES.get(type(member), "number"))
        for n, document in enumerate(map(_parse_strict_json, texts))
        if isinstance(document, dict)
        for name, member in document.items()
    )
    members_df = explode_members(_make_indexed_df(spark, texts), "record_value")
    assert collect_row_counts(members_df.drop("record_value")) == expected


def test_explode_members_handles_very_wide_document(spark):
    text = (
        json.dumps({f"name{n}": n for n in range(200_000)})[:-1] + ', "name7": "again"}'
    )
    members_df = explode_members(_make_indexed_df(spark, [text]), "record_value")
    assert collect_row_counts(members_df.groupBy("json_type").count()) == {
        ("number", 199_999): 1,
        ("string", 1): 1,
    }


def test_explode_members_handles_deeply_nested_document(spark):
    assert (
        explode_members(
            _make_indexed_df(spark, [DEEPLY_NESTED_JSON]), "record_value"
        ).count()
        == 4
    )


def test_deeply_nested_members_keep_types_and_are_validated(spark):
    nested_json = '{"a]": ' * 1100 + '["}\\"", 1]' + "}" * 1100
    valid_json = f' {{"o": 1, "o": {nested_json}, "s[": "{{", "l": [{nested_json}, {{}}], "z": null}}\n'
    texts = [valid_json, valid_json.replace(", 1]", ", 1,]"), valid_json + "{}"]
    members_df = explode_members(_make_indexed_df(spark, texts), "record_value").drop(
        "record_value"
    )
    expected_types = {"o": "object", "s[": "string", "l": "array", "z": "null"}
    assert collect_row_counts(members_df) == {
        (0, name, json_type): 1 for name, json_type in expected_types.items()
    }


def test_fallback_validation_matches_strict_parser(spark):
    # A field name over the parser's length limit forces the fallback validation path.
    long_name = json.dumps("n" * 60_000)
    texts = [
        text.replace("{", f"{{{long_name}:0,", 1)
        for text in _generate_mutated_texts()[::30]
    ]
    results = (
        validate(_make_indexed_df(spark, texts))
        .select("n", "reason", *USER_FIELDS)
        .collect()
    )
    assert len({row.reason for row in results}) == 4
    assert [
        texts[n][-200:]
        for n, *actual in results
        if tuple(actual) != _expected_validation_result(texts[n])
    ] == []


def test_valid_json_parses_regardless_of_length_or_depth(spark):
    nested_json = "[" * 1001 + "]" * 1001
    long_name = "n" * 60_000
    name_fields = '"firstName": "", "lastName": ""'
    cases = [
        (f'{{"email": "{"e" * 21_000_000}", {name_fields}}}', None, 21_000_000),
        (f'{{"{long_name}": 1, "email": "e", {name_fields}}}', None, 1),
        (f'{{"email": {nested_json}, {name_fields}}}', "wrong_type", None),
        (f'{{"email": {nested_json}, {name_fields}, "email": "e"}}', None, 1),
        (f'{{"email": "e", {name_fields}, "inner": {{"{long_name}": 1}}}}', None, 1),
        (nested_json, "wrong_type", None),
        (f"{nested_json}, 1", "invalid_json", None),
    ]
    input_df = _make_indexed_df(spark, [text for text, *_ in cases])
    result_df = validate(input_df).selectExpr("n", "reason", "length(email)")
    assert sorted(result_df.collect()) == [
        (n, *case[1:]) for n, case in enumerate(cases)
    ]
    members_df = explode_members(input_df.filter("n < 2"), "record_value").drop(
        "record_value"
    )
    string_members = {(n, name, "string"): 1 for n in range(2) for name in USER_FIELDS}
    assert collect_row_counts(members_df) == string_members | {
        (1, long_name, "number"): 1
    }


def test_optional_fields_may_be_absent_but_not_mistyped(spark):
    schema = AvroSchema((Field("email"), Field("phone", ("null", "string"))))
    texts = [
        '{"email":"a"}',
        '{"email":"b","phone":"5"}',
        '{"email":"c","phone":5}',
        None,
    ]
    validated_df = validate(_make_indexed_df(spark, texts), schema=schema)
    assert collect_row_counts(
        filter_accepted(validated_df).select("email", "phone")
    ) == {("a", None): 1, ("b", "5"): 1}
    assert collect_row_counts(filter_rejected(validated_df).select("reason")) == {
        ("wrong_type",): 1,
        ("missing_value",): 1,
    }
