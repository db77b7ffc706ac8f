"""Strict JSON parsing with Spark's built-in parser.

``from_json`` is too permissive for validation: it ignores text after the first value and coerces
numbers to strings. Prefixing every string in the input with a marker solves both problems. A
parsed member is a string only if it has the marker, and an unmarked sentinel appended to the
input, which the input cannot forge, proves that the parser reached the end.

The parser has two limits that cannot be configured: it rejects very long keys and cannot return
very deeply nested members. Long input that fails to parse therefore goes through a fallback that
avoids both limits, so valid JSON is never rejected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.functions.columns import with_pushdown_barrier
from topicmill.functions.sql_text import identifier

JSON_WHITESPACE = " \t\r\n"

# A space is harmless after a closing quote, so input without escapes needs no tokenising.
_STRING_MARKER = " "
_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_UP_TO_BRACKET_PATTERN = r'(?s)\G(?:[^"\[\]{}]++|"(?:[^"\\]++|\\.)*+")*+[\[\]{}]'
_UP_TO_COLON_PATTERN = r'(?s)\G((?:[^":]++|"(?:[^"\\]++|\\.)*+")*+):'
_UP_TO_VALID_STRING_PATTERN = (
    r'\G([^"]*+)"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
)
# Shorter input cannot hit the parser limits (nesting depth of 1,000, key length of 50,000).
_SAFE_PARSE_BYTES = 2000
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_members(df: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """Add an ``is_json`` flag and a ``members`` struct with the requested top-level members.

    ``members`` is null unless the input is exactly one JSON object. For duplicate keys, the last
    value is used. Read each member with ``is_json_string`` and ``json_string``.
    """
    fields_ddl = "".join(
        f"{identifier(_STRING_MARKER + name)} STRING, " for name in names
    )
    text, parsed = F.col(column), F.col("_json")
    members = F.struct(
        *[
            F.get(parsed["objects"], 0)[_STRING_MARKER + name].alias(name)
            for name in names
        ]
    )
    is_non_object = parsed["corrupt"].isNull() & F.get(parsed["others"], 1).eqNullSafe(
        "end"
    )
    is_json = _is_single_object(parsed) | is_non_object

    def get_last_member(name: str) -> Column:
        matches = F.filter(
            "_long.entries", lambda entry: entry["name"] == _STRING_MARKER + name
        )
        return F.try_element_at(matches, F.lit(-1))["member"].alias(name)

    fallback_members = F.when(
        F.isnotnull("_long.entries"), F.struct(*map(get_last_member, names))
    )
    return (
        df.withColumn(
            "_json",
            with_pushdown_barrier(
                _parse_with_sentinel(text, f"STRUCT<{fields_ddl}end STRING>")
            ),
        )
        .withColumn(
            "_long",
            with_pushdown_barrier(F.when(~is_json, _parse_without_limits(text))),
        )
        .select(
            *df.columns,
            F.when(_is_single_object(parsed), members)
            .otherwise(fallback_members)
            .alias("members"),
            (is_json | F.isnotnull("_long")).alias("is_json"),
        )
    )


def explode_members(df: DataFrame, column: str) -> DataFrame:
    """Explode each input that is exactly one JSON object into one row per distinct top-level key.

    Adds ``field_name`` and the ``json_type`` of the last value for that key: string, number,
    boolean, null, array or object.
    """
    parsed_df = df.withColumn(
        "_json", _parse_with_sentinel(F.col(column), "MAP<STRING, STRING>")
    )
    members = F.get("_json.objects", 0)
    # Deduplicate keys: sort by key and position, then keep an entry if the next key differs.
    entries = F.arrays_zip(
        F.map_keys(members).alias("name"),
        F.sequence(F.lit(1), F.size(members)).alias("place"),
        F.map_values(members).alias("member"),
    )
    entries = F.when(
        _is_single_object(F.col("_json")), F.when(F.size(members) > 0, entries)
    )
    entries = entries.otherwise(_parse_without_limits(F.col(column))["entries"])
    deduplicated_df = (
        parsed_df.withColumn("_entries", with_pushdown_barrier(F.sort_array(entries)))
        .selectExpr("*", "posexplode(_entries) AS (_index, _entry)")
        .filter("NOT get(_entries, _index + 1).name <=> _entry.name")
    )
    first_char = F.substring("_entry.member", 1, 1)
    json_type = (
        F.when(first_char.isNull(), "null")
        .when(first_char == _STRING_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    name = json_string(F.col("_entry.name"))
    return deduplicated_df.select(
        *df.columns, name.alias("field_name"), json_type.alias("json_type")
    )


def is_json_string(member: Column) -> Column:
    """Check whether a member is a string. Returns null if it is missing or null."""
    return member.startswith(_STRING_MARKER)


def json_string(member: Column) -> Column:
    """Return the unescaped value of a string member, without its marker."""
    return F.substr(member.cast("binary"), F.lit(len(_STRING_MARKER) + 1)).cast(
        "string"
    )


def _parse_without_limits(text: Column) -> Column:
    """Parse long JSON into a struct whose ``entries`` field is set only for objects.

    Returns null for short or invalid input. Validation empties all strings and uses a schema that
    skips the content. The object is then flattened into an array, so its keys parse as values.
    """
    blanked = F.regexp_replace(text, _UP_TO_VALID_STRING_PATTERN, '$1""')
    # Only a single JSON value is valid both as an object member and as the content of an array.
    validation_doc = F.format_string('{"":%1$s,"":[%1$s],"end":"end"}', blanked)
    validation_result = F.from_json(
        validation_doc, "end STRING, corrupt STRING", _PARSER_OPTIONS
    )
    is_valid = validation_result == F.expr(
        "named_struct('end', 'end', 'corrupt', string(NULL))"
    )
    flattened = F.regexp_replace(
        _strip_nested_content(text), _UP_TO_COLON_PATTERN, "$1,"
    )
    array_json = F.regexp_replace(flattened, r"(?s)\A\s*+\{(.*)\}\z", "[$1]")
    parsed = F.from_json(
        F.regexp_replace(array_json, _STRING_PATTERN, f'"{_STRING_MARKER}$1'),
        "ARRAY<STRING>",
        _PARSER_OPTIONS,
    )

    def build_entries(items: Column) -> Column:
        names = F.filter(items, lambda _, index: index % 2 == 0)
        return F.transform(
            names,
            lambda name, index: F.struct(
                name.alias("name"),
                index.alias("place"),
                items[2 * index + 1].alias("member"),
            ),
        )

    object_entries = F.when(
        _starts_with_brace(text), F.transform(F.array(parsed), build_entries)[0]
    )
    is_long = F.octet_length(text) > _SAFE_PARSE_BYTES
    return F.when(is_long, F.when(is_valid, F.struct(object_entries.alias("entries"))))


def _strip_nested_content(text: Column) -> Column:
    """Empty the nested arrays and objects of a valid JSON object."""

    def merge_segment(acc: Column, segment: Column) -> Column:
        bracket = F.substring(segment, -1, 1)
        depth = acc["depth"] + F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        output = (
            F.when(acc["depth"] <= 1, F.concat(acc["kept"], segment))
            .when(depth == 1, F.concat(acc["kept"], bracket))
            .otherwise(acc["kept"])
        )
        return F.struct(depth.alias("depth"), output.alias("kept"))

    segments = F.regexp_extract_all(text, F.lit(_UP_TO_BRACKET_PATTERN), 0)
    return F.aggregate(
        segments, F.expr("struct(0 AS depth, '' AS kept)"), merge_segment
    )["kept"]


def _parse_with_sentinel(text: Column, object_type: str) -> Column:
    """Mark strings, append a sentinel and parse into ``objects`` (``others`` for non-objects)."""
    is_object = _starts_with_brace(text)
    opening_quotes_marked = F.regexp_replace(
        text, _STRING_PATTERN, f'"{_STRING_MARKER}$1'
    )
    all_quotes_marked = F.replace(text, F.lit('"'), F.lit(f'"{_STRING_MARKER}'))
    document = F.concat(
        F.when(is_object, '{"objects":[').otherwise('{"others":['),
        F.when(text.contains("\\"), opening_quotes_marked).otherwise(all_quotes_marked),
        F.when(is_object, ',{"end":"end"}]}').otherwise(',"end"]}'),
    )
    schema = f"objects ARRAY<{object_type}>, others ARRAY<STRING>, corrupt STRING"
    return F.from_json(document, schema, _PARSER_OPTIONS)


def _starts_with_brace(text: Column) -> Column:
    return F.ltrim(text, F.lit(JSON_WHITESPACE)).startswith("{")


def _is_single_object(parsed: Column) -> Column:
    return parsed["corrupt"].isNull() & F.get(parsed["objects"], 1)["end"].isNotNull()
