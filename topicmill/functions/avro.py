"""Avro encoding and decoding as Spark SQL expressions.

The expressions run entirely in the JVM, need no extra jar or Python worker, and never throw on
malformed input.

On the wire, a string is its byte length followed by its bytes, and a union is a branch index
followed by that branch's value. Both numbers are zigzag varints: the number is doubled (odd means
negative) and written in 7-bit groups, least significant first, with the continuation bit set on
every byte but the last. An int or long is one such varint; other primitives have fixed widths.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.errors import UnsupportedSchema
from topicmill.functions.avro_schema import AvroSchema, Field
from topicmill.functions.columns import with_pushdown_barrier
from topicmill.functions.sql_text import identifier, is_in, literal

# Matches the hex-encoded value bytes of a varint of two to ten bytes. Five bytes are enough for
# any message length, so additional bytes may only be padding.
_VARINT_VALUE_PATTERN = "^(?:(?:[89A-F].){1,4}[0-7].|(?:[89A-F].){5}(?=(?:80){0,4}00))"
_CONTINUATION_BYTES_PATTERN = "^(?:[89A-F].)*"
_VARINT_GROUPS_PATTERN = ".(.{7})" * 5
# Odd, so it decodes as negative; larger than any real length, but too small to overflow a position.
_INVALID_VARINT = 2**30 + 1

# The JVM does not JIT-compile methods over 8 KB, which about twice this many varints would reach.
_VARINTS_PER_METHOD = 12
_MAX_INT = 2**31 - 1

_LENGTH_PREFIXED_TYPES = ("string", "bytes")
_MAX_VARINT_BYTES = {"int": 5, "long": 10}
_FIXED_BYTES = {"boolean": 1, "float": 4, "double": 8}


class _DecodePlan(NamedTuple):
    """SQL for decoding an Avro body: ordered projections and the expressions that depend on them.

    The body is valid if all ``checks`` pass. ``bytes_by_name`` maps each field name to the
    expressions for its raw bytes, one per schema.
    """

    steps: list[tuple[str, str]]
    checks: list[str]
    bytes_by_name: dict[str, list[str]]


def avro_decode(
    df: DataFrame,
    column: str,
    schemas: Sequence[AvroSchema],
    *,
    choice: Column | None = None,
    fields: Sequence[str] | None = None,
    skip: int = 0,
    into: str = "record",
) -> DataFrame:
    """Decode ``column`` into the struct column ``into``, skipping the first ``skip`` bytes.

    With multiple ``schemas``, ``choice`` gives each row's schema index. The per-row cost depends
    on the widest schema, not the number of schemas. ``fields`` are selected by name and are null
    if missing from a row's schema; the default is all string fields. Other fields are skipped.

    The struct is null, never partially populated, if the input or ``choice`` is null, the input is
    truncated, or a length or union branch is invalid. Trailing bytes are ignored, and malformed
    UTF-8 is replaced with U+FFFD.
    """
    if choice is None:
        _require_string_fields(
            field for field in schemas[0].fields if field.name in (fields or ())
        )
    input_columns = [identifier(name) for name in df.columns]
    plan = _build_decode_plan(identifier(column), skip, schemas)
    checks = plan.checks
    if choice is not None:
        df = df.withColumn("_schema", choice)
        checks = ["_schema IS NOT NULL", *checks]
    for step_index, step in enumerate(plan.steps):
        if step_index and step_index % _VARINTS_PER_METHOD == 0:
            # Merges no partitions, but forces a codegen boundary so later steps get a new method.
            df = df.coalesce(_MAX_INT)
        df = df.selectExpr("*", *step)

    struct_fields = []
    for name in plan.bytes_by_name if fields is None else fields:
        raw_bytes = _select_by_schema(plan.bytes_by_name.get(name, ["NULL"]))
        struct_fields.append(f"{literal(name)}, make_valid_utf8(string({raw_bytes}))")
    record = f"CASE WHEN {' AND '.join(checks)} THEN named_struct({', '.join(struct_fields)}) END"
    return df.select(*input_columns, with_pushdown_barrier(F.expr(record)).alias(into))


def avro_encode(schema: AvroSchema, columns: Mapping[str, str] | None = None) -> Column:
    """Encode each row as an Avro body with minimal varints, or null if a required field is null.

    ``columns`` maps field names to SQL expressions; unmapped fields are null. By default, each
    field is read from the column of the same name.
    """
    _require_string_fields(schema.fields)
    if columns is None:
        columns = {name: identifier(name) for name in schema.names}
    encoded_fields = [
        _write_field(f, columns.get(f.name, "string(NULL)")) for f in schema.fields
    ]
    return F.expr(f"concat({', '.join(encoded_fields)})")


def write_varint(number: str) -> str:
    """Build SQL that serializes an already zigzag-encoded bigint as a varint."""
    remaining_bits = f"shiftrightunsigned({number}, _bit)"
    hex_byte = f"lpad(hex({remaining_bits} & 127 | if(({remaining_bits} & -128L) = 0, 0, 128)), 2, '0')"
    hex_bytes = (
        f"transform(sequence(0, length(bin({number})) - 1, 7), _bit -> {hex_byte})"
    )
    encoded = f"unhex(array_join({hex_bytes}, ''))"
    return f"if(({number} & -128L) = 0, binary(char({number})), {encoded})"


def _build_decode_plan(
    data: str, skip: int, schemas: Sequence[AvroSchema]
) -> _DecodePlan:
    """Build a single decode plan for all schemas by iterating over their fields by position.

    Each field starts where the previous one ends. Aliasing those positions in one projection per
    varint keeps the plan linear in the number of fields; nesting them would make it exponential.
    """
    plan = _DecodePlan([], [], {})
    cursor = str(skip + 1)
    for field_index, fields in enumerate(
        zip_longest(*(schema.fields for schema in schemas))
    ):
        branch, size, start = (
            f"_{prefix}{field_index}" for prefix in ("branch", "size", "start")
        )
        if any(map(_is_union, fields)):
            has_branch = _select_by_schema([str(_is_union(field)) for field in fields])
            plan.steps.append(
                _read_varint(data, cursor, has_branch, branch, f"_value{field_index}")
            )
            plan.checks.append(
                _select_by_schema([_is_valid_branch(field, branch) for field in fields])
            )
            cursor = f"_value{field_index}"

        has_length = _row_has_kind(fields, branch, _LENGTH_PREFIXED_TYPES)
        has_varint = _row_has_kind(
            fields, branch, [*_LENGTH_PREFIXED_TYPES, *_MAX_VARINT_BYTES]
        )
        plan.steps.append(_read_varint(data, cursor, has_varint, size, start))
        if has_varint != has_length:
            size = _sql_if(has_length, size, "0")
        plan.checks.append(f"({size} & 1) = 0")
        length = f"shiftright({size}, 1)"
        for schema_index, field in enumerate(fields):
            if field and field.is_text:
                has_text = _field_has_kind(field, branch, ["string"])
                raw_bytes = _sql_if(
                    has_text, f"substring({data}, {start}, {length})", "NULL"
                )
                plan.bytes_by_name.setdefault(field.name, ["NULL"] * len(schemas))[
                    schema_index
                ] = raw_bytes
        for kind, max_bytes in _MAX_VARINT_BYTES.items():
            if (is_kind := _row_has_kind(fields, branch, [kind])) != "False":
                plan.checks.append(
                    _sql_if(is_kind, f"{start} - {cursor} <= {max_bytes}", "True")
                )
        for kind, width in _FIXED_BYTES.items():
            if (is_kind := _row_has_kind(fields, branch, [kind])) != "False":
                length += f" + {_sql_if(is_kind, str(width), '0')}"
        cursor = f"({start} + {length})"
    plan.checks.append(f"{cursor} <= length({data}) + 1")
    return plan


def _select_by_schema(exprs: Sequence[str]) -> str:
    """Build SQL that selects the expression for the row's schema."""
    *conditional_exprs, result = dict.fromkeys(exprs)
    for expr in conditional_exprs:
        schema_indexes = [index for index, other in enumerate(exprs) if other == expr]
        result = f"if({is_in('_schema', schema_indexes)}, {expr}, {result})"
    return result


def _sql_if(condition: str, value: str, otherwise: str) -> str:
    return value if condition == "True" else f"if({condition}, {value}, {otherwise})"


def _is_union(field: Field | None) -> bool:
    return bool(field and field.branches)


def _is_valid_branch(field: Field | None, branch: str) -> str:
    if not _is_union(field):
        return "True"
    return is_in(branch, range(0, 2 * len(field.branches), 2))


def _row_has_kind(
    fields: Sequence[Field | None], branch: str, kinds: Collection[str]
) -> str:
    """Build SQL that checks if the field's type is in ``kinds`` for the row's schema and branch."""
    return _select_by_schema(
        [_field_has_kind(field, branch, kinds) for field in fields]
    )


def _field_has_kind(field: Field | None, branch: str, kinds: Collection[str]) -> str:
    if not _is_union(field):
        return str(field is not None and field.kind in kinds)
    tags = [2 * index for index, kind in enumerate(field.branches) if kind in kinds]
    return is_in(branch, tags) if tags else "False"


def _require_string_fields(fields: Iterable[Field]) -> None:
    for field in fields:
        if not field.is_text:
            raise UnsupportedSchema(
                f"field {field.name} is not a string or a nullable string"
            )


def _read_varint(
    data: str, pos: str, condition: str, value_col: str, next_pos_col: str
) -> tuple[str, str]:
    """Build projections for the varint at ``pos`` (still zigzag-encoded) and the next position.

    A malformed varint decodes as negative. Rows that fail ``condition`` get 0 and do not advance.
    """
    first_byte = f"substring({data}, {pos}, 1)"
    lookahead = f"hex(substring({data}, {pos}, 10))"
    bits = f"rpad(conv(regexp_extract({lookahead}, '{_VARINT_VALUE_PATTERN}', 0), 16, 2), 40, '0')"
    number = f"bigint(conv(regexp_replace({bits}, '{_VARINT_GROUPS_PATTERN}', '$5$4$3$2$1'), 2, 10))"
    width = f"bigint(shiftright(length(regexp_extract({lookahead}, '{_CONTINUATION_BYTES_PATTERN}', 0)), 1) + 1)"
    # Fast path: strings under 64 bytes have one-byte lengths and skip the regular expressions.
    single_byte = f"CASE WHEN {first_byte} < X'80' THEN bigint(ascii(string({first_byte})) * 16 + 1) END"
    multi_byte = f"least({number}, {_INVALID_VARINT}L) * 16L + {width}"
    # Pack value and width into one number shared by both projections. Subexpression elimination
    # computes it once in a separate generated method, which keeps the main method small.
    packed = f"coalesce({_sql_if(condition, single_byte, '0L')}, {multi_byte}, 0L)"
    return (
        f"int(shiftright({packed}, 4)) AS {value_col}",
        f"{pos} + int({packed} & 15L) AS {next_pos_col}",
    )


def _write_field(field: Field, value: str) -> str:
    encoded = (
        f"{write_varint(f'(bigint(octet_length({value})) * 2L)')}, binary({value})"
    )
    if not field.branches:
        return encoded
    tags = {kind: f"X'{2 * index:02X}'" for index, kind in enumerate(field.branches)}
    return f"if({value} IS NULL, {tags.get('null', 'NULL')}, concat({tags['string']}, {encoded}))"
