"""Independent pure-Python implementation of the wire format, used to verify the expressions."""

from collections.abc import Sequence

from topicmill.functions.avro_schema import AvroSchema


def encode_varint(number: int) -> bytes:
    zigzag = 2 * number if number >= 0 else -2 * number - 1
    out = bytearray()
    while zigzag > 127:
        out.append(zigzag & 127 | 128)
        zigzag >>= 7
    return bytes([*out, zigzag])


def string(text: str | bytes) -> bytes:
    data = text.encode() if isinstance(text, str) else text
    return encode_varint(len(data)) + data


def encode_frame(schema_id: int, body: bytes) -> bytes:
    return b"\x00" + schema_id.to_bytes(4, "big") + body


def encode(schema: AvroSchema, values: Sequence[str | bytes | None]) -> bytes:
    body = b""
    for field, value in zip(schema.fields, values, strict=True):
        if field.branches:
            body += encode_varint(
                field.branches.index("null" if value is None else "string")
            )
        if value is not None:
            body += string(value)
    return body


def decode(schema: AvroSchema, body: bytes) -> dict[str, str | None] | None:
    """Return the string fields by name, or None if the body cannot be decoded."""
    record = {}
    try:
        for field in schema.fields:
            kind = field.kind
            if field.branches:
                branch, body = _read_unsigned_varint(body)
                kind = field.branches[branch]
            if kind in ("string", "bytes"):
                length, body = _read_unsigned_varint(body)
            elif kind in ("int", "long"):
                length = [
                    byte < 128 for byte in body[: 5 if kind == "int" else 10]
                ].index(True) + 1
            else:
                length = {"null": 0, "boolean": 1, "float": 4, "double": 8}[kind]
            if length > len(body):
                return None
            if field.is_text:
                text = body[:length].decode(errors="replace")
                record[field.name] = text if kind == "string" else None
            body = body[length:]
    except (ValueError, IndexError):
        return None
    return record


def _read_unsigned_varint(data: bytes) -> tuple[int, bytes]:
    zigzag = 0
    for index, byte in enumerate(data[:10]):
        zigzag |= (byte & 127) << (7 * index)
        if byte < 128:
            if zigzag % 2:
                raise ValueError("negative")
            return zigzag // 2, data[index + 1 :]
    raise ValueError("unterminated")
