"""The five-byte Avro frame header: a zero magic byte, then an unsigned big-endian schema id."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAGIC = b"\x00"
HEADER_BYTES = 5


def build_header(schema_id: int) -> bytes:
    """Build the frame header for a schema id."""
    return MAGIC + schema_id.to_bytes(HEADER_BYTES - len(MAGIC), "big")


def add_header(body: Column | str, schema_id: int) -> Column:
    """Prepend the frame header to an Avro body."""
    return F.concat(F.lit(build_header(schema_id)), body)


def strip_header(frame: Column | str) -> Column:
    """Remove the five-byte header without validating it."""
    return F.substr(frame, F.lit(HEADER_BYTES + 1))


def frame_error(frame: Column | str) -> Column:
    """Return the error code (null_value, too_short or bad_magic), or null for a valid frame."""
    return (
        F.when(F.isnull(frame), "null_value")
        .when(F.length(frame) <= HEADER_BYTES, "too_short")
        .when(F.substring(frame, 1, 1) != F.lit(MAGIC), "bad_magic")
    )


def extract_valid_header(frame: Column | str) -> Column:
    """Return the five-byte header, or null if the frame is invalid."""
    return F.when(frame_error(frame).isNull(), F.substring(frame, 1, HEADER_BYTES))


def header_schema_id(header_bytes: Column | str) -> Column:
    """Extract the schema id from a validated header, without checking that it is registered."""
    return F.conv(F.hex(header_bytes), 16, 10).cast("bigint")
