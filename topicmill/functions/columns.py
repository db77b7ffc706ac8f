"""Column helpers for emails, bytes and timestamps, all independent of the session time zone."""

from collections.abc import Callable, Hashable, Mapping
from datetime import timedelta
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def is_ascii(text: Column | str) -> Column:
    """Check whether every character is ASCII (below U+0080)."""
    return F.length(text) == F.octet_length(text)


def normalise_email(email: Column | str = "email") -> Column:
    """Normalise an email for comparison: trim spaces, lowercase A-Z and return null if empty.

    Non-ASCII letters keep their case, because Unicode case folding would merge distinct mailboxes.
    """
    trimmed = F.trim(email)
    lowercased = F.when(is_ascii(email), F.lower(trimmed)).otherwise(
        F.translate(trimmed, ascii_uppercase, ascii_lowercase)
    )
    return F.when(trimmed != "", lowercased)


def byte_count(column: Column | str) -> Column:
    """Return the length in bytes, or 0 for null."""
    return F.coalesce(F.octet_length(column), F.lit(0)).cast("bigint")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the timestamp's bucket index: the number of whole intervals since the epoch."""
    epoch_micros = F.unix_micros(timestamp)
    interval_micros = F.lit(to_micros(interval))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, interval_micros), interval_micros
    )


def utc_day(timestamp: Column | str = "timestamp") -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def lookup(key: Column, mapping: Mapping[object, object]) -> Column:
    """Return the literal or column that ``key`` maps to, or null if the key is missing."""
    return F.coalesce(
        *[F.when(key == k, F.lit(v)) for k, v in mapping.items()], F.lit(None)
    )


def dispatch(
    key: Column, cases: Mapping[object, Hashable], build_expr: Callable[..., Column]
) -> Column:
    """Return ``build_expr(case)`` for the case that ``key`` maps to, or null if the key is missing.

    Keys with equal cases share one expression, so 1,000 topics with two schemas need only two.
    """
    branches = [
        F.when(
            key.isin([F.lit(k) for k in cases if cases[k] == case]), build_expr(case)
        )
        for case in dict.fromkeys(cases.values())
    ]
    return F.coalesce(*branches, F.lit(None))


def with_pushdown_barrier(column: Column) -> Column:
    """Block predicate pushdown so downstream filters reuse the value instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression, regardless of
    its cost. It does not push a filter on a generator's output below the generator.
    """
    return F.explode(F.array(column))
