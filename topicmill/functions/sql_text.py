"""Quoting and escaping of identifiers and literals in Spark SQL."""

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote a single column or table name."""
    return "`" + name.replace("`", "``") + "`"


def qualified(name: str) -> str:
    """Quote each part of a qualified name such as ``database.table``."""
    return ".".join(map(identifier, name.split(".")))


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(expression: str, values: Iterable[str | int]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(literal(v) if isinstance(v, str) else str(v) for v in values)
    return f"{expression} IN ({in_list})" if in_list else "false"
