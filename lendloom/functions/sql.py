"""Helpers for quoting identifiers and escaping literals in Spark SQL."""

import math
import re
from collections.abc import Iterable, Mapping

# Characters that would end a literal, start an escape or trigger ${...} substitution.
_NEEDS_ESCAPE = re.compile(r"['\\$\x00-\x1f]")


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | bool | None) -> str:
    """Render a Python value as a SQL string, bigint, double, boolean or null literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + _NEEDS_ESCAPE.sub(lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, int):
        return f"{value}L"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def array(items: Iterable[str], element_type: str | None = None) -> str:
    """Build an array expression. Pass ``element_type`` if it may be empty or all null."""
    array_expr = f"array({', '.join(items)})"
    return (
        f"CAST({array_expr} AS array<{element_type}>)" if element_type else array_expr
    )


def string_array(values: Iterable[str]) -> str:
    """Build an array of string literals."""
    return array(map(literal, values), "string")


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return f"struct({', '.join(alias_expressions(fields))})"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Format each entry as ``expression AS name`` for a SELECT list."""
    return [
        f"{expression} AS {quote(name)}" for name, expression in expressions.items()
    ]
