"""Identifier quoting and literal formatting for Spark SQL."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Mapping

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9 _.,:/+-]*")


def quote_identifier(column: str) -> str:
    """Quote a column name that may contain dots, hyphens, spaces or backticks."""
    return "`" + column.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Format a Python value as a SQL literal.

    Strings with special characters are hex-encoded as UTF-8, so that neither the session's
    escaping rules nor its `${...}` substitution can alter a value that came from the data.
    """
    if value is None:
        return "NULL"
    if isinstance(value, str):
        if _PLAIN_TEXT.fullmatch(value):
            return f"'{value}'"
        return f"string(X'{value.encode().hex()}')"
    if isinstance(value, float):
        return f"{value}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"no SQL literal for a value of type {type(value).__name__}")


def array_of(expressions: Iterable[str]) -> str:
    """Build an array from SQL expressions."""
    return f"array({', '.join(expressions)})"


def literal_array(
    values: Iterable[str | float | None], element_type: str = "string"
) -> str:
    """Build an array literal that keeps its element type even when empty."""
    return f"CAST({array_of(map(literal, values))} AS array<{element_type}>)"


def json_literal(value: list, data_type: str) -> str:
    """Embed a large or nested array as JSON, which parses as one token and constant-folds once."""
    return f"from_json({literal(json.dumps(value))}, '{data_type}')"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Return `expression AS name` for each entry, for use with `selectExpr`."""
    return [
        f"{expression} AS {quote_identifier(name)}"
        for name, expression in expressions.items()
    ]


def struct_of(expressions: Mapping[str, str]) -> str:
    """Build a struct with one named field per entry."""
    return f"struct({', '.join(alias_expressions(expressions))})"
