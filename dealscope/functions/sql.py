"""Helpers for building Spark SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime

Value = str | int | float | bool | date | None

# Escape the brace so Spark's variable substitution does not replace "${name}" with a session config value.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "{": r"\{"})


def literal(value: Value) -> str:
    """Format a Python value as a SQL literal of the matching type; floats become doubles, never decimals."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return f"{float(value)!r}D"
        case datetime():
            return f"TIMESTAMP_NTZ '{value:%Y-%m-%d %H:%M:%S.%f}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case str():
            return f"'{value.translate(_ESCAPES)}'"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def quoted(name: str) -> str:
    """Quote a column name with backticks so it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def is_in(column: str, values: Iterable[Value]) -> str:
    """Build an IN predicate that checks ``column`` against ``values``."""
    return f"{column} IN ({', '.join(map(literal, values))})"


def flag(condition: str) -> str:
    """Build an indicator that is 1 when ``condition`` is true and 0 when it is false or null."""
    return f"IF({condition}, 1, 0)"


def case_when(cases: Iterable[tuple[str, Value]], otherwise: Value = None) -> str:
    """Build a CASE expression that returns the value for the first true condition."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(value)}" for condition, value in cases
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def map_values(
    column: str, mapping: Mapping[Value, Value], otherwise: Value = None
) -> str:
    """Look up ``column`` in a small, static mapping."""
    return case_when(
        ((f"{column} = {literal(key)}", value) for key, value in mapping.items()),
        otherwise,
    )


def label_encode(column: str, *label_lists: Iterable[str]) -> str:
    """Encode ``column`` as its 0-based index in any of the label lists, or -1 if it is not found."""
    return map_values(
        column,
        {label: code for labels in label_lists for code, label in enumerate(labels)},
        -1,
    )


def label_decode(
    column: str, labels: Iterable[str], first: int = 0, otherwise: str | None = None
) -> str:
    """Decode the integer code in ``column`` to its label, with codes starting at ``first``."""
    return map_values(column, dict(enumerate(labels, first)), otherwise)
