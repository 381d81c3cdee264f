"""Expressions for cleaning raw CRM strings. Invalid values become null instead of raising, even in ANSI mode."""

from __future__ import annotations

from dealscope.functions.sql import literal, map_values
from dealscope.vocabulary import DIVISIONS

ISO_DATE_PATTERN = r"^ *(?!0000)\d{4}-\d\d-\d\d *\z"
DECIMAL_PATTERN = r"^ *-?\d+(\.\d+)? *\z"


def normalize_code(column: str) -> str:
    """Trim and uppercase an id or category."""
    return f"upper(trim({column}))"


def parse_date(column: str) -> str:
    """Parse a strict ``yyyy-MM-dd`` date. A plain cast would also accept ``2024`` or ``2024-1-1 junk``."""
    return f"IF({column} RLIKE {literal(ISO_DATE_PATTERN)}, try_cast({column} AS DATE), NULL)"


def whole_number(column: str) -> str:
    """Parse a decimal string as an int, rounding half away from zero."""
    rounded = f"try_cast(try_cast({column} AS DECIMAL(10, 0)) AS INT)"
    return f"IF({column} RLIKE {literal(DECIMAL_PATTERN)}, {rounded}, NULL)"


def normalize_division(column: str) -> str:
    """Map known divisions to their canonical spelling; other values are only trimmed."""
    return f"coalesce({map_values(normalize_code(column), {name.upper(): name for name in DIVISIONS})}, trim({column}))"
