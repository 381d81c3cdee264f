"""Key and calendar flag expressions for the star schema."""

from __future__ import annotations

# Surrogate key for null ids. Keys are never null, so these rows fail the referential integrity checks.
MISSING_ID_KEY = "f14cc5cdce0420f4a5a6b6d9d7b85f39"

QUARTER_END_DAYS = 14


def surrogate_key(column: str) -> str:
    """Return the MD5 hex digest of a normalized id, which is stable across builds and needs no global sequence."""
    return f"coalesce(md5({column}), '{MISSING_ID_KEY}')"


def date_key(column: str) -> str:
    """Convert a date to a ``yyyyMMdd`` integer key."""
    return f"year({column}) * 10000 + month({column}) * 100 + day({column})"


def in_quarter_end(column: str) -> str:
    """Check whether a date falls in the last ``QUARTER_END_DAYS`` days of a calendar quarter."""
    return f"(month({column}) % 3 = 0 AND datediff(last_day({column}), {column}) < {QUARTER_END_DAYS})"
