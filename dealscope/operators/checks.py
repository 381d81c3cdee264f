"""Declarative data quality checks, evaluated with one scan per model and no joins between models."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dealscope.functions.sql import Value, literal, is_in
from dealscope.operators.frames import create_literal_df, union_by_name, summarise

# Decode hex surrogate keys to binary for the shuffle. A prefix byte prevents collisions with other strings.
_PACKED_VALUE = "IF(lower(hex(unhex(value))) = value, concat(X'00', unhex(value)), concat(X'01', binary(value)))"


@dataclass(frozen=True)
class Check:
    """A data quality rule for a single column.

    Attributes:
        condition: SQL predicate that selects the rows that may violate the rule.
        by_value: Whether those rows are counted per column value rather than in total.
        parent: The referenced model and column; values that exist there are not violations.
    """

    model: str
    column: str
    rule: str
    condition: str
    by_value: bool = False
    parent: tuple[str, str] | None = None


def unique(model: str, column: str, where: str = "true") -> Check:
    """Check that values are unique. Each duplicated value counts as one violation."""
    return Check(
        model, column, "unique", f"({where}) AND {column} IS NOT NULL", by_value=True
    )


def not_null(model: str, column: str, where: str = "true") -> Check:
    """Check that the column has no nulls. All other rules ignore nulls."""
    return Check(model, column, "not_null", f"({where}) AND {column} IS NULL")


def accepted_values(
    model: str, column: str, values: Iterable[Value], where: str = "true"
) -> Check:
    """Check that every value is in ``values``."""
    return Check(
        model, column, "accepted_values", f"({where}) AND NOT {is_in(column, values)}"
    )


def accepted_range(
    model: str, column: str, min_value: Value, max_value: Value, where: str = "true"
) -> Check:
    """Check that every value is between ``min_value`` and ``max_value``, inclusive."""
    out_of_range = f"{column} NOT BETWEEN {literal(min_value)} AND {literal(max_value)}"
    return Check(model, column, "accepted_range", f"({where}) AND {out_of_range}")


def relationships(
    model: str, column: str, parent: str, parent_column: str, where: str = "true"
) -> Check:
    """Check referential integrity: every value must exist in ``parent_column`` of the ``parent`` model."""
    condition = f"({where}) AND {column} IS NOT NULL"
    return Check(
        model,
        column,
        "relationships",
        condition,
        by_value=True,
        parent=(parent, parent_column),
    )


def run_checks(checks: Sequence[Check], model: Callable[[str], DataFrame]) -> DataFrame:
    """Return one row per check with its ``violations`` count and a ``passed`` flag.

    Each model row is exploded into one entry per check that uses it, either as the checked row or as a parent.
    Entries are partially aggregated by check and value before the shuffle, so frequent values do not cause skew.
    """
    entries_by_model = defaultdict(list)
    for check_id, check in enumerate(checks):
        value_expr = check.column if check.by_value else "NULL"
        entries_by_model[check.model].append(
            _check_entry_sql(
                check_id, value_expr, is_selected=check.condition, is_parent="false"
            )
        )
        if check.parent:
            parent, parent_column = check.parent
            entries_by_model[parent].append(
                _check_entry_sql(
                    check_id, parent_column, is_selected="false", is_parent="true"
                )
            )

    entries_df = union_by_name(
        model(name).selectExpr(f"inline(array({', '.join(exprs)}))")
        for name, exprs in entries_by_model.items()
    )
    value_counts = summarise(
        entries_df.filter("is_selected OR is_parent"),
        "number",
        f"{_PACKED_VALUE} AS value",
        selected="count_if(is_selected)",
        has_parent="bool_or(is_parent)",
    )
    violation_counts = summarise(
        value_counts.filter("NOT has_parent"),
        "number",
        offending="sum(selected)",
        repeated="count_if(selected > 1)",
    )
    checks_df = create_literal_df(
        entries_df.sparkSession,
        ["number", "model", "column_name", "rule"],
        (
            (check_id, check.model, check.column, check.rule)
            for check_id, check in enumerate(checks)
        ),
    )
    return checks_df.join(violation_counts, "number", "left").selectExpr(
        "model",
        "column_name",
        "rule",
        "coalesce(IF(rule = 'unique', repeated, offending), 0) AS violations",
        "violations = 0 AS passed",
    )


def _check_entry_sql(
    check_id: int, value_expr: str, is_selected: str, is_parent: str
) -> str:
    return (
        f"struct({check_id} AS number, CAST({value_expr} AS STRING) AS value, "
        f"{is_selected} AS is_selected, {is_parent} AS is_parent)"
    )
