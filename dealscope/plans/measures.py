"""The semantic layer: every business measure is defined once and can be sliced by any column.

Measures follow BI tool conventions. A count, sum or mean over no rows is null, not 0. A measure's own filter
on a column overrides any slicer or grouping on that column: for example, the value of HIGH deals is the same
in every row of a table grouped by band.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dealscope.functions.sql import Value, literal, is_in
from dealscope.operators.frames import union_by_name, summarise
from dealscope.vocabulary import BANDS

AT_RISK_INACTIVE_DAYS = 90
OVERLOAD_OPEN_DEALS = 30
NO_SELECTION = "Select a deal above"


@dataclass(frozen=True)
class Measure:
    """A SQL aggregate expression and the columns on which it overrides the filter context (``pinned``)."""

    sql: str
    pinned: frozenset[str] = frozenset()


@dataclass(frozen=True)
class Ratio:
    """The ratio of two measures; null if either is null or the divisor is 0."""

    numerator: str
    divisor: str


@dataclass(frozen=True)
class PriorYear:
    """A measure's prior-year value for the same slice, or its year-over-year change if ``is_change`` is set."""

    measure: str
    is_change: bool = False


def _filtered_measure(aggregate: str, **filters: str) -> Measure:
    condition = " AND ".join(
        f"{column} {predicate}" for column, predicate in filters.items()
    )
    return Measure(
        f"{aggregate} FILTER (WHERE {condition})" if filters else aggregate,
        frozenset(filters),
    )


def _count_measure(expr: str = "*", **filters: str) -> Measure:
    raw_count = _filtered_measure(f"count({expr})", **filters)
    return Measure(f"nullif({raw_count.sql}, 0)", raw_count.pinned)


def _selected_value(column: str, default: str | None = None) -> Measure:
    """Build a measure that returns ``column`` if the slice has exactly one deal, otherwise ``default``."""
    return Measure(
        f"IF(min(opportunity_id) = max(opportunity_id), max({column}), {literal(default)})"
    )


DEAL_MEASURES = {
    "open_deals": _count_measure(is_open="= 1"),
    "open_value": _filtered_measure("sum(amount)", is_open="= 1"),
    "weighted_value": _filtered_measure("sum(amount * win_probability)", is_open="= 1"),
    "high_confidence_deals": _count_measure(is_open="= 1", probability_band="= 'HIGH'"),
    "at_risk_value": _filtered_measure(
        "sum(amount)", is_open="= 1", probability_band="= 'LOW'"
    ),
    "avg_win_probability": _filtered_measure("avg(win_probability)", is_open="= 1"),
    **{
        f"{band.lower()}_value": _filtered_measure(
            "sum(amount)", is_open="= 1", probability_band=f"= {literal(band)}"
        )
        for band in BANDS
    },
    "won_deals": _count_measure(is_won="= 1"),
    "decided_deals": _count_measure(is_won="IN (0, 1)"),
    "win_rate": Ratio("won_deals", "decided_deals"),
    "avg_days_to_close": _filtered_measure("avg(total_days_in_funnel)", is_won="= 1"),
    "closed_revenue": _filtered_measure("sum(amount)", is_won="= 1"),
    "lifetime_value": _filtered_measure("sum(amount)", is_won="= 1"),
    "coverage": Ratio("weighted_value", "closed_revenue"),
    "at_risk_clients": _count_measure(
        "DISTINCT account_sk",
        is_open="= 1",
        days_since_last_activity=f">= {AT_RISK_INACTIVE_DAYS}",
    ),
    "overload_line": Measure(literal(OVERLOAD_OPEN_DEALS)),
}
SELECTED_DEAL_MEASURES = {
    "selected_win_probability": _selected_value("win_probability"),
    "selected_amount": _selected_value("amount"),
    "selected_stage": _selected_value("stage"),
    "selected_days_in_funnel": _selected_value("total_days_in_funnel"),
    "selected_positive_factors": _selected_value("top_positive_factors", NO_SELECTION),
    "selected_risk_factors": _selected_value("top_negative_factors", NO_SELECTION),
}
STAGE_MEASURES = {
    "reached_lead": _count_measure(to_stage="= 'Lead'"),
    "reached_qualified": _count_measure(to_stage="= 'Qualified Lead'"),
    "reached_opportunity": _count_measure(to_stage="= 'Opportunity'"),
    "reached_negotiation": _count_measure(to_stage="= 'Negotiation'"),
}
REPLY_MEASURES = {
    "llm_scored_deals": _count_measure("llm_win_probability"),
    "llm_weighted_value": Measure("sum(amount * llm_win_probability)"),
    "selected_llm_probability": _selected_value("llm_win_probability"),
    "selected_llm_band": _selected_value("llm_probability_band"),
    "selected_llm_reasoning": _selected_value("llm_reasoning", NO_SELECTION),
}
COMPARISON_MEASURES = {
    "deals_compared": _count_measure(),
    "agreeing_deals": _count_measure(models_agree="= true"),
    "agreement_rate": Ratio("agreeing_deals", "deals_compared"),
    "high_disagreement_deals": _count_measure(disagreement_flag="= true"),
    "avg_delta": Measure("avg(probability_delta)"),
    "max_delta": Measure("max(probability_delta)"),
}
TIME_MEASURES = {
    "prior_year_win_rate": PriorYear("win_rate"),
    "win_rate_yoy_change": PriorYear("win_rate", is_change=True),
}
MEASURES = (
    DEAL_MEASURES
    | TIME_MEASURES
    | SELECTED_DEAL_MEASURES
    | STAGE_MEASURES
    | REPLY_MEASURES
    | COMPARISON_MEASURES
)


def get_aggregate_exprs(*names: str) -> dict[str, str]:
    """Return the SQL for each named measure. Only valid when not grouping by a column the measures filter on."""
    return {name: _sql(MEASURES[name]) for name in names}


def evaluate_measures(
    df: DataFrame,
    names: Sequence[str],
    group_by: Sequence[str] = (),
    slicers: Mapping[str, Sequence[Value]] | None = None,
    a_year_on: DataFrame | None = None,
) -> DataFrame:
    """Evaluate the named measures, grouped by ``group_by`` and filtered by ``slicers``.

    ``TIME_MEASURES`` require ``a_year_on``: the same rows with their dates shifted forward one year. Grouping and
    slicers apply to the shifted dates, so filtering to one year still yields its prior-year values, and groups
    that only have prior-year rows are included.
    """
    time_measures = {
        name: TIME_MEASURES[name] for name in names if name in TIME_MEASURES
    }
    base_names = list(
        dict.fromkeys(
            time_measures[name].measure if name in time_measures else name
            for name in names
        )
    )
    current_df = _aggregate_measures(df, base_names, group_by, slicers or {})
    if not time_measures:
        return current_df
    if a_year_on is None:
        raise ValueError(f"{', '.join(time_measures)} can only be evaluated over deals")
    prior_names = sorted({measure.measure for measure in time_measures.values()})
    prior_df = _aggregate_measures(
        a_year_on, prior_names, group_by, slicers or {}
    ).toDF(*group_by, *(f"_prior_{name}" for name in prior_names))
    unioned_df = union_by_name([current_df, prior_df])
    merged_df = summarise(
        unioned_df,
        *group_by,
        **{name: f"max({name})" for name in unioned_df.columns[len(group_by) :]},
    )
    time_exprs = {
        name: (
            _difference_sql(spec.measure, f"_prior_{spec.measure}")
            if spec.is_change
            else f"_prior_{spec.measure}"
        )
        for name, spec in time_measures.items()
    }
    return merged_df.selectExpr(
        *group_by, *(f"{time_exprs.get(name, name)} AS {name}" for name in names)
    )


def with_prior_year(
    df: DataFrame, measure: str, partition_by: str, year_col: str = "year"
) -> DataFrame:
    """Add ``prior_year_<measure>`` and ``yoy_change`` to a DataFrame with the measure already aggregated by year."""
    prior_col = f"prior_year_{measure}"
    prior_year_window = f"PARTITION BY {partition_by} ORDER BY {year_col} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    with_prior = df.selectExpr(
        "*", f"max({measure}) OVER ({prior_year_window}) AS {prior_col}"
    )
    return with_prior.selectExpr(
        "*", f"{_difference_sql(measure, prior_col)} AS yoy_change"
    )


def _difference_sql(current: str, prior: str) -> str:
    """Return SQL for ``current - prior``, treating a null operand as 0 unless both are null."""
    return f"coalesce({current} - {prior}, {current}, -{prior})"


def _aggregate_measures(
    df: DataFrame,
    names: Sequence[str],
    group_by: Sequence[str],
    slicers: Mapping[str, Sequence[Value]],
) -> DataFrame:
    """Compute measures with one base aggregation, plus one per set of overridden grouping or slicer columns."""
    measures_by_override = defaultdict(dict)
    for name in (part for name in names for part in _parts(name)):
        measures_by_override[MEASURES[name].pinned & {*group_by, *slicers}][name] = (
            MEASURES[name].sql
        )

    def aggregate_slice(
        overridden: frozenset[str], measures: Mapping[str, str]
    ) -> DataFrame:
        predicates = [
            is_in(column, values)
            for column, values in slicers.items()
            if column not in overridden
        ]
        group_cols = [column for column in group_by if column not in overridden]
        filtered_df = df.filter(" AND ".join(predicates or ["true"]))
        return summarise(
            filtered_df, *group_cols, _is_shown=literal(not overridden), **measures
        )

    result = aggregate_slice(frozenset(), measures_by_override.pop(frozenset(), {}))
    for overridden, measures in measures_by_override.items():
        partition_by = ", ".join(
            column for column in group_by if column not in overridden
        )
        window_exprs = (
            f"max({name}) OVER ({partition_by and f'PARTITION BY {partition_by}'}) AS {name}"
            for name in measures
        )
        result = (
            union_by_name([result, aggregate_slice(overridden, measures)])
            .selectExpr(*result.columns, *window_exprs)
            .filter("_is_shown")
        )
    return result.selectExpr(
        *group_by, *(f"{_final_measure_sql(name)} AS {name}" for name in names)
    )


def _parts(name: str) -> tuple[str, ...]:
    measure = MEASURES[name]
    return (
        (measure.numerator, measure.divisor) if isinstance(measure, Ratio) else (name,)
    )


def _final_measure_sql(name: str) -> str:
    return (
        f"try_divide({', '.join(_parts(name))})"
        if isinstance(MEASURES[name], Ratio)
        else name
    )


def _sql(measure: Measure | Ratio) -> str:
    if isinstance(measure, Ratio):
        return f"try_divide({MEASURES[measure.numerator].sql}, {MEASURES[measure.divisor].sql})"
    return measure.sql
