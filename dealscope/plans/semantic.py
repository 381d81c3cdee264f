"""Semantic layer for ad-hoc queries on the star schema: measures grouped by any fact or dimension columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from dealscope.functions.keys import date_key
from dealscope.functions.sql import Value
from dealscope.operators.frames import union_by_name, summarise
from dealscope.operators.joins import lookup_join
from dealscope.plans import measures
from dealscope.plans.models import Models
from dealscope.settings import Settings

SUBJECTS = ("deals", "stages", "comparison")

# Maps each column prefix to its dimension table and the fact table's foreign key.
DIMENSIONS = {
    "account_": ("dim_account", "account_sk"),
    "owner_": ("dim_user", "user_sk"),
    "created_": ("dim_date", "created_date_sk"),
}


def measure(
    models: Models,
    subject: str,
    measure_names: Sequence[str],
    group_by: Sequence[str] = (),
    filters: Mapping[str, Sequence[Value]] | None = None,
) -> DataFrame:
    """Evaluate measures over one of the :data:`SUBJECTS`.

    ``group_by`` and ``filters`` may reference subject columns, deal columns, or prefixed dimension columns such as
    ``account_industry``. Only the required tables are joined.
    """
    if unknown_measures := set(measure_names) - measures.MEASURES.keys():
        raise ValueError(f"no such measure: {', '.join(sorted(unknown_measures))}")
    required_columns = {*group_by, *(filters or {})}
    subject_df = _get_subject_rows(models, subject, measure_names, required_columns)
    prior_year_df = None
    if subject == "deals" and not measures.TIME_MEASURES.keys().isdisjoint(
        measure_names
    ):
        prior_year_df = _with_dimensions(
            models,
            _shift_forward_one_year(subject_df, required_columns, models.settings),
            required_columns,
        )
    return measures.evaluate_measures(
        _with_dimensions(models, subject_df, required_columns),
        measure_names,
        group_by,
        filters,
        prior_year_df,
    )


def join_reporting_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join deals across the reporting tables' six relationships, adding one row that totals unmatched child rows.

    Each count therefore sums to its source table's row count, so the result can be used to reconcile a refresh.
    """
    stage_stats_df = summarise(
        tables["fact_stage_history"], "opportunity_sk", stage_rows="count(*)"
    )
    llm_stats_df = summarise(
        tables["llm_predictions"],
        "opportunity_id",
        llm_rows="count(*)",
        llm_total="sum(llm_win_probability)",
    )
    comparison_stats_df = summarise(
        tables["model_comparison"],
        "opportunity_id",
        comparison_rows="count(*)",
        max_delta="max(probability_delta)",
    )
    deals_df = joined_df = tables["fact_opportunities_scored"]
    for child_df in (stage_stats_df, llm_stats_df, comparison_stats_df):
        joined_df = joined_df.join(child_df, child_df.columns[0], "left")
    joined_df = lookup_join(
        joined_df,
        tables["dim_account"].select("account_sk", "account_name"),
        "account_sk",
    )
    joined_df = lookup_join(
        joined_df,
        tables["dim_user"].selectExpr("user_sk", "full_name AS agent_name"),
        "user_sk",
    )
    years_df = tables["dim_date"].selectExpr(
        "date_sk AS created_date_sk", "year AS created_year"
    )

    unmatched_df = union_by_name(
        child_df.join(deals_df, child_df.columns[0], "left_anti")
        for child_df in (stage_stats_df, llm_stats_df, comparison_stats_df)
    )
    count_columns = ("stage_rows", "llm_rows", "comparison_rows")
    unmatched_totals_df = summarise(
        unmatched_df,
        max_delta="max(max_delta)",
        **{name: f"sum({name})" for name in (*count_columns, "llm_total")},
    )
    return union_by_name(
        [lookup_join(joined_df, years_df, "created_date_sk"), unmatched_totals_df]
    ).selectExpr(
        "opportunity_id",
        "amount",
        "win_probability",
        "account_name",
        "agent_name",
        "created_year",
        *(f"coalesce({name}, 0) AS {name}" for name in count_columns),
        "llm_total / llm_rows AS avg_llm_probability",
        "max_delta",
    )


def _shift_forward_one_year(
    deals_df: DataFrame, required_columns: set[str], settings: Settings
) -> DataFrame:
    """Shift each deal's creation date and fiscal year forward by one year.

    The original and shifted dates must both be in the calendar, unless the query uses ``fiscal_year`` without any
    ``created_`` columns.
    """
    created_date = "try_to_date(string(created_date_sk), 'yyyyMMdd')"
    shifted_date = f"add_months({created_date}, 12)"
    if "fiscal_year" not in required_columns or any(
        column.startswith("created_") for column in required_columns
    ):
        deals_df = deals_df.filter(
            f"{settings.in_calendar(created_date)} AND {settings.in_calendar(shifted_date)}"
        )
    return deals_df.selectExpr(
        "* EXCEPT (created_date_sk, fiscal_year)",
        f"{date_key(shifted_date)} AS created_date_sk",
        "try_add(fiscal_year, 1) AS fiscal_year",
    )


def _with_dimensions(
    models: Models, df: DataFrame, required_columns: set[str]
) -> DataFrame:
    for prefix, (model, join_key) in DIMENSIONS.items():
        if missing_columns := sorted(
            column
            for column in required_columns - set(df.columns)
            if column.startswith(prefix)
        ):
            dimension_df = models.get(model)
            select_exprs = (
                c if c in dimension_df.columns else f"{c.removeprefix(prefix)} AS {c}"
                for c in missing_columns
            )
            df = lookup_join(
                df,
                dimension_df.selectExpr(
                    f"{dimension_df.columns[0]} AS {join_key}", *select_exprs
                ),
                join_key,
            )
    return df


def _get_subject_rows(
    models: Models,
    subject: str,
    measure_names: Sequence[str],
    required_columns: set[str],
) -> DataFrame:
    match subject:
        case "deals" if measures.REPLY_MEASURES.keys().isdisjoint(measure_names):
            return models.fact_opportunities_scored
        case "deals":
            llm_df = models.latest_replies.drop("prediction_date")
            return models.fact_opportunities_scored.join(
                llm_df, "opportunity_id", "left"
            )
        case "stages":
            return _with_deal(models, models.fact_stage_history, required_columns)
        case "comparison":
            return _with_deal(models, models.model_comparison, required_columns)
    raise ValueError(f"no such subject: {subject}")


def _with_deal(models: Models, df: DataFrame, required_columns: set[str]) -> DataFrame:
    if required_columns <= set(df.columns):
        return df
    existing_columns = set(df.columns) - {"opportunity_id"}
    return lookup_join(
        df, models.fact_opportunities_scored.drop(*existing_columns), "opportunity_id"
    )
