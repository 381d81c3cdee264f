"""Point-in-time features as of the date a deal entered Negotiation.

The main feature table describes deals as of today, so a closed deal's features leak its outcome. These features
use only events dated before the entry date. Events are pre-aggregated by key and day, so each window partition
has at most one row per calendar day, regardless of how many rows a deal, agent or client has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dealscope.functions.sql import flag
from dealscope.operators.frames import union_by_name, summarise
from dealscope.operators.joins import lookup_join
from dealscope.plans.summaries import RECENT_DAYS, TRAILING_MONTHS
from dealscope.sources.scratch import materialize

ENTRY_FEATURES = (
    "days_in_funnel",
    "total_activities",
    "positive_activity_ratio",
    "engagement_score",
    "days_since_last_activity",
    "stage_regression_count",
    "agent_trailing_12m_win_rate",
    "client_closed_deals",
    "client_win_rate",
    "client_days_since_last_deal",
)


def negotiation_entry_features(
    deals: DataFrame, stage_history: DataFrame, activities: DataFrame
) -> DataFrame:
    """Build one row of point-in-time deal, agent and client features per deal that entered Negotiation."""
    deals = deals.selectExpr(
        "opportunity_id",
        "owner_user_id",
        "account_id",
        "created_date",
        "fiscal_year",
        "is_won",
        "IF(is_won IN (0, 1), close_date_actual, NULL) AS decided_on",
    )
    deals = materialize(
        deals.join(
            _build_pre_entry_features(stage_history, activities),
            "opportunity_id",
            "left",
        ),
        "entries",
    )
    negotiation_deals = deals.filter("entry_date IS NOT NULL")
    negotiation_deals = lookup_join(
        negotiation_deals, _build_agent_history(deals), "owner_user_id", "entry_date"
    )
    negotiation_deals = lookup_join(
        negotiation_deals, _build_client_history(deals), "account_id", "entry_date"
    )

    # A deal whose close date precedes its entry date is counted in its own history; exclude it to avoid leakage.
    in_client_history = "decided_on < entry_date"
    in_agent_window = f"{in_client_history} AND decided_on >= add_months(entry_date, -{TRAILING_MONTHS})"
    last_other_close = "IF(decided_on = last_close, close_before_last, last_close)"
    return negotiation_deals.selectExpr(
        "opportunity_id",
        "entry_date",
        "fiscal_year",
        "is_won",
        "datediff(entry_date, created_date) AS days_in_funnel",
        "total_activities",
        "positive_activity_ratio",
        "engagement_score",
        "days_since_last_activity",
        "stage_regression_count",
        f"{_leave_one_out_win_rate('agent', in_agent_window)} AS agent_trailing_12m_win_rate",
        f"coalesce(client_closed - {flag(in_client_history)}, 0) AS client_closed_deals",
        f"{_leave_one_out_win_rate('client', in_client_history)} AS client_win_rate",
        f"datediff(entry_date, {last_other_close}) AS client_days_since_last_deal",
    )


def _build_pre_entry_features(
    stage_history: DataFrame, activities: DataFrame
) -> DataFrame:
    """Find each deal's ``entry_date`` and aggregate its activities and stage changes before that date."""
    events = union_by_name(
        [
            stage_history.selectExpr(
                "opportunity_id",
                "stage_entered_date AS day",
                "to_stage",
                "is_regression",
            ),
            activities.selectExpr(
                "opportunity_id", "activity_date AS day", "is_positive_outcome"
            ),
        ]
    )
    daily_totals = summarise(
        events.filter("day IS NOT NULL"),
        "opportunity_id",
        "day",
        enters="bool_or(to_stage = 'Negotiation')",
        regressions="sum(is_regression)",
        activities="count(is_positive_outcome)",
        positive="sum(is_positive_outcome)",
    ).selectExpr(
        "*",
        "min(IF(enters, day, NULL)) OVER (PARTITION BY opportunity_id) AS entry_date",
    )

    def sum_before_entry(expr: str) -> str:
        return f"coalesce(sum({expr}) FILTER (WHERE day < entry_date), 0)"

    recent_activities = f"IF(datediff(entry_date, day) <= {RECENT_DAYS}, activities, 0)"
    return summarise(
        daily_totals.filter("entry_date IS NOT NULL"),
        "opportunity_id",
        "entry_date",
        total_activities=sum_before_entry("activities"),
        positive_activity_ratio=f"try_divide({sum_before_entry('positive')}, {sum_before_entry('activities')})",
        engagement_score=f"try_divide({sum_before_entry(recent_activities)}, {sum_before_entry('activities')})",
        days_since_last_activity="min(datediff(entry_date, day)) FILTER (WHERE day < entry_date AND activities > 0)",
        stage_regression_count=sum_before_entry("regressions"),
    )


def _build_timeline(deals: DataFrame, key: str) -> DataFrame:
    """Build one row per key and day on which any of its deals closed or entered Negotiation."""
    events = deals.selectExpr(
        key, "stack(2, decided_on, is_won, entry_date, NULL) AS (day, outcome)"
    )
    return summarise(
        events.filter(f"{key} IS NOT NULL AND day IS NOT NULL"),
        key,
        "day",
        closed="count(outcome)",
        won="count_if(outcome = 1)",
        has_entry="bool_or(outcome IS NULL)",
    )


def _build_agent_history(deals: DataFrame) -> DataFrame:
    """Count each agent's closed and won deals in the ``TRAILING_MONTHS`` months before each entry date."""
    trailing_window = f"PARTITION BY owner_user_id ORDER BY day RANGE INTERVAL {TRAILING_MONTHS} MONTH PRECEDING"
    return (
        _build_timeline(deals, "owner_user_id")
        .selectExpr(
            "owner_user_id",
            "day AS entry_date",
            "has_entry",
            f"sum(closed) OVER ({trailing_window}) - closed AS agent_closed",
            f"sum(won) OVER ({trailing_window}) - won AS agent_won",
        )
        .filter("has_entry")
        .drop("has_entry")
    )


def _build_client_history(deals: DataFrame) -> DataFrame:
    """Compute each client's closed and won deal counts and last two close dates before each entry date."""
    preceding_window = "PARTITION BY account_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        _build_timeline(deals, "account_id")
        .selectExpr(
            "*",
            f"max(IF(closed > 0, day, NULL)) OVER ({preceding_window}) AS last_close",
        )
        .selectExpr(
            "account_id",
            "day AS entry_date",
            "has_entry",
            "last_close",
            f"max(CASE WHEN closed > 1 THEN day WHEN closed = 1 THEN last_close END) OVER ({preceding_window})"
            " AS close_before_last",
            f"sum(closed) OVER ({preceding_window}) AS client_closed",
            f"sum(won) OVER ({preceding_window}) AS client_won",
        )
        .filter("has_entry")
        .drop("has_entry")
    )


def _leave_one_out_win_rate(prefix: str, is_counted: str) -> str:
    return f"try_divide({prefix}_won - IF({is_counted}, is_won, 0), {prefix}_closed - {flag(is_counted)})"
