"""Silver layer: cleaned rows aggregated by agent, client and deal.

Each summary is a single aggregation with a fixed-size buffer, so skewed keys (a catch-all deal or a dominant
client) are partially aggregated in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dealscope.functions.sql import literal
from dealscope.operators.frames import summarise
from dealscope.settings import Settings
from dealscope.vocabulary import DIVISIONS

RECENT_DAYS = 14
TRAILING_MONTHS = 12

DIVISION_RATES = {division: f"win_rate_{division.lower()}" for division in DIVISIONS}
STAGE_DURATIONS = {
    "Lead": "days_in_lead_stage",
    "Qualified Lead": "days_in_qualified_stage",
    "Opportunity": "days_in_opportunity_stage",
    "Negotiation": "days_in_negotiation_stage",
}


def agent_performance(deals_df: DataFrame, settings: Settings) -> DataFrame:
    """Compute win rates, deal size, time to close and open deal count for each agent with a closed deal.

    Deals with a null owner are grouped into one row with only the all-time metrics.
    """
    has_owner = "owner_user_id IS NOT NULL"
    in_trailing_window = f"{has_owner} AND close_date_actual >= add_months({settings.today}, -{TRAILING_MONTHS})"
    return summarise(
        deals_df,
        "owner_user_id AS agent_id",
        total_closed_deals="count(is_won)",
        total_won_deals="sum(is_won)",
        overall_win_rate="avg(is_won)",
        trailing_12m_closed_deals=f"count(is_won) FILTER (WHERE {in_trailing_window})",
        trailing_12m_won_deals=f"coalesce(sum(is_won) FILTER (WHERE {in_trailing_window}), 0)",
        trailing_12m_win_rate=f"avg(is_won) FILTER (WHERE {in_trailing_window})",
        avg_deal_value_won="avg(amount) FILTER (WHERE is_won = 1)",
        avg_days_to_close_won="avg(total_days_in_funnel) FILTER (WHERE is_won = 1)",
        current_open_deals=f"count_if({has_owner} AND is_open = 1)",
        **{
            column: f"avg(is_won) FILTER (WHERE {has_owner} AND division = {literal(division)})"
            for division, column in DIVISION_RATES.items()
        },
    ).filter("total_closed_deals > 0")


def client_deal_history(deals_df: DataFrame, settings: Settings) -> DataFrame:
    """Compute deal history metrics and the most frequent division and region for each client with a closed deal.

    Deals with a null account are grouped into one row with only the closed-deal totals.
    """
    is_closed = "is_won IS NOT NULL"
    last_close_date = (
        f"max(close_date_actual) FILTER (WHERE {is_closed} AND account_id IS NOT NULL)"
    )
    history_df = summarise(
        deals_df,
        "account_id",
        total_deals_ever="count(is_won)",
        total_won_deals="sum(is_won)",
        client_win_rate="avg(is_won)",
        client_is_new="IF(sum(is_won) = 0, 1, 0)",
        total_lifetime_value=f"sum(IF(is_won = 1, amount, 0)) FILTER (WHERE {is_closed})",
        avg_deal_value=f"avg(amount) FILTER (WHERE {is_closed})",
        days_since_last_closed_deal=f"datediff({settings.today}, {last_close_date})",
        total_active_deals="count_if(is_open = 1 AND account_id IS NOT NULL)",
    )
    return history_df.filter("total_deals_ever > 0").join(
        _most_frequent_segments(deals_df), "account_id", "left"
    )


def engagement_aggregates(settings: Settings, weight: str = "1") -> dict[str, str]:
    """Return the aggregate expressions for deal engagement, counting each row as ``weight`` activities."""
    total_count = f"sum({weight})"
    last_activity_date = "max(activity_date)"
    positive_count = f"sum({weight} * is_positive_outcome)"
    recent_count = f"sum(IF(activity_date >= date_sub({settings.today}, {RECENT_DAYS}), {weight}, 0))"
    days_inactive = f"datediff({settings.today}, {last_activity_date})"
    return {
        "total_activities": total_count,
        "total_positive_activities": positive_count,
        "total_negative_activities": f"sum({weight} * is_negative_outcome)",
        "positive_activity_ratio": f"try_divide({positive_count}, {total_count})",
        "last_activity_date": f"coalesce({last_activity_date}, {literal(settings.defaults.never_active_on)})",
        "days_since_last_activity": f"coalesce({days_inactive}, {settings.defaults.days_since_activity})",
        "activities_last_14_days": recent_count,
        "engagement_score": f"try_divide({recent_count}, {total_count})",
    }


def deal_activity_summary(activities_df: DataFrame, settings: Settings) -> DataFrame:
    """Compute each deal's activity counts by type and outcome, activity recency, and share of recent activities."""
    return summarise(
        activities_df,
        "opportunity_id",
        **engagement_aggregates(settings),
        total_meetings="count_if(activity_type = 'In-Person Meeting')",
        total_calls="count_if(activity_type = 'Phone Call')",
        total_emails="count_if(activity_type = 'Email')",
    )


def deal_line_item_summary(line_items_df: DataFrame) -> DataFrame:
    """Aggregate amounts, discounts and special clauses per deal. Complexity is item count times distinct types."""
    is_minimum_guarantee = (
        "line_item_type ILIKE '%Minimum Guarantee%' OR line_item_type ILIKE '%MG%'"
    )
    return summarise(
        line_items_df,
        "opportunity_id",
        line_item_count="count(*)",
        distinct_line_item_types="count(DISTINCT line_item_type)",
        deal_complexity_score="count(*) * count(DISTINCT line_item_type)",
        total_gross_amount="sum(gross_amount)",
        total_net_amount="sum(net_amount)",
        max_line_item_discount="max(discount_applied_pct)",
        avg_line_item_discount="avg(discount_applied_pct)",
        has_usage_rights="max(IF(line_item_type ILIKE '%Usage Rights%', 1, 0))",
        has_minimum_guarantee=f"max(IF({is_minimum_guarantee}, 1, 0))",
        negotiated_item_count="sum(is_negotiated)",
    )


def deal_stage_durations(history_df: DataFrame) -> DataFrame:
    """Compute each deal's total days per open stage, including repeat visits, and its stage regression count."""
    return summarise(
        history_df,
        "opportunity_id",
        **{
            column: f"coalesce(sum(days_in_stage) FILTER (WHERE to_stage = {literal(stage)}), 0)"
            for stage, column in STAGE_DURATIONS.items()
        },
        stage_regression_count="sum(is_regression)",
    )


def accounts_with_last_activity(
    accounts_df: DataFrame, deals_df: DataFrame, activities_df: DataFrame
) -> DataFrame:
    """Replace each account's manually maintained ``last_activity_date`` with its latest deal activity date.

    The original value is preserved in ``stored_activity_date``.
    """
    deal_activity_df = summarise(
        activities_df, "opportunity_id", activity_date="max(activity_date)"
    )
    account_activity_df = summarise(
        deals_df.join(deal_activity_df, "opportunity_id"),
        "account_id",
        last_activity_date="max(activity_date)",
    )
    return (
        accounts_df.withColumnRenamed("last_activity_date", "stored_activity_date")
        .join(account_activity_df, "account_id", "left")
        .selectExpr(
            *accounts_df.columns,
            "stored_activity_date",
            "stored_activity_date IS DISTINCT FROM last_activity_date AS is_changed",
        )
    )


def _most_frequent_segments(deals_df: DataFrame) -> DataFrame:
    """Return each account's most frequent division and region. Null counts as a value but ranks last in ties."""
    segments_df = deals_df.selectExpr(
        "account_id",
        "stack(2, 'division', division, 'region', region) AS (segment, value)",
    )
    most_frequent = "min_by(value, struct(-deals, value IS NULL, value))"
    return summarise(
        summarise(segments_df, "account_id", "segment", "value", deals="count(*)"),
        "account_id",
        most_common_division=f"{most_frequent} FILTER (WHERE segment = 'division')",
        client_preferred_region=f"{most_frequent} FILTER (WHERE segment = 'region')",
    )
