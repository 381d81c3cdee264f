"""Gold layer: the dimension and fact tables used for reporting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dealscope.functions.keys import date_key, in_quarter_end, surrogate_key
from dealscope.functions.sql import flag, literal
from dealscope.operators.frames import summarise
from dealscope.operators.joins import lookup_join
from dealscope.plans.summaries import DIVISION_RATES, STAGE_DURATIONS
from dealscope.settings import Settings

CURRENCY = "USD"

# Deal columns denormalized onto the finer-grained facts, so that reports can filter them without a join.
DEAL_CONTEXT = (
    "division",
    "region",
    "is_won",
    "is_open",
    "fiscal_year",
    "fiscal_quarter",
)
DEAL_KEYS = {
    "opportunity_sk": "opportunity_id",
    "account_sk": "account_id",
    "user_sk": "owner_user_id",
}


def dim_account(
    accounts_df: DataFrame, history_df: DataFrame, settings: Settings
) -> DataFrame:
    """Build the account dimension with deal history metrics. An account with no closed deals counts as new."""
    return accounts_df.join(history_df, "account_id", "left").selectExpr(
        f"{surrogate_key('account_id')} AS account_sk",
        *accounts_df.columns,
        *_coalesce_exprs(0, "total_deals_ever", "total_won_deals"),
        *_coalesce_exprs(settings.defaults.win_rate, "client_win_rate"),
        *_coalesce_exprs(1, "client_is_new"),
        *_coalesce_exprs(0, "total_lifetime_value"),
        "avg_deal_value",
        "days_since_last_closed_deal",
        *_coalesce_exprs(0, "total_active_deals"),
        "most_common_division",
        "client_preferred_region",
    )


def with_full_name(users: DataFrame) -> DataFrame:
    """Add ``full_name``, which is null if the first or last name is null."""
    return users.selectExpr(
        "user_id",
        "concat(first_name, ' ', last_name) AS full_name",
        "* EXCEPT (user_id)",
    )


def dim_user(users: DataFrame, performance: DataFrame, settings: Settings) -> DataFrame:
    """Build the user dimension with agent performance metrics."""
    users = with_full_name(users)
    default_win_rate = settings.defaults.win_rate
    return users.join(
        performance.withColumnRenamed("agent_id", "user_id"), "user_id", "left"
    ).selectExpr(
        f"{surrogate_key('user_id')} AS user_sk",
        *users.columns,
        *_coalesce_exprs(0, "total_closed_deals", "total_won_deals"),
        *_coalesce_exprs(default_win_rate, "overall_win_rate", "trailing_12m_win_rate"),
        *_coalesce_exprs(0, "trailing_12m_closed_deals", "current_open_deals"),
        "avg_deal_value_won",
        "avg_days_to_close_won",
        *_coalesce_exprs(default_win_rate, *DIVISION_RATES.values()),
    )


def dim_product(products_df: DataFrame) -> DataFrame:
    """Build the product dimension, including inactive and unsold products."""
    return products_df.selectExpr(
        f"{surrogate_key('product_id')} AS product_sk",
        "product_id",
        "product_name",
        "product_category",
        "division",
        "unit_type",
        "standard_unit_price",
        "price_range_low",
        "price_range_high",
        "is_active",
        "catalogue_added_date",
    )


def dim_date(spark: SparkSession, settings: Settings) -> DataFrame:
    """Build the date dimension, one row per day. The fiscal year is the calendar year, and Sunday is weekday 0."""
    start_date = literal(settings.calendar_start)
    end_date = literal(settings.calendar_end)
    return spark.sql(
        f"SELECT explode(sequence({start_date}, {end_date})) AS date_day"
    ).selectExpr(
        f"{date_key('date_day')} AS date_sk",
        "date_day",
        "year(date_day) AS year",
        "quarter(date_day) AS quarter",
        "month(date_day) AS month",
        "date_format(date_day, 'MMMM') AS month_name",
        "weekofyear(date_day) AS week_of_year",
        "dayofweek(date_day) - 1 AS day_of_week",
        "day_of_week IN (0, 6) AS is_weekend",
        f"{in_quarter_end('date_day')} AS is_fiscal_quarter_end",
        "date_day = last_day(date_day) AS is_month_end",
        "year AS fiscal_year",
        "concat('FY', year, '-Q', quarter) AS fiscal_quarter_label",
    )


def fact_opportunities(
    deals_df: DataFrame,
    *,
    users: DataFrame,
    performance: DataFrame,
    clients: DataFrame,
    engagement: DataFrame,
    line_totals: DataFrame,
    stage_durations: DataFrame,
    contracts: DataFrame,
    settings: Settings,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Build the opportunity fact table: each deal's keys, measures, and agent, client and child record metrics.

    The per-deal summaries are joined first: they are already partitioned by deal, so they add no shuffle.
    The ``carried`` columns of ``deals_df`` or ``clients`` are passed through to avoid a second join downstream.
    """
    revisions_df = summarise(
        contracts, "opportunity_id", contract_revision_count="max(number_of_revisions)"
    )
    for summary_df in (engagement, line_totals, stage_durations, revisions_df):
        deals_df = deals_df.join(summary_df, "opportunity_id", "left")

    profiles_df = users.selectExpr(
        "user_id AS owner_user_id", "seniority_level", "division AS agent_division"
    )
    agents_df = profiles_df.join(
        performance.withColumnRenamed("agent_id", "owner_user_id"),
        "owner_user_id",
        "full",
    )
    deals_df = lookup_join(
        lookup_join(deals_df, agents_df, "owner_user_id"), clients, "account_id"
    )

    defaults = settings.defaults
    default_win_rate = literal(defaults.win_rate)
    when_clauses = " ".join(
        f"WHEN {literal(division)} THEN {column}"
        for division, column in DIVISION_RATES.items()
    )
    deal_division = "upper(division)" if settings.lenient_matching else "division"
    return deals_df.selectExpr(
        *_deal_key_exprs(),
        f"{date_key('created_date')} AS created_date_sk",
        f"{date_key('expected_close_date')} AS expected_close_date_sk",
        f"{date_key('close_date_actual')} AS close_date_sk",
        "opportunity_id",
        "opportunity_name",
        "division",
        "region",
        "deal_type",
        "lead_source",
        "stage",
        "lost_reason",
        "fiscal_year",
        "fiscal_quarter",
        f"{literal(CURRENCY)} AS currency_code",
        "amount",
        "discount_pct",
        "probability_manual",
        "is_won",
        "is_renewal",
        "is_open",
        "total_days_in_funnel",
        "days_overdue",
        "-days_overdue AS days_until_expected_close",
        f"{flag('is_open = 1 AND days_overdue > 0')} AS is_overdue",
        f"{flag(in_quarter_end('created_date'))} AS is_fiscal_quarter_end_period",
        f"coalesce(trailing_12m_win_rate, {default_win_rate}) AS agent_trailing_12m_win_rate",
        f"coalesce(seniority_level, {defaults.seniority_level}) AS agent_seniority_level",
        "coalesce(current_open_deals, 0) AS agent_current_open_deals",
        f"coalesce(CASE division {when_clauses} END, {default_win_rate}) AS agent_win_rate_this_division",
        f"{flag(f'agent_division = {deal_division}')} AS is_vertical_specialist",
        *_coalesce_exprs(defaults.win_rate, "client_win_rate"),
        *_coalesce_exprs(1, "client_is_new"),
        "coalesce(total_lifetime_value, 0) AS client_total_lifetime_value",
        "days_since_last_closed_deal AS client_days_since_last_deal",
        *_coalesce_exprs(0, "total_activities"),
        "days_since_last_activity",
        *_coalesce_exprs(0, "engagement_score", "positive_activity_ratio"),
        *_coalesce_exprs(
            0,
            "line_item_count",
            "deal_complexity_score",
            "has_usage_rights",
            "has_minimum_guarantee",
        ),
        *_coalesce_exprs(0, *STAGE_DURATIONS.values(), "stage_regression_count"),
        *_coalesce_exprs(defaults.number_of_revisions, "contract_revision_count"),
        *carried,
    )


def fact_line_items(line_items_df: DataFrame, deals_df: DataFrame) -> DataFrame:
    """Build the line item fact table. Deal keys and context columns are null when no deal matches."""
    return _with_deal(
        line_items_df, deals_df, f"{date_key('created_date')} AS opportunity_date_sk"
    ).selectExpr(
        f"{surrogate_key('line_item_id')} AS line_item_sk",
        *DEAL_KEYS,
        "opportunity_date_sk",
        f"{surrogate_key('product_id')} AS product_sk",
        "line_item_id",
        "opportunity_id",
        "product_id",
        "line_item_name",
        "line_item_type",
        "unit_type",
        f"{literal(CURRENCY)} AS currency_code",
        "unit_price",
        "quantity",
        "gross_amount",
        "discount_applied_pct",
        "net_amount",
        "is_negotiated",
        "created_date",
        *DEAL_CONTEXT,
    )


def fact_stage_history(history_df: DataFrame, deals_df: DataFrame) -> DataFrame:
    """Build the stage history fact table. Deal keys and context columns are null when no deal matches."""
    return _with_deal(history_df, deals_df).selectExpr(
        f"{surrogate_key('stage_history_id')} AS stage_history_sk",
        *DEAL_KEYS,
        f"{date_key('stage_entered_date')} AS stage_entered_date_sk",
        "stage_history_id",
        "opportunity_id",
        "from_stage",
        "to_stage",
        "stage_order",
        "stage_entered_date",
        "stage_exited_date",
        "changed_by_user_id",
        "days_in_stage",
        "is_regression",
        *DEAL_CONTEXT,
    )


def with_prediction(deals_df: DataFrame, latest_predictions_df: DataFrame) -> DataFrame:
    """Add each deal's latest prediction columns, which are null for unscored deals."""
    return deals_df.join(latest_predictions_df, "opportunity_id", "left").selectExpr(
        *deals_df.columns,
        "win_probability",
        "win_predicted",
        "probability_band",
        "top_positive_factors",
        "top_negative_factors",
        "model_version",
        "prediction_date",
        "scored_at AS last_scored_at",
    )


def deals_per_day(calendar_df: DataFrame, deals_df: DataFrame) -> DataFrame:
    """Return the calendar with the number of deals created on each day."""
    daily_counts_df = summarise(
        deals_df, "created_date AS date_day", deals_created="count(*)"
    )
    return calendar_df.join(daily_counts_df, "date_day", "left").selectExpr(
        *calendar_df.columns, *_coalesce_exprs(0, "deals_created")
    )


def _with_deal(
    child_df: DataFrame, deals_df: DataFrame, *extra_exprs: str
) -> DataFrame:
    """Add deal context and surrogate keys. The keys are much longer than ids, so they are computed after the join."""
    id_exprs = (f"{column} AS _{column}" for column in DEAL_KEYS.values())
    joined_df = lookup_join(
        child_df,
        deals_df.selectExpr("opportunity_id", *id_exprs, *DEAL_CONTEXT, *extra_exprs),
        "opportunity_id",
    )
    key_exprs = {key: surrogate_key(f"_{column}") for key, column in DEAL_KEYS.items()}
    return joined_df.selectExpr(
        "*",
        *(
            f"IF(_opportunity_id IS NULL, NULL, {expr}) AS {key}"
            for key, expr in key_exprs.items()
        ),
    )


def _deal_key_exprs() -> list[str]:
    return [f"{surrogate_key(column)} AS {key}" for key, column in DEAL_KEYS.items()]


def _coalesce_exprs(default: float, *columns: str) -> list[str]:
    return [f"coalesce({column}, {literal(default)}) AS {column}" for column in columns]
