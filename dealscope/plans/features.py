"""The feature table used for classifier training and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dealscope.functions.grading import grade
from dealscope.functions.sql import label_encode, case_when
from dealscope.operators.frames import summarise
from dealscope.operators.joins import broadcast_if_small, lookup_join
from dealscope.operators.quantiles import low_cardinality_median
from dealscope.settings import Settings
from dealscope.vocabulary import (
    DEAL_TYPE_CODES,
    DEAL_TYPE_NAMES,
    DIVISIONS,
    REGION_CODES,
    REGION_NAMES,
)

# Classifier input columns. The raw deal value and the complexity score are excluded as redundant.
MODEL_INPUTS = (
    "deal_value_log",
    "discount_pct",
    "discount_risk_score",
    "deal_size_relative_to_client_avg",
    "deal_type_encoded",
    "division_encoded",
    "region_encoded",
    "is_renewal",
    "total_days_in_funnel",
    "days_in_negotiation_stage",
    "days_in_opportunity_stage",
    "created_month",
    "is_fiscal_quarter_end_period",
    "line_item_count",
    "has_usage_rights",
    "has_minimum_guarantee",
    "deal_velocity_score",
    "agent_trailing_12m_win_rate",
    "agent_seniority_level",
    "agent_current_open_deals",
    "agent_win_rate_this_division",
    "is_vertical_specialist",
    "client_win_rate",
    "client_is_new",
    "client_days_since_last_deal",
    "account_tier",
    "total_activities",
    "days_since_last_activity",
    "engagement_score",
    "positive_activity_ratio",
    "stage_regression_count",
    "contract_revision_count",
)

# Inclusive upper bounds on discount percentage for risk scores 1 to 3. No discount scores 0; above the last bound, 4.
DISCOUNT_RISK_THRESHOLDS = (5, 15, 25)

# Accuracy for percentile_approx: the relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000

# Account dimension columns required by the features.
ACCOUNT_STRUCT = "struct(account_tier, avg_deal_value) AS account"

_CLOSED_WITH_DURATION = "is_won IS NOT NULL AND total_days_in_funnel > 0"


def deal_features(fact: DataFrame, medians: DataFrame, settings: Settings) -> DataFrame:
    """Build one row per deal with its dataset split, label and 34 features.

    Args:
        fact: The deal fact table, including the ``account`` column defined by ``ACCOUNT_STRUCT``.
        medians: ``median_days`` to close for each ``division``.
    """
    is_closed = "is_won IS NOT NULL"
    cutoff_year = settings.last_training_year
    split_expr = case_when(
        [
            (f"{is_closed} AND fiscal_year <= {cutoff_year}", "train"),
            (f"{is_closed} AND fiscal_year > {cutoff_year}", "test"),
            ("is_open = 1", "score"),
        ]
    )
    deal_types = [DEAL_TYPE_CODES]
    regions = [REGION_CODES]
    if settings.lenient_matching:
        deal_types.append(DEAL_TYPE_NAMES)
        regions.append([name.upper() for name in REGION_NAMES])

    return lookup_join(fact, broadcast_if_small(medians), "division").selectExpr(
        "opportunity_id",
        "opportunity_sk",
        "fiscal_year",
        "fiscal_quarter",
        f"{split_expr} AS ml_split",
        "is_won AS target_is_won",
        "ln(1 + greatest(amount, 0)) AS deal_value_log",
        "amount AS deal_value_raw",
        "discount_pct / 100 AS discount_pct",
        f"IF(discount_pct = 0, 0, {grade('discount_pct', '<=', DISCOUNT_RISK_THRESHOLDS)}) AS discount_risk_score",
        "try_divide(amount, account.avg_deal_value) AS deal_size_relative_to_client_avg",
        f"{label_encode('deal_type', *deal_types)} AS deal_type_encoded",
        f"{label_encode('division', DIVISIONS)} AS division_encoded",
        f"{label_encode('region', *regions)} AS region_encoded",
        "is_renewal",
        "total_days_in_funnel",
        "days_in_negotiation_stage",
        "days_in_opportunity_stage",
        "int(created_date_sk DIV 100 % 100) AS created_month",
        "is_fiscal_quarter_end_period",
        "line_item_count",
        "deal_complexity_score",
        "has_usage_rights",
        "has_minimum_guarantee",
        "try_divide(median_days, total_days_in_funnel) AS deal_velocity_score",
        "agent_trailing_12m_win_rate",
        "agent_seniority_level",
        "agent_current_open_deals",
        "agent_win_rate_this_division",
        "is_vertical_specialist",
        "client_win_rate",
        "client_is_new",
        "client_days_since_last_deal",
        f"coalesce(account.account_tier, {settings.defaults.account_tier}) AS account_tier",
        "total_activities",
        "days_since_last_activity",
        "engagement_score",
        "positive_activity_ratio",
        "stage_regression_count",
        "contract_revision_count",
    )


def median_days_to_close(deals: DataFrame) -> DataFrame:
    """Compute the exact ``median_days`` per division over closed deals that took at least one day."""
    return low_cardinality_median(
        deals.filter(_CLOSED_WITH_DURATION),
        "total_days_in_funnel",
        "division",
        "median_days",
    )


def deal_velocity_approx(deals: DataFrame) -> DataFrame:
    """Score each deal's velocity against its division's approximate median duration; above 1 is faster."""
    medians = summarise(
        deals.filter(_CLOSED_WITH_DURATION),
        "division",
        median_days=f"double(percentile_approx(total_days_in_funnel, 0.5, {SKETCH_ACCURACY}))",
    )
    return lookup_join(deals, broadcast_if_small(medians), "division").selectExpr(
        "opportunity_id",
        "division",
        "total_days_in_funnel",
        "median_days",
        "try_divide(median_days, total_days_in_funnel) AS deal_velocity_score",
    )
