"""Client reports: lifetime value, win rates and inactivity."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dealscope.functions.keys import surrogate_key
from dealscope.functions.sql import label_decode
from dealscope.operators.frames import aliased_columns, summarise
from dealscope.plans.measures import AT_RISK_INACTIVE_DAYS, get_aggregate_exprs
from dealscope.plans.performance import filter_closed_in_calendar
from dealscope.settings import Settings

INACTIVE_AFTER_DAYS = 60

# HyperLogLog sketches use 2^14 registers, for a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def client_kpis(deals: DataFrame, engagement: DataFrame) -> DataFrame:
    """Compute the at-risk client count, total lifetime value and overall win rate."""
    keyed_deals = _with_days_since_last_activity(deals, engagement).selectExpr(
        "*", f"{surrogate_key('account_id')} AS account_sk"
    )
    return summarise(
        keyed_deals,
        **get_aggregate_exprs("at_risk_clients", "lifetime_value", "win_rate"),
    )


def top_clients(deals: DataFrame, accounts: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top clients by lifetime value, compared to the cent so summation order does not affect ties."""
    lifetime_values = summarise(
        deals, "account_id", **get_aggregate_exprs("lifetime_value")
    ).filter("lifetime_value IS NOT NULL")
    clients = accounts.join(lifetime_values, "account_id").selectExpr(
        "*", "-round(lifetime_value, 2) AS _order"
    )
    return (
        clients.orderBy("_order", "account_id")
        .limit(top_n)
        .selectExpr(
            "account_id",
            "row_number() OVER (ORDER BY _order, account_id) AS position",
            "account_name",
            "account_tier",
            "lifetime_value",
        )
    )


def top_client_trend(
    deals: DataFrame, accounts: DataFrame, settings: Settings, top_n: int = 5
) -> DataFrame:
    """Compute the yearly win rate of the top clients by lifetime value."""
    top_accounts = top_clients(deals, accounts, top_n)
    return summarise(
        filter_closed_in_calendar(deals, settings).join(top_accounts, "account_id"),
        "account_id",
        "year(created_date) AS year",
        "position",
        "account_name",
        **get_aggregate_exprs("decided_deals", "won_deals", "win_rate"),
    )


def silent_clients(
    deals: DataFrame, engagement: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return clients with open deals that have been inactive for more than ``INACTIVE_AFTER_DAYS`` days."""
    inactive_clients = summarise(
        _with_days_since_last_activity(deals, engagement).filter(
            f"is_open = 1 AND days_since_last_activity > {INACTIVE_AFTER_DAYS}"
        ),
        "account_id",
        silent_deals="count(*)",
        max_days_silent="max(days_since_last_activity)",
    )
    return inactive_clients.join(accounts, "account_id", "left").selectExpr(
        "account_id",
        "account_name",
        "industry",
        "account_tier",
        "silent_deals",
        "max_days_silent",
        f"max_days_silent > {AT_RISK_INACTIVE_DAYS} AS is_at_risk",
    )


def client_counts_approx(deals: DataFrame, engagement: DataFrame) -> DataFrame:
    """Compute approximate distinct client counts by division and region, with subtotals and a grand total.

    HyperLogLog sketches are built once at the finest grain, then merged for the totals.
    """
    segment_filters = {
        "all_clients": "true",
        "open_clients": "is_open = 1",
        "at_risk_clients": f"is_open = 1 AND days_since_last_activity >= {AT_RISK_INACTIVE_DAYS}",
    }
    # Hash the ID first, because sketches would otherwise skip nulls and empty strings.
    sketch_expr = f"hll_sketch_agg(xxhash64(account_id), {HLL_LG_CONFIG_K})"
    sketches = summarise(
        _with_days_since_last_activity(deals, engagement),
        "division",
        "region",
        deals="count(*)",
        **{
            name: f"{sketch_expr} FILTER (WHERE {condition})"
            for name, condition in segment_filters.items()
        },
    )
    totals = sketches.cube("division", "region").agg(
        *aliased_columns(
            sliced_by=label_decode(
                "grouping_id()", ["both", "division", "region", "total"]
            ),
            deals="sum(deals)",
            **{
                name: f"hll_sketch_estimate(hll_union_agg({name}))"
                for name in segment_filters
            },
        )
    )
    return totals.selectExpr("sliced_by", "* EXCEPT (sliced_by)")


def _with_days_since_last_activity(
    deals: DataFrame, engagement: DataFrame
) -> DataFrame:
    return deals.join(
        engagement.select("opportunity_id", "days_since_last_activity"),
        "opportunity_id",
        "left",
    )
