"""Sales performance reports: funnel, win rates, products, agents and teams."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dealscope.functions.grading import RATE_AMBER_RANGE, traffic_light
from dealscope.functions.sql import case_when, literal, is_in
from dealscope.operators.frames import create_literal_df, union_by_name, summarise
from dealscope.operators.hierarchy import roll_up
from dealscope.operators.joins import lookup_join
from dealscope.operators.ordering import running_totals
from dealscope.plans.measures import (
    OVERLOAD_OPEN_DEALS,
    get_aggregate_exprs,
    evaluate_measures,
    with_prior_year,
)
from dealscope.plans.star import with_full_name
from dealscope.settings import Settings
from dealscope.sources.scratch import materialize
from dealscope.vocabulary import OPEN_STAGES

MIN_WINS_FOR_RANKING = 5
HIGH_WIN_RATE_THRESHOLD = 0.60
TREND_DIMENSIONS = {
    "agent": "owner_user_id",
    "division": "division",
    "region": "region",
    "industry": "industry",
    "total": "NULL",
}


def stage_funnel(stage_history: DataFrame, deals: DataFrame) -> DataFrame:
    """Compute each stage's entry count, distinct deal count and conversion rate from the previous stage."""
    entries = union_by_name(
        [
            stage_history.filter(is_in("to_stage", OPEN_STAGES)).selectExpr(
                "to_stage AS stage", "opportunity_id"
            ),
            deals.filter("is_won = 1").selectExpr(
                "'Closed Won' AS stage", "opportunity_id"
            ),
        ]
    )
    counts = summarise(
        entries,
        "stage",
        reached="count(*)",
        distinct_deals="nullif(count(DISTINCT opportunity_id), 0)",
    )
    stages = create_literal_df(
        deals.sparkSession,
        ["position", "stage"],
        enumerate([*OPEN_STAGES, "Closed Won"], 1),
    )
    return stages.join(counts, "stage", "left").selectExpr(
        "position",
        "stage",
        "reached",
        "distinct_deals",
        "reached / lag(reached) OVER (ORDER BY position) AS conversion",
    )


def filter_closed_in_calendar(deals: DataFrame, settings: Settings) -> DataFrame:
    """Filter to won and lost deals created within the configured calendar range."""
    return deals.filter(f"is_won IN (0, 1) AND {settings.in_calendar('created_date')}")


def division_win_rate_yoy(deals: DataFrame, settings: Settings) -> DataFrame:
    """Compute win rate and its year-over-year change by division and creation year."""
    yearly = summarise(
        filter_closed_in_calendar(deals, settings),
        "division",
        "year(created_date) AS year",
        **get_aggregate_exprs("decided_deals", "win_rate", "avg_days_to_close"),
    )
    return with_prior_year(yearly, "win_rate", "division").selectExpr(
        "* EXCEPT (avg_days_to_close)", "avg_days_to_close"
    )


def win_rate_yoy_by_dimension(
    deals: DataFrame, accounts: DataFrame, settings: Settings
) -> DataFrame:
    """Compare win rates year over year, at yearly and monthly grain, for every member of each dimension."""
    closed_deals = lookup_join(
        filter_closed_in_calendar(deals, settings),
        accounts.select("account_id", "industry"),
        "account_id",
    )
    closed_deals = closed_deals.select(
        "owner_user_id", "division", "region", "industry", "created_date", "is_won"
    )
    stack_args = ", ".join(
        f"{literal(name)}, {column}" for name, column in TREND_DIMENSIONS.items()
    )
    unpivoted = (
        materialize(closed_deals, "decided")
        .selectExpr(
            "created_date",
            "is_won",
            f"stack({len(TREND_DIMENSIONS)}, {stack_args}) AS (dimension, member)",
        )
        .selectExpr("*", "explode(array('year', 'month')) AS grain")
    )

    def with_period_start(month_offset: int) -> DataFrame:
        shifted_date = f"add_months(created_date, {month_offset})"
        return unpivoted.filter(settings.in_calendar(shifted_date)).selectExpr(
            "*", f"trunc({shifted_date}, grain) AS period_start"
        )

    measures = [
        "decided_deals",
        "win_rate",
        "prior_year_win_rate",
        "win_rate_yoy_change",
    ]
    trends = evaluate_measures(
        with_period_start(0),
        measures,
        ["dimension", "member", "grain", "period_start"],
        a_year_on=with_period_start(12),
    )
    return trends.withColumnRenamed("win_rate_yoy_change", "yoy_change")


def monthly_win_rate(deals: DataFrame, settings: Settings) -> DataFrame:
    """Compute win rate by division and creation month."""
    return summarise(
        filter_closed_in_calendar(deals, settings),
        "division",
        "trunc(created_date, 'month') AS month_start",
        **get_aggregate_exprs("decided_deals", "won_deals", "win_rate"),
    )


def country_win_rate(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute won, closed and open deal counts and win rate by client country."""
    deals_with_country = lookup_join(
        deals, accounts.select("account_id", "country"), "account_id"
    )
    return summarise(
        deals_with_country,
        "country",
        **get_aggregate_exprs("won_deals", "decided_deals", "open_deals", "win_rate"),
    )


def product_revenue(line_items: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate line item facts into won revenue, open revenue and average discount by product and fiscal year."""
    product_sales = summarise(
        line_items,
        "product_id",
        "fiscal_year",
        line_count="count(*)",
        deals="nullif(count(DISTINCT opportunity_id), 0)",
        won_net_amount="sum(net_amount) FILTER (WHERE is_won = 1)",
        open_net_amount="sum(net_amount) FILTER (WHERE is_open = 1)",
        avg_discount_pct="avg(discount_applied_pct)",
    )
    return lookup_join(product_sales, products, "product_id").selectExpr(
        "product_id",
        "fiscal_year",
        "product_name",
        "product_category",
        *product_sales.columns[2:],
    )


def agent_ranking(deals: DataFrame, users: DataFrame) -> DataFrame:
    """Rank agents with at least ``MIN_WINS_FOR_RANKING`` wins by win rate; ties share a rank."""
    agent_metrics = summarise(
        deals,
        "owner_user_id AS user_id",
        **get_aggregate_exprs("won_deals", "decided_deals", "win_rate"),
    )
    agents = (
        with_full_name(users)
        .select("user_id", "full_name")
        .join(agent_metrics, "user_id")
    )
    agents = materialize(
        agents.filter(f"won_deals >= {MIN_WINS_FOR_RANKING}"), "agents"
    )
    cumulative_counts = running_totals(
        summarise(agents, "win_rate", tied="count(*)"),
        ["win_rate DESC"],
        as_good="tied",
    )
    return lookup_join(agents, cumulative_counts, "win_rate").selectExpr(
        *agents.columns,
        "as_good - tied + 1 AS win_rate_rank",
        f"{traffic_light('win_rate', RATE_AMBER_RANGE)} AS colour",
    )


def agent_workload(deals: DataFrame, agents: DataFrame) -> DataFrame:
    """Assign each agent in the agent dimension to a quadrant by workload and win rate."""
    measures = ("open_deals", "win_rate", "closed_revenue", "avg_days_to_close")
    agent_metrics = summarise(
        deals,
        "owner_user_id AS user_id",
        **get_aggregate_exprs(*measures, "decided_deals"),
    )
    is_overloaded = f"coalesce(open_deals > {OVERLOAD_OPEN_DEALS}, false)"
    has_high_win_rate = f"win_rate > {literal(HIGH_WIN_RATE_THRESHOLD)}"
    quadrant = case_when(
        [
            ("decided_deals IS NULL", None),
            (f"{has_high_win_rate} AND {is_overloaded}", "At risk of burnout"),
            (has_high_win_rate, "Star performers"),
            (is_overloaded, "Urgent intervention"),
        ],
        "Needs coaching",
    )
    return agents.join(agent_metrics, "user_id", "left").selectExpr(
        "user_id",
        "full_name",
        "division",
        "seniority_level",
        "trailing_12m_win_rate",
        *measures,
        f"{is_overloaded} AS is_overloaded",
        f"{quadrant} AS quadrant",
    )


def team_rollup(deals: DataFrame, users: DataFrame) -> DataFrame:
    """Roll up workload and deal outcomes for each user, including all direct and indirect reports."""
    metrics = {
        "open_deals": "count_if(is_open = 1)",
        "open_value": "sum(amount) FILTER (WHERE is_open = 1)",
        "won_deals": "count_if(is_won = 1)",
        "lost_deals": "count_if(is_won = 0)",
    }
    members = users.join(
        summarise(deals, "owner_user_id AS user_id", **metrics), "user_id", "left"
    ).selectExpr(
        "user_id AS node",
        "manager_id AS parent",
        "1L AS team_size",
        *(f"coalesce({metric}, 0) AS {metric}" for metric in metrics),
    )
    teams = roll_up(materialize(members, "members"), ["team_size", *metrics])
    return teams.withColumnsRenamed({"node": "user_id", "top": "top_user_id"})
