"""Reporting queries for the sales dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.jobs import inputs, reporting
from dealscope.plans import clients, forecast, measures, performance, semantic
from dealscope.plans.models import Models, Source
from dealscope.sources.store import Store


def reporting_model_refresh(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the seven reporting tables and join each deal to its related rows."""
    models = Models.open(spark, source)
    store = Store.temporary(spark)
    inputs.import_llm_predictions(models.raw("llm_responses"), store)
    return semantic.join_reporting_tables(reporting.refresh(models, store))


def open_deal_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Compute open deal KPIs for every combination of agent, division, region and year."""
    models = Models.open(spark, source)
    return forecast.open_deal_kpis(models.scored_deals, models.settings)


def deal_quadrants(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each open deal a recommended action based on its value and win probability."""
    return forecast.deal_quadrants(Models.open(spark, source).scored_deals)


def deal_scatter(spark: SparkSession, source: Source) -> DataFrame:
    """Return scatter plot data for open deals by value and win probability."""
    return forecast.deal_scatter(Models.open(spark, source).scored_deals)


def deal_briefing(spark: SparkSession, source: Source) -> DataFrame:
    """Build one briefing per open deal, with both models' probabilities and explanations."""
    models = Models.open(spark, source)
    return forecast.deal_briefing(
        models.scored_deals,
        accounts=models.stg_accounts,
        users=models.stg_users,
        stage_durations=models.deal_stage_durations,
        engagement=models.deal_activity_summary,
        verdicts=models.latest_replies,
    )


def forecast_by_division(spark: SparkSession, source: Source) -> DataFrame:
    """Compute unweighted, weighted and closed revenue with coverage, per agent division and in total."""
    models = Models.open(spark, source)
    return forecast.forecast_by_division(models.scored_deals, models.stg_users)


def band_waterfall(spark: SparkSession, source: Source) -> DataFrame:
    """Return open deal value by probability band as waterfall steps."""
    return forecast.band_waterfall(Models.open(spark, source).scored_deals)


def llm_weighted_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Compute probability-weighted open deal value per division for both the classifier and the LLM."""
    models = Models.open(spark, source)
    return forecast.llm_weighted_forecast(models.scored_deals, models.latest_replies)


def model_agreement_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise agreement between the classifier and the LLM."""
    return forecast.model_agreement_summary(Models.open(spark, source).model_comparison)


def model_scatter(spark: SparkSession, source: Source) -> DataFrame:
    """Return scatter plot data comparing classifier and LLM scores."""
    return forecast.model_scatter(Models.open(spark, source).model_comparison)


def disagreement_review(spark: SparkSession, source: Source) -> DataFrame:
    """List deals with a large gap between classifier and LLM scores, largest gap first."""
    models = Models.open(spark, source)
    return forecast.disagreement_review(
        models.model_comparison,
        models.stg_opportunities,
        models.stg_accounts,
        models.stg_users,
    )


def product_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate won revenue, open revenue and discounts by product and fiscal year."""
    models = Models.open(spark, source)
    return performance.product_revenue(models.fact_line_items, models.dim_product)


def stage_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """How many entered each stage, and the conversion from the stage before."""
    models = Models.open(spark, source)
    return performance.stage_funnel(models.stg_stage_history, models.stg_opportunities)


def division_win_rate_yoy(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each division's win rate year over year."""
    models = Models.open(spark, source)
    return performance.division_win_rate_yoy(models.stg_opportunities, models.settings)


def win_rate_yoy_by_dimension(spark: SparkSession, source: Source) -> DataFrame:
    """Compare annual and monthly win rates year over year by agent, division, region, industry and overall."""
    models = Models.open(spark, source)
    return performance.win_rate_yoy_by_dimension(
        models.stg_opportunities, models.stg_accounts, models.settings
    )


def monthly_win_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the monthly win rate trend for each division."""
    models = Models.open(spark, source)
    return performance.monthly_win_rate(models.stg_opportunities, models.settings)


def country_win_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute win rate, wins and open deals by client country."""
    models = Models.open(spark, source)
    return performance.country_win_rate(models.stg_opportunities, models.stg_accounts)


def agent_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank agents with at least five wins by win rate."""
    models = Models.open(spark, source)
    return performance.agent_ranking(models.stg_opportunities, models.stg_users)


def agent_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each agent's workload with their performance."""
    models = Models.open(spark, source)
    return performance.agent_workload(models.stg_opportunities, models.dim_user)


def team_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up workload and wins through the manager hierarchy."""
    models = Models.open(spark, source)
    return performance.team_rollup(models.stg_opportunities, models.stg_users)


def client_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the at-risk client count, total lifetime value and overall win rate."""
    models = Models.open(spark, source)
    return clients.client_kpis(models.stg_opportunities, models.deal_activity_summary)


def top_clients(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top twenty clients by lifetime value."""
    models = Models.open(spark, source)
    return clients.top_clients(models.stg_opportunities, models.stg_accounts)


def top_client_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the yearly win rate of the five most valuable clients."""
    models = Models.open(spark, source)
    return clients.top_client_trend(
        models.stg_opportunities, models.stg_accounts, models.settings
    )


def silent_clients(spark: SparkSession, source: Source) -> DataFrame:
    """List clients whose open deals have no recent activity."""
    models = Models.open(spark, source)
    return clients.silent_clients(
        models.stg_opportunities, models.deal_activity_summary, models.stg_accounts
    )


def client_counts_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate total, active and at-risk client counts by division and region."""
    models = Models.open(spark, source)
    return clients.client_counts_approx(
        models.stg_opportunities, models.deal_activity_summary
    )


def measures_by_band(spark: SparkSession, source: Source) -> DataFrame:
    """Compute all deal measures by division and band. Measures with a fixed band filter repeat across bands."""
    group_cols = ["division", "probability_band"]
    return semantic.measure(
        Models.open(spark, source), "deals", list(measures.DEAL_MEASURES), group_cols
    )


def measures_by_industry(spark: SparkSession, source: Source) -> DataFrame:
    """Compute all deal measures by client industry, agent seniority and creation year."""
    group_cols = ["account_industry", "owner_seniority_level", "created_year"]
    return semantic.measure(
        Models.open(spark, source), "deals", list(measures.DEAL_MEASURES), group_cols
    )


def stage_reach_by_division(spark: SparkSession, source: Source) -> DataFrame:
    """Count entries into each open stage by division and fiscal year."""
    group_cols = ["division", "fiscal_year"]
    return semantic.measure(
        Models.open(spark, source), "stages", list(measures.STAGE_MEASURES), group_cols
    )


def selected_deal_cards(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the single-deal card measures for each open deal name. Duplicate names yield blank values."""
    card_measures = [name for name in measures.MEASURES if name.startswith("selected_")]
    return semantic.measure(
        Models.open(spark, source),
        "deals",
        card_measures,
        ["opportunity_name"],
        {"is_open": [1]},
    )
