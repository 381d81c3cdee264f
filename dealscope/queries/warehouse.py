"""Warehouse queries: staging views, aggregates, the star schema, the feature table and data quality checks."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from dealscope.jobs import warehouse
from dealscope.operators.checks import run_checks
from dealscope.plans import quality, star
from dealscope.plans.models import Models, Source
from dealscope.sources.schemas import CRM_TABLES
from dealscope.sources.store import Store


def warehouse_build(spark: SparkSession, source: Source) -> DataFrame:
    """Build and validate all 22 models, returning one row per model with its size and failed checks."""
    return warehouse.build(Models.open(spark, source), Store.temporary(spark))


def stg_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return one cleaned row per client account."""
    return _publish_model(spark, source, "stg_accounts")


def stg_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Return one cleaned row per contact."""
    return _publish_model(spark, source, "stg_contacts")


def stg_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return one cleaned row per agent."""
    return _publish_model(spark, source, "stg_users")


def stg_opportunities(spark: SparkSession, source: Source) -> DataFrame:
    """Return one cleaned row per deal, with its age and days overdue."""
    return _publish_model(spark, source, "stg_opportunities")


def stg_line_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return one cleaned row per line item."""
    return _publish_model(spark, source, "stg_line_items")


def stg_stage_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return one cleaned row per stage transition, with its duration and funnel position."""
    return _publish_model(spark, source, "stg_stage_history")


def stg_activities(spark: SparkSession, source: Source) -> DataFrame:
    """Return one cleaned row per email, call or meeting, with outcome flags."""
    return _publish_model(spark, source, "stg_activities")


def stg_contracts(spark: SparkSession, source: Source) -> DataFrame:
    """Return one cleaned row per contract."""
    return _publish_model(spark, source, "stg_contracts")


def stg_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return one cleaned row per product."""
    return _publish_model(spark, source, "stg_products")


def raw_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Audit each raw table for the duplicates, conflicting versions and ID variants that cleaning removes."""
    models = Models.open(spark, source)
    return quality.raw_key_audit({table: models.raw(table) for table in CRM_TABLES})


def agent_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each agent's win rates, deal size, velocity and workload."""
    return Models.open(spark, source).agent_performance


def client_deal_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each client's win rate, lifetime value, recency and most frequent division and region."""
    return Models.open(spark, source).client_deal_history


def deal_activity_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each deal's activities by type, outcome and recency."""
    return Models.open(spark, source).deal_activity_summary


def deal_line_item_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each deal's size, complexity, discounts and special clauses."""
    return Models.open(spark, source).deal_line_item_summary


def deal_stage_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Return each deal's days per stage and stage regression count."""
    return Models.open(spark, source).deal_stage_durations


def account_last_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each account's manually maintained last activity date with the date derived from its deals."""
    accounts = warehouse.refresh_account_activity(
        Models.open(spark, source), Store.temporary(spark)
    )
    return accounts.select(
        "account_id", "stored_activity_date", "last_activity_date", "is_changed"
    )


def dim_account(spark: SparkSession, source: Source) -> DataFrame:
    """Build the client dimension."""
    return _publish_model(spark, source, "dim_account")


def dim_user(spark: SparkSession, source: Source) -> DataFrame:
    """Build the agent dimension."""
    return _publish_model(spark, source, "dim_user")


def dim_product(spark: SparkSession, source: Source) -> DataFrame:
    """Build the product dimension."""
    return _publish_model(spark, source, "dim_product")


def dim_date(spark: SparkSession, source: Source) -> DataFrame:
    """Build the date dimension and return it with the number of deals created on each date."""
    models = Models.open(spark, source)
    return star.deals_per_day(
        _publish_model(spark, models, "dim_date"), models.stg_opportunities
    )


def fact_opportunities(spark: SparkSession, source: Source) -> DataFrame:
    """Build the deal fact table, enriched with agent, client and child record metrics."""
    return _publish_model(spark, source, "fact_opportunities")


def fact_line_items(spark: SparkSession, source: Source) -> DataFrame:
    """Build the line item fact table."""
    return _publish_model(spark, source, "fact_line_items")


def fact_stage_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build the stage history fact table."""
    return _publish_model(spark, source, "fact_stage_history")


def latest_predictions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest logged prediction for each deal."""
    return Models.open(spark, source).latest_predictions


def fact_opportunities_scored(spark: SparkSession, source: Source) -> DataFrame:
    """Build the reporting table that joins the deal fact table to each deal's latest prediction."""
    return _publish_model(spark, source, "fact_opportunities_scored")


def deal_features(spark: SparkSession, source: Source) -> DataFrame:
    """Build the feature table with the split, label and 34 features for every deal."""
    return _publish_model(spark, source, "deal_features")


def deal_features_lenient(spark: SparkSession, source: Source) -> DataFrame:
    """Build the feature table, matching regions, deal types and specialists case-insensitively by code or name."""
    models = Models.open(spark, source)
    return models.under(replace(models.settings, lenient_matching=True)).deal_features


def silver_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Run data quality checks on the staging and aggregate models."""
    return run_checks(quality.SILVER_CHECKS, Models.open(spark, source).get)


def gold_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Run data quality checks on the star schema, including fact-to-dimension referential integrity."""
    return run_checks(quality.GOLD_CHECKS, Models.open(spark, source).get)


def feature_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Run data quality checks on the feature table's keys, codes and value ranges."""
    return run_checks(quality.FEATURE_CHECKS, Models.open(spark, source).get)


def orphan_rows(spark: SparkSession, source: Source) -> DataFrame:
    """List fact rows with unmatched foreign keys so they can be fixed in the source system."""
    return quality.orphan_rows(Models.open(spark, source))


def _publish_model(spark: SparkSession, source: Source, model: str) -> DataFrame:
    return warehouse.publish(Models.open(spark, source), Store.temporary(spark), model)
