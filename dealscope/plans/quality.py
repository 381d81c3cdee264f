"""Data quality checks for each layer, and audits that identify rows needing repair."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from dealscope.functions import cleaning
from dealscope.functions.sql import literal
from dealscope.operators.checks import (
    Check,
    accepted_range,
    accepted_values,
    not_null,
    relationships,
    unique,
)
from dealscope.operators.frames import create_literal_df, union_by_name, summarise
from dealscope.operators.joins import lookup_join
from dealscope.plans.models import Models
from dealscope.vocabulary import BANDS

FLAG_VALUES = (0, 1)
TIERS = (1, 2, 3)


def _keys(model: str, *columns: str) -> list[Check]:
    return [check(model, column) for column in columns for check in (unique, not_null)]


def _foreign_key_checks(
    model: str, column: str, parent: str, parent_column: str | None = None
) -> list[Check]:
    return [
        not_null(model, column),
        relationships(model, column, parent, parent_column or column),
    ]


SILVER_CHECKS = (
    *_keys("stg_accounts", "account_id"),
    *_keys("stg_contacts", "contact_id"),
    *_keys("stg_users", "user_id"),
    *_keys("stg_opportunities", "opportunity_id"),
    *_keys("stg_line_items", "line_item_id"),
    *_keys("stg_stage_history", "stage_history_id"),
    *_keys("stg_activities", "activity_id"),
    *_keys("stg_contracts", "contract_id"),
    *_keys("stg_products", "product_id"),
    *_keys("agent_performance", "agent_id"),
    *_keys("client_deal_history", "account_id"),
    *_keys("deal_activity_summary", "opportunity_id"),
    *_keys("deal_line_item_summary", "opportunity_id"),
    accepted_values("stg_accounts", "account_tier", TIERS),
    accepted_values("stg_users", "seniority_level", range(1, 6)),
    accepted_values("stg_opportunities", "is_won", FLAG_VALUES),
)

GOLD_CHECKS = (
    *_keys("dim_account", "account_sk", "account_id"),
    *_keys("dim_user", "user_sk", "user_id"),
    *_keys("dim_product", "product_sk", "product_id"),
    *_keys("dim_date", "date_sk", "date_day"),
    *_keys("fact_opportunities", "opportunity_sk", "opportunity_id"),
    *_keys("fact_opportunities_scored", "opportunity_sk", "opportunity_id"),
    *_keys("fact_line_items", "line_item_sk", "line_item_id"),
    *_keys("fact_stage_history", "stage_history_sk", "stage_history_id"),
    *_foreign_key_checks("fact_opportunities", "account_sk", "dim_account"),
    *_foreign_key_checks("fact_opportunities", "user_sk", "dim_user"),
    *_foreign_key_checks(
        "fact_opportunities", "created_date_sk", "dim_date", "date_sk"
    ),
    *_foreign_key_checks("fact_line_items", "opportunity_sk", "fact_opportunities"),
    *_foreign_key_checks("fact_line_items", "product_sk", "dim_product"),
    *_foreign_key_checks("fact_stage_history", "opportunity_sk", "fact_opportunities"),
    not_null("fact_opportunities", "amount"),
    accepted_values("dim_account", "account_tier", TIERS),
    accepted_values("dim_product", "is_active", FLAG_VALUES),
    accepted_values("fact_opportunities", "is_won", FLAG_VALUES),
    accepted_values("fact_opportunities_scored", "probability_band", BANDS),
)

FEATURE_CHECKS = (
    *_keys("deal_features", "opportunity_id"),
    not_null("deal_features", "opportunity_sk"),
    accepted_values("deal_features", "ml_split", ("train", "test", "score")),
    accepted_values("deal_features", "target_is_won", FLAG_VALUES),
    accepted_values("deal_features", "discount_risk_score", range(5)),
    accepted_values("deal_features", "deal_type_encoded", range(-1, 4)),
    accepted_values("deal_features", "division_encoded", range(-1, 4)),
    accepted_values("deal_features", "region_encoded", range(-1, 5)),
    accepted_values("deal_features", "account_tier", TIERS),
    accepted_range("deal_features", "discount_pct", 0, 1),
    accepted_range("deal_features", "agent_trailing_12m_win_rate", 0, 1),
    accepted_range("deal_features", "agent_win_rate_this_division", 0, 1),
    accepted_range("deal_features", "client_win_rate", 0, 1),
    accepted_range("deal_features", "engagement_score", 0, 1),
    accepted_range("deal_features", "positive_activity_ratio", 0, 1),
)

ALL_CHECKS = SILVER_CHECKS + GOLD_CHECKS + FEATURE_CHECKS


def raw_key_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report what deduplication removes per raw table: exact duplicates, conflicting versions and id variants.

    Only ids and a 128-bit hash of the other columns are shuffled, never the long text columns.
    """
    digests_df = union_by_name(
        _row_digests(table_name, raw_df) for table_name, raw_df in tables.items()
    )
    distinct_rows_df = summarise(
        digests_df, "table_name", "raw_id", "high", "low", copies="count(*)"
    )
    record_stats_df = summarise(
        distinct_rows_df,
        "table_name",
        f"{cleaning.normalize_code('raw_id')} AS record_id",
        copies="sum(copies)",
        versions="count(*)",
        spellings="count(DISTINCT raw_id)",
        is_conflicting="min(high) < max(high) OR min(low) < max(low)",
    )
    table_stats_df = summarise(
        record_stats_df,
        "table_name",
        raw_rows="sum(copies)",
        distinct_rows="sum(versions)",
        raw_ids="sum(spellings)",
        cleaned_ids="count(*)",
        respelled_ids="count_if(spellings > 1)",
        conflicting_ids="count_if(is_conflicting)",
    )
    table_names_df = create_literal_df(
        digests_df.sparkSession,
        ["table_name"],
        ((table_name,) for table_name in tables),
    )
    return table_names_df.join(table_stats_df, "table_name", "left").fillna(0)


def orphan_rows(models: Models) -> DataFrame:
    """Return one row per fact row and foreign key that is ``missing`` (null) or ``unknown`` (no matching parent)."""
    deals_df = _with_parent_exists_flag(
        models.stg_opportunities, "account_id", models.stg_accounts, "account"
    )
    deals_df = _with_parent_exists_flag(
        deals_df, "owner_user_id", models.stg_users, "user"
    )
    deals_df = deals_df.selectExpr(
        "*", f"{models.settings.in_calendar('created_date')} AS has_date"
    )
    line_items_df = _with_parent_exists_flag(
        models.stg_line_items, "opportunity_id", models.stg_opportunities, "opportunity"
    )
    line_items_df = _with_parent_exists_flag(
        line_items_df, "product_id", models.stg_products, "product"
    )
    history_df = _with_parent_exists_flag(
        models.stg_stage_history,
        "opportunity_id",
        models.stg_opportunities,
        "opportunity",
    )
    deal_foreign_keys = {
        "account": "account_id",
        "user": "owner_user_id",
        "date": "created_date",
    }
    line_item_foreign_keys = {"opportunity": "opportunity_id", "product": "product_id"}
    return union_by_name(
        [
            _find_foreign_key_violations(
                deals_df, "fact_opportunities", "opportunity_id", deal_foreign_keys
            ),
            _find_foreign_key_violations(
                line_items_df, "fact_line_items", "line_item_id", line_item_foreign_keys
            ),
            _find_foreign_key_violations(
                history_df,
                "fact_stage_history",
                "stage_history_id",
                {"opportunity": "opportunity_id"},
            ),
        ]
    )


def _row_digests(table_name: str, raw_df: DataFrame) -> DataFrame:
    id_column, *value_columns = raw_df.columns
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(f"{column}, {column} IS NULL" for column in value_columns)
    return raw_df.selectExpr(
        f"{literal(table_name)} AS table_name",
        f"{id_column} AS raw_id",
        f"xxhash64(1, {hash_inputs}) AS high",
        f"xxhash64(2, {hash_inputs}) AS low",
    )


def _with_parent_exists_flag(
    df: DataFrame, foreign_key: str, parent_df: DataFrame, relationship: str
) -> DataFrame:
    """Add ``has_<relationship>``: true if ``foreign_key`` is in the first column of ``parent_df``, otherwise null."""
    return lookup_join(
        df,
        parent_df.selectExpr(
            f"{parent_df.columns[0]} AS {foreign_key}", f"true AS has_{relationship}"
        ),
        foreign_key,
    )


def _find_foreign_key_violations(
    df: DataFrame, model: str, id_column: str, foreign_keys: Mapping[str, str]
) -> DataFrame:
    stack_args = ", ".join(
        f"{literal(name)}, string({column}), has_{name}"
        for name, column in foreign_keys.items()
    )
    return (
        df.selectExpr(
            f"{id_column} AS row_id",
            f"stack({len(foreign_keys)}, {stack_args}) AS (link, link_value, is_found)",
        )
        .filter("is_found IS NOT TRUE")
        .selectExpr(
            f"{literal(model)} AS model",
            "row_id",
            "link",
            "link_value",
            "IF(link_value IS NULL, 'missing', 'unknown') AS reason",
        )
    )
