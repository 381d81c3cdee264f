"""Silver layer: one cleaned row per CRM record.

Exports contain exact duplicates, outdated or conflicting versions, and ids that differ only in case and
padding. Each model deduplicates by normalized id and then applies its cleaning rules. All strings are trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dealscope.functions import cleaning
from dealscope.functions.sql import literal, map_values
from dealscope.operators.frames import summarise
from dealscope.operators.ordering import first_per_key, sieved_first_per_key
from dealscope.settings import Settings
from dealscope.sources.schemas import VERSION_COLUMNS, column_types
from dealscope.vocabulary import CLOSED_STAGES, OPEN_STAGES

STAGE_ORDER = {
    **{stage: position for position, stage in enumerate(OPEN_STAGES, 1)},
    **dict.fromkeys(CLOSED_STAGES, len(OPEN_STAGES) + 1),
}


def with_record_id(raw_df: DataFrame, table: str) -> DataFrame:
    """Add ``record_id``, the normalized id used as the deduplication key."""
    columns = list(column_types(table))
    return raw_df.selectExpr(
        f"{cleaning.normalize_code(columns[0])} AS record_id", *columns
    )


def current_versions(
    raw_df: DataFrame, table: str, minimize_shuffle: bool = False
) -> DataFrame:
    """Return each record's raw row with the greatest version string, treating a null version as the latest.

    Ties are broken by the remaining columns in ascending order, so the result never depends on row order.
    ``minimize_shuffle`` gives the same result with extra scans, but shuffles little besides the duplicated records.
    """
    version_column = VERSION_COLUMNS[table]
    tiebreakers = [column for column in column_types(table) if column != version_column]
    deduplicate = sieved_first_per_key if minimize_shuffle else first_per_key
    return deduplicate(
        with_record_id(raw_df, table),
        ["record_id"],
        [f"{version_column} DESC NULLS FIRST", *tiebreakers],
    )


def current_versions_streaming(raw_df: DataFrame, table: str) -> DataFrame:
    """Select the same rows as :func:`current_versions` using an aggregation that supports stateful streaming."""
    version_column = VERSION_COLUMNS[table]
    columns = list(column_types(table))
    # Complementing the hex digits and appending a higher terminator ('G') reverses the string's sort order.
    descending_key = f"translate(hex({version_column}), '0123456789ABCDEF', 'FEDCBA9876543210') || 'G'"
    latest_df = summarise(
        with_record_id(raw_df, table),
        "record_id",
        best=f"min(struct({descending_key} AS _age, {', '.join(columns)}))",
    )
    return latest_df.select("record_id", *(f"best.{column}" for column in columns))


def accounts(versions: DataFrame, settings: Settings) -> DataFrame:
    """Clean accounts (client companies)."""
    return _apply_cleaning_rules(
        versions,
        **_uppercase_rules(
            "industry", "country", "region", "annual_revenue_band", "account_type"
        ),
        **_date_rules("created_date", "last_activity_date"),
        **_fill_default_rules(
            settings, "account_tier", "number_of_employees", "is_active"
        ),
    )


def contacts(versions: DataFrame, settings: Settings) -> DataFrame:
    """Clean contacts (people at client companies)."""
    return _apply_cleaning_rules(
        versions,
        **_uppercase_rules("account_id", "department"),
        **_lowercase_rules("email"),
        **_date_rules("created_date"),
        **_fill_default_rules(
            settings, "is_primary_contact", "is_decision_maker", "is_active"
        ),
    )


def users(versions: DataFrame, settings: Settings) -> DataFrame:
    """Clean users (the agents who own deals)."""
    return _apply_cleaning_rules(
        versions,
        **_uppercase_rules("division", "region", "manager_id"),
        **_lowercase_rules("email"),
        **_date_rules("hire_date"),
        **_fill_default_rules(
            settings, "seniority_level", "is_active", "target_deals_per_year"
        ),
    )


def opportunities(versions: DataFrame, settings: Settings) -> DataFrame:
    """Clean deals and add days in funnel and days overdue. ``is_won`` is the label and is never imputed."""
    return _apply_cleaning_rules(
        versions,
        **_uppercase_rules(
            "account_id", "primary_contact_id", "owner_user_id", "region"
        ),
        **_date_rules("created_date", "expected_close_date", "close_date_actual"),
        **_fill_default_rules(settings, "discount_pct", "is_renewal", "is_open"),
        division=cleaning.normalize_division("division"),
    ).selectExpr(
        "*",
        f"datediff(coalesce(close_date_actual, {settings.today}), created_date) AS total_days_in_funnel",
        f"datediff({settings.today}, expected_close_date) AS days_overdue",
    )


def line_items(versions: DataFrame, settings: Settings) -> DataFrame:
    """Clean deal line items. Amounts are kept as exported, not recomputed."""
    return _apply_cleaning_rules(
        versions,
        **_uppercase_rules("opportunity_id", "product_id"),
        **_lowercase_rules("unit_type"),
        **_date_rules("created_date"),
        **_fill_default_rules(settings, "is_negotiated"),
    )


def stage_history(versions: DataFrame, settings: Settings) -> DataFrame:
    """Clean stage changes. A null duration is computed up to the exit date, or to today if there is none."""
    entered_date = cleaning.parse_date("stage_entered_date")
    exited_date = cleaning.parse_date("stage_exited_date")
    return _apply_cleaning_rules(
        versions,
        **_uppercase_rules("opportunity_id", "changed_by_user_id"),
        **_date_rules("stage_entered_date", "stage_exited_date"),
        **_fill_default_rules(settings, "is_regression"),
        days_in_stage=f"coalesce(days_in_stage, datediff(coalesce({exited_date}, {settings.today}), {entered_date}))",
    ).selectExpr("*", f"{map_values('to_stage', STAGE_ORDER, 0)} AS stage_order")


def activities(versions: DataFrame, settings: Settings) -> DataFrame:
    """Clean activities (emails, calls and meetings). An outcome can be flagged as both positive and negative."""
    return _apply_cleaning_rules(
        versions,
        **_uppercase_rules("opportunity_id", "user_id"),
        **_date_rules("activity_date"),
        **_fill_default_rules(settings, "is_outbound", "days_since_deal_created"),
        duration_minutes=cleaning.whole_number("duration_minutes"),
    ).selectExpr(
        "*",
        "IF(outcome ILIKE '%positive%', 1, 0) AS is_positive_outcome",
        "IF(outcome ILIKE '%negative%', 1, 0) AS is_negative_outcome",
    )


def contracts(versions: DataFrame, settings: Settings) -> DataFrame:
    """Clean contracts. A deal may have several."""
    return _apply_cleaning_rules(
        versions,
        **_uppercase_rules("opportunity_id", "account_id", "contract_status"),
        **_date_rules("contract_start_date", "contract_end_date", "signed_date"),
        **_fill_default_rules(
            settings,
            "contract_duration_months",
            "has_royalty_clause",
            "number_of_revisions",
        ),
    )


def products(versions: DataFrame, settings: Settings) -> DataFrame:
    """Clean products (the service catalogue)."""
    return _apply_cleaning_rules(
        versions,
        **_lowercase_rules("unit_type"),
        **_date_rules("created_date"),
        **_fill_default_rules(settings, "is_active"),
        division=cleaning.normalize_division("division"),
    ).withColumnRenamed("created_date", "catalogue_added_date")


def _apply_cleaning_rules(versions: DataFrame, **rules: str) -> DataFrame:
    """Apply ``rules`` to the output of :func:`current_versions`, and trim string columns that have no rule."""
    _, (id_column, _), *value_dtypes = versions.dtypes
    default_rules = {
        name: f"trim({name})" if dtype == "string" else name
        for name, dtype in value_dtypes
    }
    return versions.selectExpr(
        f"record_id AS {id_column}",
        *(f"{expr} AS {name}" for name, expr in (default_rules | rules).items()),
    )


def _uppercase_rules(*columns: str) -> dict[str, str]:
    return {column: cleaning.normalize_code(column) for column in columns}


def _lowercase_rules(*columns: str) -> dict[str, str]:
    return {column: f"lower(trim({column}))" for column in columns}


def _date_rules(*columns: str) -> dict[str, str]:
    return {column: cleaning.parse_date(column) for column in columns}


def _fill_default_rules(settings: Settings, *columns: str) -> dict[str, str]:
    return {
        column: f"coalesce({column}, {literal(getattr(settings.defaults, column))})"
        for column in columns
    }
