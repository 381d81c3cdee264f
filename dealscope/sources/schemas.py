"""Declared schemas of the input tables. The CRM exports keep dates as strings, since many are malformed."""

from __future__ import annotations

SCHEMAS = {
    "crm_accounts": """
        account_id string, account_name string, industry string, country string, region string,
        annual_revenue_band string, account_type string, account_tier int, number_of_employees int,
        is_active int, created_date string, last_activity_date string""",
    "crm_contacts": """
        contact_id string, account_id string, first_name string, last_name string, email string,
        job_title string, department string, is_primary_contact int, is_decision_maker int,
        created_date string, is_active int""",
    "crm_users": """
        user_id string, first_name string, last_name string, email string, role string, division string,
        region string, seniority_level int, hire_date string, is_active int, manager_id string,
        target_deals_per_year int""",
    "crm_opportunities": """
        opportunity_id string, opportunity_name string, account_id string, primary_contact_id string,
        owner_user_id string, division string, region string, deal_type string, lead_source string,
        stage string, amount double, discount_pct double, probability_manual int, created_date string,
        expected_close_date string, close_date_actual string, is_won int, lost_reason string,
        is_renewal int, fiscal_year int, fiscal_quarter string, is_open int""",
    "crm_line_items": """
        line_item_id string, opportunity_id string, product_id string, line_item_name string,
        line_item_type string, unit_type string, unit_price double, quantity int, gross_amount double,
        discount_applied_pct double, net_amount double, is_negotiated int, created_date string""",
    "crm_stage_history": """
        stage_history_id string, opportunity_id string, from_stage string, to_stage string,
        stage_entered_date string, stage_exited_date string, days_in_stage int,
        changed_by_user_id string, is_regression int""",
    "crm_activities": """
        activity_id string, opportunity_id string, user_id string, activity_type string, subject string,
        activity_date string, duration_minutes string, outcome string, is_outbound int,
        days_since_deal_created int""",
    "crm_contracts": """
        contract_id string, opportunity_id string, account_id string, contract_start_date string,
        contract_end_date string, contract_duration_months int, contract_value double,
        payment_terms string, signed_date string, contract_status string, has_royalty_clause int,
        royalty_pct double, royalty_threshold_usd double, number_of_revisions int""",
    "crm_products": """
        product_id string, product_name string, product_category string, division string,
        standard_unit_price double, unit_type string, price_range_low double, price_range_high double,
        is_active int, created_date string""",
    "ml_predictions": """
        opportunity_id string, prediction_date date, model_version string, win_probability double,
        win_predicted boolean, probability_band string, top_positive_factors string,
        top_negative_factors string, scored_at timestamp_ntz""",
    "llm_responses": """
        request_id bigint, opportunity_id string, requested_at timestamp_ntz, model_name string,
        response_text string, error_text string""",
    "deal_embeddings": "opportunity_id string, embedding array<float>",
}

# The date column that orders record versions in each CRM export. An export's first column is the record ID.
VERSION_COLUMNS = {
    "crm_accounts": "created_date",
    "crm_contacts": "created_date",
    "crm_users": "hire_date",
    "crm_opportunities": "created_date",
    "crm_line_items": "created_date",
    "crm_stage_history": "stage_entered_date",
    "crm_activities": "activity_date",
    "crm_contracts": "signed_date",
    "crm_products": "created_date",
}

CRM_TABLES = tuple(VERSION_COLUMNS)


def is_free_text(table: str, column: str, loaded_type: str) -> bool:
    """Return whether a column holds free text, as opposed to numbers or dates stored as strings."""
    declared_type = column_types(table).get(column) if table in SCHEMAS else None
    return (declared_type or loaded_type) == "string" and {
        "date",
        "minutes",
    }.isdisjoint(column.split("_"))


def column_types(table: str) -> dict[str, str]:
    """Map a table's column names to their SQL types, in schema order."""
    return dict(field.split() for field in SCHEMAS[table].split(","))
