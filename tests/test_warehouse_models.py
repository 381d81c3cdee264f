"""Tests for warehouse business rules, using datasets small enough to verify manually."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date

import pytest

from dealscope import Models, Settings
from dealscope.functions import cleaning, grading, keys
from dealscope.functions.sql import literal
from dealscope.operators.frames import create_literal_df
from dealscope.plans import quality
from dealscope.queries import learning, warehouse
from dealscope.settings import Defaults
from tests.support import index_rows_by_key, get_physical_plan, collect_rows


def evaluate_expression(spark, expression: str, values: list) -> list:
    input_df = create_literal_df(spark, ["x"], [(value,) for value in values])
    return [result for (result,) in input_df.selectExpr(expression).collect()]


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (
            cleaning.parse_date("x"),
            {" 2024-02-29 ": date(2024, 2, 29)}
            | dict.fromkeys(
                [
                    "2023-02-29",
                    "2024-13-01",
                    "2024-1-1",
                    "2024",
                    "0000-01-01",
                    "2024-01-01\n",
                    "",
                    None,
                ]
            ),
        ),
        (
            cleaning.whole_number("x"),
            {"4.0": 4, "2.5": 3, "-2.5": -3, " 10 ": 10, "0.49999999999999999999": 0}
            | dict.fromkeys(["1e3", "n/a", "2147483648", None]),
        ),
        (
            cleaning.normalize_division("x"),
            {
                " talentEDGE ": "TalentEdge",
                " xr ": "xr",
                "PulseMedia\t": "PulseMedia\t",
            },
        ),
        (
            keys.surrogate_key("x"),
            {"A": "7fc56270e7a70fa81a5935b72eacbe29", None: keys.MISSING_ID_KEY},
        ),
        (
            keys.in_quarter_end("x"),
            {
                date(2024, 3, 17): False,
                date(2024, 3, 18): True,
                date(2024, 3, 31): True,
                date(2024, 4, 30): False,
            },
        ),
        (
            grading.probability_band("x"),
            {0.7: "HIGH", 0.6999: "MEDIUM", 0.4: "MEDIUM", 0.3999: "LOW", None: None},
        ),
        (
            grading.traffic_light("x", grading.RATE_AMBER_RANGE),
            {0.34: "red", 0.35: "amber", 0.6: "amber", 0.61: "green"},
        ),
        (grading.grade("x", "<", (10, 20)), {9: 1, 10: 2, 20: 3, None: 3}),
    ],
    ids=[
        "day",
        "whole_number",
        "division",
        "surrogate_key",
        "quarter_end",
        "band",
        "traffic_light",
        "grade",
    ],
)
def test_column_function(spark, expression, expected):
    assert evaluate_expression(spark, expression, list(expected)) == list(
        expected.values()
    )


def test_literals_preserve_special_characters(spark):
    texts = [
        "it's",
        "back\\slash\\",
        "two\nlines",
        "100%",
        "'; --",
        "${spark.app.name}",
        "{braces}",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts
    assert evaluate_expression(spark, "x", texts) == texts


def test_deduplication_keeps_one_version_per_key(models_of):
    def make_account(account_id, created_date, name):
        return {
            "account_id": account_id,
            "created_date": created_date,
            "account_name": name,
        }

    rows = [
        *(
            make_account("newer", "2023-01-01", "old"),
            make_account(" NEWER", "2024-01-01", "new"),
        ),
        *(
            make_account("undated", "2024-01-01", "dated"),
            make_account("undated", None, "undated"),
        ),
        *(
            make_account("tied", "2024-01-01", "b"),
            make_account("tied", "2024-01-01", "a"),
        ),
        *(
            make_account("spelled", "2024-01-01", "a"),
            make_account(" Spelled", "2024-01-01", "smaller raw id"),
        ),
        *(
            make_account("blank", "2024-01-01", "a"),
            make_account("blank", "2024-01-01", None),
        ),
    ]
    for input_rows in (rows, rows[::-1] * 2):
        deduplicated = index_rows_by_key(
            models_of(crm_accounts=input_rows).stg_accounts, "account_id"
        )
        names = {key: row["account_name"] for key, row in deduplicated.items()}
        assert names == {
            "NEWER": "new",
            "UNDATED": "undated",
            "TIED": "a",
            "SPELLED": "smaller raw id",
            "BLANK": None,
        }


def test_defaults_and_as_of_date_come_from_settings(models_of):
    models = models_of(
        crm_accounts=[{"account_id": "A"}],
        crm_opportunities=[
            {
                "opportunity_id": "D",
                "created_date": "2024-12-01",
                "expected_close_date": "2025-01-05",
            }
        ],
    )
    reconfigured_models = models.under(
        Settings(as_of=date(2025, 1, 10), defaults=Defaults(account_tier=2))
    )
    actual = [
        (
            *m.stg_opportunities.select(
                "total_days_in_funnel", "days_overdue", "is_won"
            ).first(),
        )
        + (m.stg_accounts.first().account_tier,)
        for m in (models, reconfigured_models)
    ]
    assert actual == [(30, -5, None, 3), (40, 5, None, 2)]


def test_lookup_joins_do_not_drop_or_duplicate_deals(models_of):
    models = models_of(
        crm_opportunities=[{"opportunity_id": "D", "owner_user_id": "U", "is_open": 1}],
        crm_contracts=[
            {"contract_id": "1", "opportunity_id": "D", "number_of_revisions": 1},
            {"contract_id": "2", "opportunity_id": " d", "number_of_revisions": 4},
        ],
    )
    [fact] = collect_rows(models.fact_opportunities)
    assert fact["contract_revision_count"] == 4
    assert fact["account_sk"] == keys.MISSING_ID_KEY
    assert (
        fact["agent_seniority_level"],
        fact["client_is_new"],
        fact["days_since_last_activity"],
    ) == (2, 1, None)
    assert (
        fact["agent_current_open_deals"] == 0
    ), "an agent without a closed deal has no performance yet"


def test_client_totals_use_closed_deals_and_most_common_division_uses_all(models_of):
    deals = [{"opportunity_id": "0", "account_id": "A", "division": "X", "is_won": 1}]
    deals += [
        {"opportunity_id": key, "account_id": "A", "division": "Y", "is_open": 1}
        for key in "123"
    ]
    [history] = collect_rows(models_of(crm_opportunities=deals).client_deal_history)
    assert (
        history["total_deals_ever"],
        history["total_active_deals"],
        history["most_common_division"],
    ) == (1, 3, "Y")


def test_lenient_matching_recognises_category_names(models_of):
    deal = {
        "division": "TalentEdge",
        "region": "North America",
        "deal_type": "New Business",
    }
    strict_models = models_of(
        crm_opportunities=[{"opportunity_id": "D", "owner_user_id": "U", **deal}],
        crm_users=[{"user_id": "U", "division": "TalentEdge"}],
    )
    lenient_models = strict_models.under(
        replace(strict_models.settings, lenient_matching=True)
    )
    columns = ("is_vertical_specialist", "region_encoded", "deal_type_encoded")
    assert tuple(strict_models.deal_features.select(*columns).first()) == (0, -1, -1)
    assert tuple(lenient_models.deal_features.select(*columns).first()) == (1, 0, 0)


def test_deals_are_deduplicated_once_and_never_shuffled_by_division(
    spark, small, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    features_df = Models.open(spark, small).deal_features
    velocity_df = learning.deal_velocity_approx(spark, small)
    assert not [
        file for file in features_df.inputFiles() if "crm_opportunities" in file
    ]
    assert not re.search(
        r"Exchange hashpartitioning\([^)]*division",
        get_physical_plan(features_df) + get_physical_plan(velocity_df),
    )


def test_features_join_accounts_once_and_match_features_from_materialized_fact(
    spark, awkward
):
    direct_models = Models.open(spark, awkward)
    materialized_models = Models.open(spark, awkward)
    materialized_models.stored("fact_opportunities")
    assert "account_sk" not in get_physical_plan(direct_models.deal_features)
    expected = index_rows_by_key(materialized_models.deal_features, "opportunity_id")
    assert index_rows_by_key(direct_models.deal_features, "opportunity_id") == {
        key: pytest.approx(row) for key, row in expected.items()
    }


def test_all_checks_are_declared():
    assert [
        len(quality.SILVER_CHECKS),
        len(quality.GOLD_CHECKS),
        len(quality.FEATURE_CHECKS),
    ] == [29, 49, 16]
    assert (
        len({(check.model, check.column, check.rule) for check in quality.ALL_CHECKS})
        == 94
    )


def test_key_audit_lists_empty_tables(spark, empty):
    audit = index_rows_by_key(warehouse.raw_key_audit(spark, empty), "table_name")
    assert len(audit) == 9
    assert {count for row in audit.values() for count in list(row.values())[1:]} == {0}
