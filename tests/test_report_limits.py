"""Boundary tests for reports, with hand-calculated expected rows. The as-of date is 2024-12-31."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from dealscope.queries import learning, reports, warehouse

TODAY = date(2024, 12, 31)


def make_deal(key: object, **fields: object) -> dict:
    return {"opportunity_id": str(key), **fields}


def score(
    key: object,
    probability: float,
    band: str | None = None,
    day: date = TODAY,
    hour: int = 6,
) -> dict:
    metadata = {
        "prediction_date": day,
        "model_version": "v1",
        "scored_at": datetime(*day.timetuple()[:3], hour),
    }
    return make_deal(
        key, win_probability=probability, probability_band=band, **metadata
    )


def make_owner_deals(
    owner_id: str, won_count: int, lost_count: int, open_count: int = 0
) -> list[dict]:
    states = (
        [{"is_won": 1}] * won_count
        + [{"is_won": 0}] * lost_count
        + [{"is_open": 1}] * open_count
    )
    return [
        make_deal(f"{owner_id}{i}", owner_user_id=owner_id, **state)
        for i, state in enumerate(states)
    ]


def collect_row_set(df, *columns: str) -> set[tuple]:
    return set(map(tuple, df.select(*columns).collect()))


def test_boundary_probability_is_amber_and_not_classified_as_likely(spark, models_of):
    cases = {
        "A": (10.0, 0.349999),
        "B": (20.0, 0.35),
        "C": (30.0, 0.600001),
        "D": (40.0, 0.6),
        "E": (50.0, 0.61),
    }
    models = models_of(
        crm_opportunities=[
            make_deal(key, is_open=1, amount=amount)
            for key, (amount, _) in cases.items()
        ]
        + [make_deal("F", is_open=1)],
        ml_predictions=[
            score(key, probability) for key, (_, probability) in cases.items()
        ],
    )
    assert collect_row_set(
        reports.deal_quadrants(spark, models),
        "opportunity_id",
        "median_amount",
        "quadrant",
    ) == {
        ("A", 30, "Consider Dropping"),
        ("B", 30, "Consider Dropping"),
        ("C", 30, "Quick Wins"),
        ("D", 30, "Rescue These"),
        ("E", 30, "Close Now"),
        ("F", 30, None),
    }
    assert collect_row_set(
        reports.deal_briefing(spark, models), "opportunity_id", "gauge_colour"
    ) == {
        ("A", "red"),
        ("B", "amber"),
        ("C", "green"),
        ("D", "amber"),
        ("E", "green"),
        ("F", None),
    }


def test_agents_are_overloaded_above_thirty_deals_and_ranked_from_five_wins(
    spark, models_of
):
    models = models_of(
        crm_users=[{"user_id": key} for key in "ABCDEF"],
        crm_opportunities=[
            *make_owner_deals("A", 6, 4, 30),
            *make_owner_deals("B", 9, 6, 31),
            *make_owner_deals("C", 5, 0, 30),
            *make_owner_deals("D", 4, 0, 31),
            *make_owner_deals("E", 7, 13),
            *make_owner_deals("F", 0, 0, 31),
        ],
    )
    assert collect_row_set(
        reports.agent_workload(spark, models),
        "user_id",
        "open_deals",
        "is_overloaded",
        "quadrant",
    ) == {
        ("A", 30, False, "Needs coaching"),
        ("B", 31, True, "Urgent intervention"),
        ("C", 30, False, "Star performers"),
        ("D", 31, True, "At risk of burnout"),
        ("E", None, False, "Needs coaching"),
        ("F", 31, True, None),
    }
    assert collect_row_set(
        reports.agent_ranking(spark, models),
        "user_id",
        "win_rate",
        "win_rate_rank",
        "colour",
    ) == {
        ("C", 1.0, 1, "green"),
        ("A", 0.6, 2, "amber"),
        ("B", 0.6, 2, "amber"),
        ("E", 0.35, 4, "amber"),
    }


def test_clients_are_silent_after_sixty_days_and_at_risk_after_ninety(spark, models_of):
    inactive_days = (60, 61, 89, 90, 91)
    models = models_of(
        crm_opportunities=[
            make_deal(days, account_id=str(days), is_open=1)
            for days in (*inactive_days, "NEVER", "UNDATED")
        ],
        crm_activities=[make_deal("UNDATED", activity_id="U")]
        + [
            make_deal(
                days, activity_id=str(days), activity_date=str(TODAY - timedelta(days))
            )
            for days in inactive_days
        ],
    )
    assert collect_row_set(
        reports.silent_clients(spark, models),
        "account_id",
        "max_days_silent",
        "is_at_risk",
    ) == {
        ("61", 61, False),
        ("89", 89, False),
        ("90", 90, False),
        ("91", 91, True),
        ("UNDATED", 999, True),
    }
    assert (
        reports.client_kpis(spark, models).first().at_risk_clients == 3
    ), "the headline counts from day ninety"


def test_top_clients_breaks_tie_at_cutoff_by_lowest_account_id(spark, models_of):
    amounts = {f"{rank:02}": 1000.0 - rank for rank in range(1, 20)} | {
        "X": 5.0,
        "Y": 5.004,
        "UNKNOWN": 9999.0,
    }
    models = models_of(
        crm_accounts=[{"account_id": key} for key in amounts if key != "UNKNOWN"],
        crm_opportunities=[
            make_deal(key, account_id=key, is_won=1, amount=amount)
            for key, amount in amounts.items()
        ],
    )
    expected = {(f"{rank:02}", rank) for rank in range(1, 20)} | {("X", 20)}
    assert (
        collect_row_set(reports.top_clients(spark, models), "account_id", "position")
        == expected
    )


def test_point_in_time_features_exclude_events_on_entry_date(spark, models_of):
    outcomes = {"2023-06-14": 0, "2023-06-15": 1, "2024-06-14": 0, "2024-06-15": 1}
    foreign_keys = {"owner_user_id": "U", "account_id": "A"}
    stage_changes = [
        ("Negotiation", "2024-06-15", 1),
        ("Negotiation", "2024-08-01", 0),
        ("Lead", "2024-06-14", 1),
    ]
    activities = {
        "2024-05-31": "positive",
        "2024-06-01": "",
        "2024-06-13": "",
        "2024-06-14": "",
        "2024-06-15": "positive",
    }
    models = models_of(
        crm_opportunities=[make_deal("D", created_date="2024-06-05", **foreign_keys)]
        + [
            make_deal(day, close_date_actual=day, is_won=is_won, **foreign_keys)
            for day, is_won in outcomes.items()
        ],
        crm_stage_history=[
            make_deal(
                "D",
                stage_history_id=day,
                to_stage=stage,
                stage_entered_date=day,
                is_regression=is_regression,
            )
            for stage, day, is_regression in stage_changes
        ],
        crm_activities=[
            make_deal("D", activity_id=day, activity_date=day, outcome=outcome)
            for day, outcome in activities.items()
        ],
    )
    assert learning.negotiation_entry_features(spark, models).collect() == [
        ("D", date(2024, 6, 15), None, None, 10, 4, 0.25, 0.75, 1, 1, 0.5, 3, 1 / 3, 1)
    ]


def test_waterfall_and_coverage(spark, models_of):
    open_deals = {
        "A": (40.0, "HIGH"),
        "B": (80.0, "LOW"),
        "C": (82.0, "MED"),
        "D": (38.0, "HIGH"),
    }
    models = models_of(
        crm_users=[{"user_id": key, "division": key.lower()} for key in open_deals],
        crm_opportunities=[make_deal("UNSCORED", is_open=1, amount=1.0)]
        + [
            make_deal(key, owner_user_id=key, is_open=1, amount=amount)
            for key, (amount, _) in open_deals.items()
        ]
        + [
            make_deal(f"WON {key}", owner_user_id=key, is_won=1, amount=10.0)
            for key in open_deals
        ],
        ml_predictions=[score(key, 0.5, band) for key, (_, band) in open_deals.items()],
    )
    assert sorted(reports.band_waterfall(spark, models).collect()) == [
        (1, "HIGH", 2, 78, 78),
        (2, "MEDIUM", None, None, 78),
        (3, "LOW", 1, 80, 158),
        (4, "OTHER", 2, 83, 241),
        (5, "WEIGHTED", 4, 120, None),
    ]
    columns = (
        "is_total",
        "agent_division",
        "open_value",
        "coverage",
        "coverage_colour",
    )
    assert collect_row_set(reports.forecast_by_division(spark, models), *columns) == {
        (False, "A", 40, 2, "amber"),
        (False, "B", 80, 4, "amber"),
        (False, "C", 82, 4.1, "green"),
        (False, "D", 38, 1.9, "red"),
        (False, None, 1, None, None),
        (True, None, 241, 3, "amber"),
    }


def test_forecast_history_deduplicates_same_day_predictions(spark, models_of):
    yesterday = TODAY - timedelta(1)
    models = models_of(
        crm_opportunities=[
            make_deal("W", amount=100.0, is_won=1),
            make_deal("O", amount=8.0),
        ],
        ml_predictions=[
            score("W", 0.1, day=yesterday),
            score("W", 0.5, day=yesterday, hour=7),
            score("O", 0.25, day=yesterday),
            score("O", 0.75),
            score("DELETED", 0.9),
        ],
    )
    assert sorted(learning.forecast_history(spark, models).collect()) == [
        (yesterday, 2, 108, 52, 100, None, 8),
        (TODAY, 1, 8, 6, None, None, 8),
    ]


def test_orphan_rows_flags_null_or_unmatched_keys_with_inclusive_calendar_bounds(
    spark, models_of
):
    foreign_keys = {"account_id": " a", "owner_user_id": "u"}
    boundary_dates = ("2014-12-31", "2015-01-01", "2025-12-31", "2026-01-01")
    models = models_of(
        crm_accounts=[{"account_id": "A"}],
        crm_users=[{"user_id": "U"}],
        crm_opportunities=[make_deal("D", account_id="gone", created_date="TBD")]
        + [make_deal(day, created_date=day, **foreign_keys) for day in boundary_dates],
        crm_line_items=[make_deal("d", line_item_id="L", product_id="p")],
        crm_stage_history=[{"stage_history_id": "S"}],
    )
    assert collect_row_set(
        warehouse.orphan_rows(spark, models), "row_id", "link", "link_value", "reason"
    ) == {
        ("2014-12-31", "date", "2014-12-31", "unknown"),
        ("2026-01-01", "date", "2026-01-01", "unknown"),
        ("D", "account", "GONE", "unknown"),
        ("D", "user", None, "missing"),
        ("D", "date", None, "missing"),
        ("L", "product", "P", "unknown"),
        ("S", "opportunity", None, "missing"),
    }


def test_probability_on_calibration_bin_edge_falls_in_upper_bin(spark, models_of):
    models = models_of(
        crm_opportunities=[
            make_deal("A", is_won=1, amount=10.0, probability_manual=100),
            make_deal("B", is_won=0, amount=10.0, probability_manual=70),
            make_deal("UNGUESSED", is_won=1, probability_manual=101),
        ],
        ml_predictions=[score("A", 0.3), score("B", 0.299999), score("UNGUESSED", 0.5)],
    )
    assert collect_row_set(
        learning.probability_calibration(spark, models),
        "source",
        "bin",
        "deals",
        "won_value",
    ) == {
        ("model", 3, 1, 10),
        ("model", 2, 1, None),
        ("model", None, 2, 10),
        ("owner", 9, 1, 10),
        ("owner", 7, 1, None),
        ("owner", None, 2, 10),
    }


def test_feature_drift_is_kolmogorov_smirnov_statistic(spark, models_of):
    training = [
        make_deal(i, is_won=1, fiscal_year=2020, discount_pct=pct)
        for i, pct in enumerate([0.0, 10.0, 10.0, 20.0])
    ]
    scoring = [
        make_deal(pct, is_open=1, discount_pct=pct, amount=1.0) for pct in (10.0, 30.0)
    ]
    drift_df = learning.feature_drift(
        spark, models_of(crm_opportunities=training + scoring)
    )
    drift_by_feature = {row[0]: row[1:] for row in drift_df.collect()}
    assert len(drift_by_feature) == 32
    assert drift_by_feature["discount_pct"] == pytest.approx(
        (4, 2, 0, 0, 0.1, 0.2, 0.5)
    )
    assert drift_by_feature["is_renewal"] == (4, 2, 0, 0, 0, 0, 0)
    assert drift_by_feature["total_days_in_funnel"] == (0, 0, 4, 2, None, None, None)


def test_feature_drift_returns_one_row_per_feature_for_empty_input(spark, empty):
    assert [row[1:] for row in learning.feature_drift(spark, empty).collect()] == [
        (0, 0, 0, 0, None, None, None)
    ] * 32
