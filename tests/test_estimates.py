"""Tests that approximate reports stay within their error bounds."""

from __future__ import annotations

import pytest

from dealscope.queries import learning, reports
from dealscope.queries.statements import statement
from tests.support import index_rows_by_key, collect_rows, run_duckdb_sql


@pytest.fixture(params=["medium", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_estimates_quantile(
    estimate: float, quantile: float, values: list[float]
) -> None:
    assert (
        sum(value < estimate for value in values) <= (quantile + 0.01) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - 0.01) * len(values) - 1
    )


def test_feature_quartiles(spark, folder):
    deals = collect_rows(run_duckdb_sql(statement("deal_features"), folder))
    quartiles = index_rows_by_key(
        learning.feature_quartiles_approx(spark, folder), "feature", "outcome"
    )
    assert len(quartiles) == 64
    for (feature, outcome), stats in quartiles.items():
        label = {"Lost": 0, "Won": 1}[outcome]
        values = [
            round(d[feature], 8)
            for d in deals
            if d["target_is_won"] == label and d[feature] is not None
        ]
        assert stats["value_count"] == len(values)
        assert (stats["min_value"], stats["max_value"]) == pytest.approx(
            (min(values), max(values)), abs=1e-8
        )
        for name, quantile in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert_estimates_quantile(round(stats[name], 8), quantile, values)


def test_deal_velocity(spark, folder):
    deals = collect_rows(run_duckdb_sql(statement("stg_opportunities"), folder))
    actual = index_rows_by_key(
        learning.deal_velocity_approx(spark, folder), "opportunity_id"
    )
    assert len(actual) == len(deals)
    closed_deals = [
        d
        for d in deals
        if d["is_won"] is not None and (d["total_days_in_funnel"] or 0) > 0
    ]
    for division, median in {
        (row["division"], row["median_days"]) for row in actual.values()
    }:
        days = [
            d["total_days_in_funnel"]
            for d in closed_deals
            if division is not None and d["division"] == division
        ]
        assert (median is None) == (not days)
        assert_estimates_quantile(median, 0.5, days)
    for row in actual.values():
        median = row["median_days"]
        days = row["total_days_in_funnel"]
        assert row["deal_velocity_score"] == (
            median / days if median and days else None
        )


def test_client_counts(spark, folder):
    key_columns = ("sliced_by", "division", "region")
    exact = index_rows_by_key(
        run_duckdb_sql(statement("client_counts"), folder), *key_columns
    )
    estimated = index_rows_by_key(
        reports.client_counts_approx(spark, folder), *key_columns
    )
    assert estimated.keys() == exact.keys()
    for key, expected in exact.items():
        assert estimated[key]["deals"] == expected["deals"]
        for column in ("all_clients", "open_clients", "at_risk_clients"):
            assert abs(estimated[key][column] - expected[column]) <= (
                max(0.05 * expected[column], 2) if expected[column] else 0
            )
