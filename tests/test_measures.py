"""Tests for the null handling and filter semantics of measures."""

from __future__ import annotations

import pytest

from dealscope import Models
from dealscope.operators.frames import create_literal_df
from dealscope.plans import measures, semantic
from dealscope.queries.statements import statement


@pytest.fixture
def deals(spark):
    columns = [
        "division",
        "is_open",
        "is_won",
        "probability_band",
        "win_probability",
        "amount",
    ]
    return create_literal_df(
        spark,
        columns,
        [
            ("A", 1, None, "HIGH", 0.8, 100.0),
            ("A", 1, None, "LOW", 0.2, 10.0),
            ("A", 0, 1, None, None, 41.0),
            ("B", 0, 0, "HIGH", 0.9, 7.0),
        ],
    )


def table(df) -> set[tuple]:
    return set(map(tuple, df.collect()))


def test_measure_is_null_when_no_rows_match(deals):
    result_df = measures.evaluate_measures(
        deals, ["open_deals", "open_value", "win_rate", "coverage"], ["division"]
    )
    assert table(result_df) == {
        ("A", 2, 110.0, 1.0, 2.0),
        ("B", None, None, None, None),
    }


def test_measure_filter_overrides_grouping(deals):
    result_df = measures.evaluate_measures(
        deals, ["open_value", "high_value"], ["probability_band"]
    )
    assert table(result_df) == {
        ("HIGH", 100.0, 100.0),
        ("LOW", 10.0, 100.0),
        (None, None, 100.0),
    }


def test_measure_filter_overrides_only_slicer_on_same_column(deals):
    names = ["open_value", "high_value"]
    assert table(
        measures.evaluate_measures(deals, names, slicers={"probability_band": ["LOW"]})
    ) == {(10.0, 100.0)}
    assert table(
        measures.evaluate_measures(
            deals, names, slicers={"probability_band": ["LOW"], "division": ["B"]}
        )
    ) == {(None, None)}


def test_numerator_and_denominator_override_filters_independently(deals):
    assert table(measures.evaluate_measures(deals, ["coverage"], ["is_open"])) == {
        (0, 2.0),
        (1, None),
    }


def test_prior_year_value_is_null_when_previous_year_is_missing(spark):
    yearly_rates_df = create_literal_df(
        spark,
        ["division", "year", "rate"],
        [("A", 2020, 0.5), ("A", 2021, None), ("A", 2022, None), ("A", 2024, 0.25)],
    )
    result_df = measures.with_prior_year(yearly_rates_df, "rate", "division").select(
        "year", "prior_year_rate", "yoy_change"
    )
    assert table(result_df) == {
        (2020, None, 0.5),
        (2021, 0.5, -0.5),
        (2022, None, None),
        (2024, None, 0.25),
    }


def test_prior_year_measures_support_any_dimension_and_slicer(models_of):
    outcomes = {
        ("A", "2022-03-05"): [1, 0],
        ("A", "2023-03-09"): [1, 1, 1, 0],
        ("B", "2022-07-01"): [1],
    }
    models = models_of(
        crm_accounts=[
            {"account_id": "A", "industry": "Art"},
            {"account_id": "B", "industry": "Beer"},
        ],
        crm_opportunities=[
            {
                "opportunity_id": f"{day}{i}",
                "account_id": account_id,
                "created_date": day,
                "is_won": is_won,
            }
            | {"fiscal_year": int(day[:4])}
            for (account_id, day), win_flags in outcomes.items()
            for i, is_won in enumerate(win_flags)
        ],
    )
    models.stored("fact_opportunities_scored")

    def evaluate_win_rates(group_by, **slicers):
        names = ["win_rate", "prior_year_win_rate", "win_rate_yoy_change"]
        return table(semantic.measure(models, "deals", names, group_by, slicers))

    expected_2023 = {("ART", 0.75, 0.5, 0.25), ("BEER", None, 1.0, -1.0)}
    assert (
        evaluate_win_rates(["account_industry"], created_year=[2023]) == expected_2023
    )
    assert evaluate_win_rates(["account_industry"], fiscal_year=[2023]) == expected_2023
    assert evaluate_win_rates(
        ["created_year", "created_month"], account_industry=["ART"]
    ) == {
        (2022, 3, 0.5, None, 0.5),
        (2023, 3, 0.75, 0.5, 0.25),
        (2024, 3, None, 0.75, -0.75),
    }


def test_unknown_measure_error_includes_its_name(spark, small):
    with pytest.raises(ValueError, match="no such measure: luck"):
        semantic.measure(Models.open(spark, small), "deals", ["open_value", "luck"])
