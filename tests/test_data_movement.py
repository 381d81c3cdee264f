"""Tests that shuffle and storage optimisations reduce data movement without changing results."""

from __future__ import annotations

import pytest

from dealscope.operators import checks, ordering
from dealscope.plans import star
from dealscope.plans.models import Models
from tests.support import assert_results_equal, get_physical_plan


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_prefiltered_deduplication_keeps_first_row_per_key_even_if_bitmap_is_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(ordering, "SIEVE_WORDS", words)
    df = spark.range(900).selectExpr(
        "IF(id % 50 = 0, NULL, string(id % 700)) AS key", "id % 7 + id DIV 800 AS age"
    )
    expected_df = ordering.first_per_key(df, ["key"], ["age DESC"])
    assert_results_equal(
        ordering.sieved_first_per_key(df, ["key"], ["age DESC"]), expected_df
    )


def test_stored_md5_keys_are_smaller_than_their_hex_strings(spark, store):
    table = store.table("gold", "keys")
    table.replace(
        spark.range(20_000, numPartitions=1).selectExpr("md5(string(id)) AS key")
    )
    assert table.newest().folder.size() < 20_000 * 22


def test_unique_check_distinguishes_hex_keys_from_text_with_same_bytes(spark):
    values = ["6a" * 16, "6a" * 16, "6A" * 16, "j" * 16, "z" * 32, "y" * 32, None]
    df = spark.createDataFrame([(value,) for value in values], "key string")
    assert (
        checks.run_checks([checks.unique("rows", "key")], lambda _: df)
        .first()
        .violations
        == 1
    )
    assert (
        checks.run_checks([checks.unique("rows", "key")], lambda _: df.distinct())
        .first()
        .passed
    )


def test_scored_fact_avoids_extra_shuffle_for_prediction_join(
    spark, awkward, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    models = Models.open(spark, awkward)
    baseline_df = star.with_prediction(
        models.fact_opportunities, models.latest_predictions
    )
    assert get_physical_plan(models.fact_opportunities_scored).count(
        "Exchange"
    ) < get_physical_plan(baseline_df).count("Exchange")
    assert_results_equal(models.sieving().fact_opportunities_scored, baseline_df)
