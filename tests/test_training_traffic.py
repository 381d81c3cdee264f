"""Tests that training collects only trees and aggregates to the driver, never deal rows. All deals are synthetic."""

from __future__ import annotations

from dealscope.jobs import refresh, training
from dealscope.learning import explanation
from dealscope.learning.boosting import BoostingParameters
from dealscope.plans.features import MODEL_INPUTS

NUM_DEALS = 3000
SMALL_MODEL_PARAMS = BoostingParameters(max_trees=2, max_depth=2)
# Well below the size of the training feature data.
MAX_TRANSFER_BYTES = 50_000


def test_full_refresh_does_not_collect_deals(models_of, store, fetched):
    closed_deals = [
        {
            "opportunity_id": f"D{i}",
            "amount": 9.0 + i,
            "is_won": i % 2,
            "is_open": 0,
            "fiscal_year": 2021 + i % 3,
        }
        for i in range(NUM_DEALS)
    ]
    models = models_of(
        crm_opportunities=[
            *closed_deals,
            {"opportunity_id": "OPEN", "is_open": 1, "fiscal_year": 2024},
        ]
    )
    deals_df = refresh.full_refresh(models, store, "first", SMALL_MODEL_PARAMS)
    assert deals_df.selectExpr("count(*)", "count(win_probability)").first() == (
        NUM_DEALS + 1,
        1,
    )
    assert sum(fetched) < MAX_TRANSFER_BYTES


def create_features_df(spark, feature_names):
    return spark.range(NUM_DEALS, numPartitions=2).selectExpr(
        "string(id) AS opportunity_id",
        "2021 + id % 3 AS fiscal_year",
        "array('train', 'stop', 'test')[int(id % 3)] AS ml_split",
        "int(id % 2) AS target_is_won",
        *(f"id % {i + 2} AS {name}" for i, name in enumerate(feature_names)),
    )


def test_training_for_contributions_does_not_collect_deals(spark, store, fetched):
    features_df = create_features_df(spark, MODEL_INPUTS)
    contributions_df = explanation.deal_contributions(
        features_df,
        training.train_win_model(features_df, store, SMALL_MODEL_PARAMS).ensemble,
    )
    assert contributions_df.selectExpr("count(contribution)").first()[
        0
    ] == NUM_DEALS * len(MODEL_INPUTS)
    assert sum(fetched) < MAX_TRANSFER_BYTES


def test_training_for_waterfalls_collects_only_two_examples(spark, store, fetched):
    features_df = create_features_df(spark, MODEL_INPUTS)
    waterfalls_df = explanation.example_waterfalls(
        features_df,
        training.train_win_model(features_df, store, SMALL_MODEL_PARAMS).ensemble,
    )
    assert len(waterfalls_df.collect()) == 2 * len(MODEL_INPUTS)
    assert sum(fetched) < MAX_TRANSFER_BYTES


def test_training_leak_free_model_does_not_collect_deals(spark, store, fetched):
    model_version = training.train_leak_free_model(
        create_features_df(spark, training.LEAK_FREE_INPUTS), store, SMALL_MODEL_PARAMS
    )
    assert [
        model_version.run[f"{split}_rows"] for split in ("train", "held_out", "test")
    ] == [NUM_DEALS // 3] * 3
    assert sum(fetched) < MAX_TRANSFER_BYTES
