"""Tests for model training, tuning, explanation and scoring on the supplied tables."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from dealscope.jobs import training
from dealscope.learning.boosting import BoostingParameters
from dealscope.plans.features import MODEL_INPUTS
from dealscope.queries import learning

SMALL_MODEL_PARAMS = BoostingParameters(max_trees=5)


def auc(scores, labels) -> float:
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return float(
        np.mean(np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2
    )


def logit(probability):
    return np.log(probability / (1 - probability))


@pytest.fixture(scope="module")
def held_out(spark, medium_models):
    return (
        learning.train_win_model(spark, medium_models)
        .toPandas()
        .set_index("opportunity_id")
    )


@pytest.fixture(scope="module")
def features(medium_models):
    return medium_models.deal_features.toPandas().set_index("opportunity_id")


@pytest.fixture(scope="module")
def contributions(spark, medium_models, held_out):
    return learning.deal_contributions(spark, medium_models).toArrow().to_pandas()


def test_model_meets_auc_and_f1_targets_on_out_of_time_split(held_out, features):
    closed_deals = features[features.target_is_won.isin([0, 1])]
    train_labels = closed_deals[closed_deals.ml_split == "train"].target_is_won
    assert sorted(held_out.index) == sorted(
        closed_deals[closed_deals.ml_split == "test"].index
    )
    assert set(held_out.train_rows) == {len(train_labels)}
    assert set(held_out.positive_weight) == {
        (train_labels == 0).sum() / (train_labels == 1).sum()
    }
    assert (held_out.win_predicted == (held_out.win_probability >= 0.38)).all()
    assert auc(held_out.win_probability, held_out.target_is_won) > 0.80
    true_positives = (held_out.win_predicted & (held_out.target_is_won == 1)).sum()
    assert (
        2
        * true_positives
        / (held_out.win_predicted.sum() + held_out.target_is_won.sum())
        > 0.68
    )


def test_chosen_threshold_has_lowest_misclassification_cost(
    spark, medium_models, held_out
):
    sweep = (
        learning.tune_decision_threshold(spark, medium_models)
        .toPandas()
        .set_index("threshold_pct")
        .sort_index()
    )
    won_scores, lost_scores = (
        held_out[held_out.target_is_won == label].win_probability for label in (1, 0)
    )
    assert list(sweep.cost) == [
        50 * (won_scores < pct / 100).sum() + (lost_scores >= pct / 100).sum()
        for pct in range(5, 96)
    ]
    assert list(sweep[sweep.is_chosen].index) == [sweep.cost.idxmin()]
    assert list(sweep[sweep.is_best_f1].index) == [sweep.f1.idxmax()]


def test_contributions_and_base_value_sum_to_log_odds(
    contributions, features, held_out
):
    by_deal = contributions.groupby("opportunity_id")
    expected = features[features.ml_split.isin(["test", "score"])].sort_index()
    actual = contributions.pivot(
        index="opportunity_id", columns="feature", values="feature_value"
    )
    assert np.array_equal(
        actual[list(MODEL_INPUTS)],
        expected[list(MODEL_INPUTS)].astype(float),
        equal_nan=True,
    )
    assert np.allclose(
        by_deal.contribution.sum() + by_deal.base_value.first(),
        logit(by_deal.win_probability.first()),
    )
    assert (
        by_deal.win_probability.first()[held_out.index] == held_out.win_probability
    ).all()


def test_features_are_ranked_by_mean_absolute_contribution(
    spark, medium_models, contributions
):
    ranking = (
        learning.explain_win_model(spark, medium_models)
        .toPandas()
        .sort_values("importance_rank")
    )
    test_contributions = contributions[contributions.ml_split == "test"]
    assert list(ranking.importance_rank) == list(range(1, 33))
    assert ranking.mean_abs_contribution.is_monotonic_decreasing
    expected_means = (
        test_contributions.contribution.abs().groupby(test_contributions.feature).mean()
    )
    assert np.allclose(ranking.mean_abs_contribution, expected_means[ranking.feature])
    assert set(ranking.test_deals) == {test_contributions.opportunity_id.nunique()}


def test_waterfalls_end_at_log_odds_of_example_deals(spark, medium_models, held_out):
    waterfalls = (
        learning.example_deal_waterfalls(spark, medium_models)
        .toPandas()
        .sort_values("position")
    )
    for example, label, target_probability in (("Won", 1, 0.85), ("Lost", 0, 0.35)):
        steps = waterfalls[waterfalls.example == example]
        nearest_id = (
            (
                held_out[held_out.target_is_won == label].win_probability
                - target_probability
            )
            .abs()
            .idxmin()
        )
        assert list(steps.opportunity_id) == [nearest_id] * 32
        assert steps.contribution.abs().is_monotonic_decreasing
        assert steps.running_total.iloc[-1] == pytest.approx(
            logit(held_out.win_probability[nearest_id])
        )


def test_open_deal_scores_include_top_contributing_factors(
    spark, medium_models, contributions
):
    scores = (
        learning.score_open_deals(spark, medium_models)
        .toPandas()
        .set_index("opportunity_id")
    )
    by_deal = contributions[contributions.ml_split == "score"].groupby("opportunity_id")
    assert len(scores) == len(by_deal) > 0
    assert set(scores.prediction_date) == {date(2024, 12, 31)}
    for opportunity_id, deal_rows in by_deal:
        score = scores.loc[opportunity_id]
        probability = deal_rows.win_probability.iloc[0]
        assert score.win_probability == pytest.approx(probability, abs=5.1e-7)
        assert score.win_predicted == (probability >= score.threshold)
        for sign, top_factors in (
            (+1, score.top_positive_factors),
            (-1, score.top_negative_factors),
        ):
            ranked = sorted(
                (-sign * value, name)
                for name, value in zip(deal_rows.feature, deal_rows.contribution)
            )
            assert top_factors == ", ".join(
                [name for sort_key, name in ranked if sort_key < 0][:3]
            )


def test_leak_free_model_has_acceptable_but_lower_auc(spark, medium_models, held_out):
    scores = learning.train_leak_free_model(spark, medium_models).toPandas()
    assert (
        0.65
        < auc(scores.win_probability, scores.is_won)
        < auc(held_out.win_probability, held_out.target_is_won)
    )
    assert set(scores.opportunity_id) < set(held_out.index)


@pytest.mark.parametrize(
    "query",
    [
        learning.train_win_model,
        learning.tune_decision_threshold,
        learning.explain_win_model,
        learning.score_open_deals,
        learning.deal_contributions,
        learning.example_deal_waterfalls,
    ],
)
def test_single_class_training_data_returns_no_rows(
    spark, models_of, medium_models, query
):
    single_class_models = models_of().using(
        deal_features=medium_models.deal_features.where("NOT target_is_won <=> 0")
    )
    assert query(spark, single_class_models).count() == 0
