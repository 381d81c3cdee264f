"""Tests for gradient boosting and its explanations, using synthetic data with a known target function."""

from __future__ import annotations

import pickle
from dataclasses import replace
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD

from dealscope.learning import boosting, evaluation, explanation
from dealscope.learning.binning import Bins
from dealscope.learning.boosting import BoostingParameters
from dealscope.learning.ensemble import Ensemble, Tree
from dealscope.learning.splitting import Stage
from dealscope.operators.frames import create_literal_df
from tests.support import index_rows_by_key

FEATURE_NAMES = ("strong", "weak", "gappy", "constant")
FAST_BOOSTING_PARAMS = BoostingParameters(max_trees=300, patience=8)


def drawn(size: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate features, labels and true log-odds. Both null and high ``gappy`` values raise the win probability."""
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(size, 4))
    features[:, 3] = 1.0
    features[rng.random(size) < 0.3, 2] = np.nan
    log_odds = 2 * features[:, 0] + features[:, 1] + 3 * ~(features[:, 2] < 1) - 2
    return features, (rng.logistic(size=size) < log_odds).astype(np.int32), log_odds


@pytest.fixture(scope="module")
def sample():
    features, labels, _ = drawn(1500, seed=11)
    return features, labels, np.arange(1500) % 3 == 0


def create_training_df(spark, features, labels, held_out):
    columns = {
        name: pa.array(column, from_pandas=True)
        for name, column in zip(FEATURE_NAMES, features.T)
    }
    columns |= {"id": range(len(labels)), "label": labels, "is_held_out": held_out}
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture(scope="module")
def fitted(spark, sample):
    return boosting.fit(
        create_training_df(spark, *sample), FEATURE_NAMES, FAST_BOOSTING_PARAMS
    )


def test_learns_target_function_including_missing_value_signal(fitted):
    features, labels, true_log_odds = drawn(20_000, seed=12)
    accuracy, bayes_accuracy = (
        np.mean((log_odds > 0) == labels)
        for log_odds in (fitted.ensemble.log_odds(features), true_log_odds)
    )
    assert accuracy > max(0.78, bayes_accuracy - 0.022)
    null_log_odds, low_log_odds = fitted.ensemble.log_odds(
        np.array([[0, 0, np.nan, 1], [0, 0, -1, 1]])
    )
    assert null_log_odds > low_log_odds + 1


def test_early_stopping_truncates_ensemble_at_best_held_out_loss(fitted, sample):
    features, labels, held_out = sample
    signs = 1 - 2 * labels[held_out, None]
    tree_outputs = np.column_stack(
        [tree.value[tree.leaves(features[held_out])] for tree in fitted.ensemble.trees]
    )
    losses = np.log1p(np.exp(signs * tree_outputs.cumsum(axis=1))).mean(axis=0)
    assert losses.argmin() == len(losses) - 1 < FAST_BOOSTING_PARAMS.max_trees
    assert fitted.best_log_loss == pytest.approx(losses[-1])


@pytest.mark.parametrize(
    ("losses", "expected"),
    [
        ([], (0, False)),
        ([3, 2, 2], (1, False)),
        ([3, 2, 2, 2], (1, True)),
        ([3, 4, 2, 4, 4, 1], (2, True)),
    ],
)
def test_check_early_stopping(losses, expected):
    assert boosting.check_early_stopping(losses, patience=2) == expected


def test_class_weights_are_balanced(fitted, sample):
    _, labels, held_out = sample
    n_negative, n_positive = np.bincount(labels[~held_out])
    assert (fitted.train_rows, fitted.positive_weight) == (
        1000,
        n_negative / n_positive,
    )
    assert np.allclose(
        [tree.weight.sum() for tree in fitted.ensemble.trees], 2 * n_negative
    )


def test_each_tree_takes_damped_newton_step_on_residuals(fitted, sample):
    features, labels, held_out = sample
    features = features[~held_out]
    labels = labels[~held_out]
    weights = np.where(labels == 1, fitted.positive_weight, 1)
    log_odds = np.zeros(len(labels))
    for tree in fitted.ensemble.trees:
        probability = 1 / (1 + np.exp(-log_odds))
        leaves = tree.leaves(features)
        negative_gradient = np.bincount(leaves, weights * (labels - probability), 32)
        hessian = np.bincount(leaves, weights * probability * (1 - probability), 32)
        newton_step = 0.05 * negative_gradient / (hessian + 1)
        assert np.average(abs(tree.value - newton_step), weights=tree.weight) < 0.02
        log_odds += tree.value[leaves]


def test_staged_training_loss_is_close_to_sequential_training(spark, sample):
    training_df = create_training_df(spark, *sample)
    shallow_params = BoostingParameters(max_trees=60, max_depth=3)
    staged, sequential = (
        boosting.fit(
            training_df, FEATURE_NAMES, replace(shallow_params, trees_per_stage=size)
        )
        for size in (20, 1)
    )
    assert staged.best_log_loss < 1.03 * sequential.best_log_loss


def test_trees_are_independent_of_partitioning_and_held_out_labels(
    spark, fitted, sample, monkeypatch
):
    monkeypatch.setattr(boosting, "MAX_ROWS_PER_TASK", 70)
    features, labels, held_out = sample
    noisy_labels = np.where(
        held_out & (np.arange(len(labels)) % 10 == 0), 1 - labels, labels
    )
    refitted = boosting.fit(
        create_training_df(spark, features, noisy_labels, held_out).repartition(7),
        FEATURE_NAMES,
        replace(FAST_BOOSTING_PARAMS, max_trees=22),
    )
    assert len(refitted.ensemble.trees) == 22
    assert (
        refitted.ensemble.to_json()["trees"] == fitted.ensemble.to_json()["trees"][:22]
    )


def test_bytes_collected_to_driver_are_comparable_to_model_size(
    spark, sample, monkeypatch
):
    collected_sizes = []
    original_collect = RDD.collect

    def collect_and_record_size(rdd):
        elements = original_collect(rdd)
        collected_sizes.append(len(pickle.dumps(elements)))
        return elements

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    monkeypatch.setattr(boosting, "MAX_ROWS_PER_TASK", 200)
    monkeypatch.setattr(boosting, "REDUCE_FAN_IN", 2)
    model = boosting.fit(
        create_training_df(spark, *sample),
        FEATURE_NAMES,
        replace(FAST_BOOSTING_PARAMS, max_trees=20),
    ).ensemble
    assert len(model.trees) == 20
    assert 0 < sum(collected_sizes) < 4 * len(pickle.dumps(model))


def test_fits_bins_without_collecting_sampled_rows(spark, fetched):
    feature_exprs = "id % 1000 AS many", "nullif(id % 3, 2) AS few"
    bins = Bins.fit(
        spark.range(12_000).selectExpr(
            "id", *feature_exprs, "id >= 10000 AS is_held_out"
        ),
        ["many", "few"],
        4,
    )
    float_max = np.finfo(float).max
    assert bins.edges.tolist() == [
        [249, 499, 749, float_max],
        [0, float_max, float_max, float_max],
    ]
    assert 0 < sum(fetched) < 1000


def test_earlier_stages_are_not_recomputed(spark, sample, monkeypatch):
    rows_processed = spark.sparkContext.accumulator(0)

    class CountingStage(Stage):
        def steps(self, bins):
            rows_processed.add(bins.shape[1])
            return super().steps(bins)

    monkeypatch.setattr(boosting, "Stage", CountingStage)
    boosting.fit(
        create_training_df(spark, *sample),
        FEATURE_NAMES,
        BoostingParameters(max_trees=6, max_depth=1, trees_per_stage=1),
    )
    assert 0 < rows_processed.value <= 6 * len(sample[1])


def test_fit_returns_none_for_single_class(spark, sample):
    features, labels, held_out = sample
    assert (
        boosting.fit(
            create_training_df(spark, features, labels * held_out, held_out),
            FEATURE_NAMES,
            FAST_BOOSTING_PARAMS,
        )
        is None
    )


def expected_value(
    tree: Tree, row: np.ndarray, known_features: set[int], node: int = 0
) -> tuple[float, float]:
    """Return a subtree's expected output given only ``known_features``, along with its training weight."""
    if node >= len(tree.feature):
        return (
            tree.value[node - len(tree.feature)],
            tree.weight[node - len(tree.feature)],
        )
    (left, left_weight), (right, right_weight) = (
        expected_value(tree, row, known_features, 2 * node + side) for side in (1, 2)
    )
    weight = left_weight + right_weight
    value = row[tree.feature[node]]
    if tree.feature[node] in known_features:
        goes_right = (
            tree.nulls_right[node] if np.isnan(value) else value > tree.threshold[node]
        )
        return (right if goes_right else left), weight
    return (left * left_weight + right * right_weight) / (weight or 1), weight


def test_contributions_match_exact_shapley_values(fitted, sample):
    model = replace(fitted.ensemble, trees=fitted.ensemble.trees[::6])
    rows = sample[0][:12]
    feature_indices = range(len(FEATURE_NAMES))

    def compute_coalition_value(row, known_features):
        return sum(
            expected_value(tree, row, set(known_features))[0] for tree in model.trees
        )

    def compute_shapley_value(row, feature):
        other_features = [other for other in feature_indices if other != feature]
        return sum(
            (
                compute_coalition_value(row, [*coalition, feature])
                - compute_coalition_value(row, coalition)
            )
            / comb(len(other_features), size)
            / len(feature_indices)
            for size in feature_indices
            for coalition in combinations(other_features, size)
        )

    assert np.isnan(rows).any()
    assert model.base_value == pytest.approx(compute_coalition_value(rows[0], []))
    expected = np.array(
        [
            [compute_shapley_value(row, feature) for feature in feature_indices]
            for row in rows
        ]
    )
    assert model.contributions(rows) == pytest.approx(expected, abs=1e-12)
    assert not model.contributions(rows)[:, FEATURE_NAMES.index("constant")].any()


@pytest.mark.parametrize("depth", [1, 5, 8, 9])
def test_vectorized_prediction_matches_tree_traversal(depth):
    rng = np.random.default_rng(depth)
    n_splits = 2**depth - 1
    rows = drawn(40, seed=depth)[0].round(1)
    split_rules = (
        rng.integers(3, size=n_splits),
        rng.normal(size=n_splits).round(1),
        rng.random(n_splits) < 0.5,
    )
    tree = Tree(
        *split_rules, value=np.arange(n_splits + 1.0), weight=np.ones(n_splits + 1)
    )
    expected = [expected_value(tree, row, {0, 1, 2})[0] for row in rows]
    assert Ensemble(FEATURE_NAMES, (tree,)).log_odds(rows).tolist() == expected


def test_json_round_trip_preserves_scores(fitted, sample):
    reloaded = Ensemble.from_json(fitted.ensemble.to_json())
    assert np.array_equal(
        reloaded.log_odds(sample[0]), fitted.ensemble.log_odds(sample[0])
    )


def test_top_factors_are_largest_positive_and_negative_contributions(spark):
    contributions_df = spark.sql(
        "VALUES array(0.3D, -0.5D, 0.1D, 0D, 0.2D, 0.1D), array_repeat(0D, 6) AS deals(contributions)"
    )
    factors_df = contributions_df.selectExpr(
        *(explanation.top_factors(tuple("abcdef"), direction) for direction in (+1, -1))
    )
    assert sorted(map(tuple, factors_df.collect())) == [("", ""), ("a, e, c", "b")]


def test_auc_counts_ties_as_half_and_sweep_picks_lowest_tied_threshold(spark):
    scores_df = create_literal_df(
        spark, ["score", "is_won"], [(0.57, 0), (0.57, 1), (0.9, 1), (0.29, 0)]
    )
    assert evaluation.auc_summary(scores_df).first().roc_auc == 3.5 / 4
    sweep = index_rows_by_key(evaluation.threshold_sweep(scores_df), "threshold_pct")
    assert [sweep[threshold_pct]["fp"] for threshold_pct in (29, 30, 57, 58)] == [
        2,
        1,
        1,
        0,
    ]
    assert [
        threshold_pct for threshold_pct, row in sweep.items() if row["is_best_cost"]
    ] == [30]
