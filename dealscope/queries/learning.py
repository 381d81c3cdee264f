"""Win classifier queries: feature profiling, training, scoring and backtesting of logged predictions.

Within a Spark application, queries on the same input folder share a model registry. Queries that need a model use
the latest version, training one first if the registry is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.functions.sql import literal
from dealscope.jobs import profile, refresh, scoring, training
from dealscope.learning import evaluation, explanation, profiling
from dealscope.learning.registry import ModelVersion, Registry
from dealscope.operators.frames import create_empty_df
from dealscope.plans import features, point_in_time, predictions
from dealscope.plans.models import Models, Source
from dealscope.sources.files import Location, digest
from dealscope.sources.scratch import application_folder
from dealscope.sources.store import Store

# Schemas of the empty DataFrames returned when the training split is missing a class.
_TEST_SCORES_SCHEMA = """
    opportunity_id string, target_is_won int, win_probability double, win_predicted boolean, tree_count int,
    train_rows bigint, positive_weight double"""
_LEAK_FREE_SCORES_SCHEMA = (
    "opportunity_id string, is_won int, win_probability double, train_rows bigint"
)
_SWEEP_SCHEMA = """
    threshold_pct int, test_won bigint, test_lost bigint, tp bigint, fp bigint, fn bigint, tn bigint,
    precision double, recall double, f1 double, cost bigint, is_chosen boolean, is_best_f1 boolean"""
_IMPORTANCE_SCHEMA = "feature string, mean_abs_contribution double, importance_rank int, base_value double, test_deals bigint"
_OPEN_SCORES_SCHEMA = """
    opportunity_id string, prediction_date date, model_version string, threshold double, win_probability double,
    win_predicted boolean, probability_band string, top_positive_factors string, top_negative_factors string"""
_CONTRIBUTIONS_SCHEMA = """
    opportunity_id string, feature string, ml_split string, feature_value double, contribution double,
    base_value double, win_probability double"""
_WATERFALLS_SCHEMA = """
    example string, feature string, opportunity_id string, win_probability double, position int,
    feature_value double, contribution double, base_value double, running_total double"""


def profile_features(spark: SparkSession, source: Source) -> DataFrame:
    """Write the five profiling reports and return split sizes and class balance."""
    return profile.profile_features(Models.open(spark, source), Store.temporary(spark))


def outcomes_by_fiscal_year(spark: SparkSession, source: Source) -> DataFrame:
    """Count won and lost deals per fiscal year."""
    return profiling.outcomes_by_fiscal_year(
        Models.open(spark, source).stg_opportunities
    )


def feature_distributions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact box plot statistics of twelve key features for won and lost deals."""
    return profiling.feature_distributions(Models.open(spark, source).deal_features)


def feature_quartiles_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate quartiles of all model features for won and lost deals."""
    return profiling.feature_quartiles_approx(Models.open(spark, source).deal_features)


def feature_missing_values(spark: SparkSession, source: Source) -> DataFrame:
    """Count missing values for each model feature that has any."""
    return profiling.feature_missing_values(Models.open(spark, source).deal_features)


def feature_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute pairwise feature correlations and flag redundant pairs."""
    return profiling.feature_correlations(
        Models.open(spark, source).stored("deal_features")
    )


def feature_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure each feature's drift between the training set and the open deals."""
    return profiling.feature_drift(Models.open(spark, source).deal_features)


def win_rate_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the win rate by division and by agent seniority."""
    models = Models.open(spark, source)
    return profiling.win_rate_by_segment(
        models.stg_opportunities, models.stg_users, models.settings
    )


def deal_velocity_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each deal's velocity relative to its division's approximate median time to close."""
    return features.deal_velocity_approx(Models.open(spark, source).stg_opportunities)


def train_win_model(spark: SparkSession, source: Source) -> DataFrame:
    """Train and register a new model version and return its test set predictions."""
    deals, store = _load_features_and_store(spark, source)
    version = training.train_win_model(deals, store)
    if version is None:
        return create_empty_df(spark, _TEST_SCORES_SCHEMA)
    return training.score_test_deals(deals, version.ensemble).selectExpr(
        "opportunity_id",
        "is_won AS target_is_won",
        "score AS win_probability",
        f"score >= {literal(evaluation.DEFAULT_THRESHOLD)} AS win_predicted",
        f"{version.run['tree_count']} AS tree_count",
        f"{version.run['train_rows']}L AS train_rows",
        f"{literal(version.run['positive_weight'])} AS positive_weight",
    )


def tune_decision_threshold(spark: SparkSession, source: Source) -> DataFrame:
    """Select and save the latest model's lowest-cost threshold and return the full threshold sweep."""
    deals, store = _load_features_and_store(spark, source)
    return (
        training.tune_decision_threshold(deals, store)
        if _get_or_train_model(deals, store)
        else create_empty_df(spark, _SWEEP_SCHEMA)
    )


def explain_win_model(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the latest model's features by mean absolute contribution on the test set."""
    deals, store = _load_features_and_store(spark, source)
    return (
        training.explain_win_model(deals, store)
        if _get_or_train_model(deals, store)
        else create_empty_df(spark, _IMPORTANCE_SCHEMA)
    )


def score_open_deals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each open deal's win probability, predicted outcome, probability band and top factors."""
    models = Models.open(spark, source)
    deals, store = _load_features_and_store(spark, models)
    version = _get_or_train_model(deals, store)
    if version is None:
        return create_empty_df(spark, _OPEN_SCORES_SCHEMA)
    if not Registry(store).is_tuned(version):
        training.tune_decision_threshold(deals, store)
    return scoring.score_open_deals(deals, store, models.settings)


def deal_contributions(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose the score of each test and open deal into per-feature contributions."""
    deals, store = _load_features_and_store(spark, source)
    version = _get_or_train_model(deals, store)
    if version is None:
        return create_empty_df(spark, _CONTRIBUTIONS_SCHEMA)
    return explanation.deal_contributions(
        deals.filter("ml_split IN ('test', 'score')"), version.ensemble
    )


def example_deal_waterfalls(spark: SparkSession, source: Source) -> DataFrame:
    """Return waterfall steps from base value to score for a typical won and a typical lost test deal."""
    deals, store = _load_features_and_store(spark, source)
    version = _get_or_train_model(deals, store)
    if version is None:
        return create_empty_df(spark, _WATERFALLS_SCHEMA)
    return explanation.example_waterfalls(
        deals.filter("ml_split = 'test'"), version.ensemble
    )


def full_refresh_run(spark: SparkSession, source: Source) -> DataFrame:
    """Run the full pipeline from the raw tables to the scored deal table, starting from an empty store."""
    return refresh.full_refresh(
        Models.open(spark, source), Store.temporary(spark), run_id="initial"
    )


def negotiation_entry_features(spark: SparkSession, source: Source) -> DataFrame:
    """Build point-in-time deal, agent and client features as of the date each deal entered Negotiation."""
    models = Models.open(spark, source)
    return point_in_time.negotiation_entry_features(
        models.stg_opportunities, models.stg_stage_history, models.stg_activities
    )


def train_leak_free_model(spark: SparkSession, source: Source) -> DataFrame:
    """Train only on features available at Negotiation entry and return the test set predictions."""
    models = Models.open(spark, source)
    deals = training.leak_free_features(models)
    version = training.train_leak_free_model(deals, _get_shared_store(models))
    if version is None:
        return create_empty_df(spark, _LEAK_FREE_SCORES_SCHEMA)
    return training.score_test_deals(deals, version.ensemble).selectExpr(
        "opportunity_id",
        "is_won",
        "score AS win_probability",
        f"{version.run['train_rows']}L AS train_rows",
    )


def backtest_threshold_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate logged scores against actual outcomes at every threshold."""
    return evaluation.threshold_sweep(_load_logged_scores(spark, source))


def backtest_class_report(spark: SparkSession, source: Source) -> DataFrame:
    """Compute per-class precision, recall and F1 of the logged scores at the default threshold."""
    return evaluation.classification_report(_load_logged_scores(spark, source))


def backtest_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Return all ROC and precision-recall curve points for the logged scores."""
    return evaluation.roc_pr_curves(_load_logged_scores(spark, source))


def backtest_auc(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact ROC AUC of the logged scores, per model version and overall."""
    return evaluation.auc_by_version(_load_logged_scores(spark, source))


def probability_calibration(spark: SparkSession, source: Source) -> DataFrame:
    """Compare logged probabilities and deal owners' estimates with observed win rates."""
    return evaluation.calibration(Models.open(spark, source).scored_deals)


def scoring_run_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the prediction log by scoring date."""
    return predictions.scoring_run_summary(
        Models.open(spark, source).raw("ml_predictions")
    )


def probability_by_stage(spark: SparkSession, source: Source) -> DataFrame:
    """Return each deal's probability change between scoring dates, with its stage at the time."""
    models = Models.open(spark, source)
    return predictions.probability_by_stage(
        models.raw("ml_predictions"), models.stg_stage_history
    )


def forecast_history(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each past scoring date's forecast with the revenue since realised from its deals."""
    models = Models.open(spark, source)
    return predictions.forecast_history(
        models.raw("ml_predictions"), models.stg_opportunities
    )


def _load_logged_scores(spark: SparkSession, source: Source) -> DataFrame:
    models = Models.open(spark, source)
    return evaluation.logged_scores(models.scored_deals, models.settings)


def _get_shared_store(models: Models) -> Store:
    input_fingerprint = (
        models.folder and Location(models.spark, models.folder).fingerprint()
    )
    return Store(
        models.spark,
        (
            application_folder(models.spark)
            / f"store-{digest(input_fingerprint, models.settings)}"
        ).uri,
    )


def _load_features_and_store(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, Store]:
    models = Models.open(spark, source)
    return models.stored("deal_features"), _get_shared_store(models)


def _get_or_train_model(deals: DataFrame, store: Store) -> ModelVersion | None:
    registry = Registry(store)
    return (
        training.train_win_model(deals, store)
        if registry.is_empty()
        else registry.newest()
    )
