"""Queries over the classifier and LLM append-only prediction logs, and a comparison of the two models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dealscope.functions import replies
from dealscope.functions.grading import probability_band
from dealscope.functions.sql import literal, is_in
from dealscope.operators.frames import summarise
from dealscope.operators.joins import as_of_join, lookup_join
from dealscope.operators.ordering import first_per_key
from dealscope.settings import Settings
from dealscope.vocabulary import BANDS

# Sort keys that order log rows from oldest to latest. A row with a null scored_at counts as the latest.
PREDICTION_RECENCY = (
    "scored_at IS NULL",
    "scored_at",
    "prediction_date",
    "model_version",
    "win_probability",
    "win_predicted",
    "probability_band",
    "top_positive_factors",
    "top_negative_factors",
)
REPLY_RECENCY = ("requested_at", "request_id")

# Maximum lengths, in characters, of the text columns in the LLM prediction log.
MAX_REASONING_LENGTH = 1000
MAX_RAW_REPLY_LENGTH = 500

DISAGREEMENT_THRESHOLD = 0.25


def latest_predictions(log_df: DataFrame) -> DataFrame:
    """Return the latest prediction for each deal."""
    return _latest_per_key(log_df, PREDICTION_RECENCY, "opportunity_id")


def daily_predictions(log_df: DataFrame) -> DataFrame:
    """Return the latest prediction for each deal and prediction date."""
    return _latest_per_key(
        log_df, PREDICTION_RECENCY, "opportunity_id", "prediction_date"
    )


def scoring_run_summary(log_df: DataFrame) -> DataFrame:
    """Aggregate the log by prediction date and model version, including duplicates and reruns."""
    return summarise(
        log_df,
        "prediction_date",
        "model_version",
        logged_rows="count(*)",
        deals="count(DISTINCT opportunity_id)",
        **{
            f"{band.lower()}_rows": f"count_if(probability_band = {literal(band)})"
            for band in BANDS
        },
        other_rows=f"count(*) - count_if({is_in('probability_band', BANDS)})",
        predicted_won="count_if(win_predicted)",
        predicted_lost="count_if(NOT win_predicted)",
        mean_probability="avg(win_probability)",
    )


def probability_by_stage(log_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return each deal's probability change between prediction dates, with its stage as of each date."""
    stages_df = _latest_per_key(
        history_df,
        ("stage_order", "stage_history_id"),
        "opportunity_id",
        "stage_entered_date",
    )
    joined_df = as_of_join(
        daily_predictions(log_df).selectExpr(
            "opportunity_id", "prediction_date", "win_probability"
        ),
        stages_df.selectExpr(
            "opportunity_id", "to_stage AS stage", "stage_entered_date"
        ),
        key="opportunity_id",
        day="prediction_date",
        changed_on="stage_entered_date",
    )
    previous_probability = "lag(win_probability) OVER (PARTITION BY opportunity_id ORDER BY prediction_date)"
    return joined_df.selectExpr(
        "opportunity_id",
        "prediction_date",
        "win_probability",
        f"{previous_probability} AS previous_probability",
        f"win_probability - {previous_probability} AS probability_change",
        "stage",
        "stage_entered_date",
    )


def forecast_history(log_df: DataFrame, deals_df: DataFrame) -> DataFrame:
    """Return the weighted forecast for each prediction date, with the actual outcomes of the scored deals."""
    return summarise(
        lookup_join(daily_predictions(log_df), deals_df, "opportunity_id", how="inner"),
        "prediction_date",
        scored_deals="count(*)",
        scored_value="sum(amount)",
        weighted_value="sum(amount * win_probability)",
        won_value="sum(amount) FILTER (WHERE is_won = 1)",
        lost_value="sum(amount) FILTER (WHERE is_won = 0)",
        undecided_value="sum(amount) FILTER (WHERE is_won IS NULL)",
    )


def parse_responses(responses_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Parse the probability, band and reasoning from each non-null response. Supports streaming DataFrames."""
    return (
        _filter_answered(responses_df)
        .selectExpr(
            "*", f"{replies.extract_probability_text('response_text')} AS _number"
        )
        .selectExpr("*", f"{replies.parse_probability('_number')} AS _probability")
        .selectExpr(
            "request_id",
            "opportunity_id",
            "requested_at",
            "date(requested_at) AS prediction_date",
            "round(_probability, 4) AS llm_win_probability",
            f"{probability_band('_probability')} AS llm_probability_band",
            f"left({replies.extract_reasoning('response_text')}, {MAX_REASONING_LENGTH}) AS llm_reasoning",
            "model_name AS llm_model_used",
            f"left(response_text, {MAX_RAW_REPLY_LENGTH}) AS raw_llm_response",
            *extra_exprs,
        )
    )


def parsed_replies(responses_df: DataFrame) -> DataFrame:
    """Return one parsed row per answered request, flagging each deal's latest with ``is_latest``."""
    deduplicated_df = first_per_key(
        _filter_answered(responses_df), ["request_id"], ["requested_at"]
    )
    latest_df = _latest_per_key(
        _filter_answered(responses_df), REPLY_RECENCY, "opportunity_id"
    ).selectExpr("request_id", "true AS _last")
    return parse_responses(
        deduplicated_df.join(latest_df, "request_id", "left"),
        "_last IS NOT NULL AS is_latest",
    )


def latest_replies(responses_df: DataFrame) -> DataFrame:
    """Return the latest parsed reply for each deal, deduplicating first to avoid parsing older replies."""
    return parse_responses(
        _latest_per_key(_filter_answered(responses_df), REPLY_RECENCY, "opportunity_id")
    )


def probability_gap() -> str:
    """Return SQL for the absolute probability difference, rounded so float error cannot cross the threshold."""
    return "round(abs(xgb_win_probability - llm_win_probability), 6)"


def is_disagreement() -> str:
    """Return a SQL predicate that is true when the models differ enough to need manual review."""
    return f"{probability_gap()} > {literal(DISAGREEMENT_THRESHOLD)}"


def model_comparison(
    predictions_df: DataFrame, llm_df: DataFrame, settings: Settings
) -> DataFrame:
    """Compare classifier (``xgb_``) and LLM (``llm_``) predictions, given each model's latest row per deal."""
    classifier_df = predictions_df.selectExpr(
        "opportunity_id",
        "win_probability AS xgb_win_probability",
        "probability_band AS xgb_probability_band",
    )
    is_xgb_more_confident = "round(abs(xgb_win_probability - 0.5D), 6) > round(abs(llm_win_probability - 0.5D), 6)"
    return classifier_df.join(llm_df, "opportunity_id").selectExpr(
        "opportunity_id",
        f"{settings.today} AS comparison_date",
        "xgb_win_probability",
        "xgb_probability_band",
        "llm_win_probability",
        "llm_probability_band",
        f"{probability_gap()} AS probability_delta",
        "coalesce(xgb_probability_band = llm_probability_band, false) AS models_agree",
        f"{is_disagreement()} AS disagreement_flag",
        f"IF({is_xgb_more_confident}, 'XGB', 'LLM') AS higher_confidence_model",
        "llm_reasoning",
    )


def _filter_answered(responses_df: DataFrame) -> DataFrame:
    return responses_df.filter("response_text IS NOT NULL")


def _latest_per_key(df: DataFrame, order_by: tuple[str, ...], *keys: str) -> DataFrame:
    return first_per_key(df, keys, [f"{expr} DESC" for expr in order_by])
