"""Streaming jobs over the XGBoost and LLM logs. Rows are narrow, so Spark's state store keeps the latest per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dealscope.operators.frames import create_empty_df, union_by_name, summarise
from dealscope.plans import predictions, star
from dealscope.plans.predictions import PREDICTION_RECENCY, REPLY_RECENCY
from dealscope.sources.schemas import SCHEMAS, column_types
from dealscope.sources.store import Store
from dealscope.streaming import sinks
from dealscope.streaming.sinks import KeyedTable

DEAL_DAY_KEYS = ("opportunity_id", "prediction_date")

ALERT_SCHEMA = "opportunity_id string, prediction_date date, owner_user_id string, account_id string, amount double"
PAIR_SCHEMA = """
    opportunity_id string, prediction_date date, xgb_win_probability double, llm_win_probability double,
    probability_delta double, disagreement_flag boolean"""


def start_latest_predictions(
    predictions_df: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each deal's latest prediction. A late-arriving older prediction never overwrites it."""
    key, *columns = column_types("ml_predictions")
    latest_df = summarise(
        predictions_df, key, latest=f"max({_sort_key_struct(PREDICTION_RECENCY)})"
    )
    updates_df = latest_df.selectExpr(
        key, *(f"latest.{column} AS {column}" for column in columns)
    )
    return sinks.start(
        updates_df,
        _latest_predictions_table(store).upsert,
        store,
        "latest_predictions",
        trigger_interval,
        "update",
    )


def scored_deals(deals_df: DataFrame, store: Store) -> DataFrame:
    """Join every deal to the prediction stored for it by :func:`start_latest_predictions`."""
    latest_df = _latest_predictions_table(store).read()
    scored_df = star.with_prediction(
        deals_df.select("opportunity_id", "amount", "is_open"), latest_df
    )
    return scored_df.selectExpr("*", "amount * win_probability AS weighted_value")


def start_risk_alerts(
    predictions_df: DataFrame,
    deals_df: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append one alert for each open deal and day on which it is scored LOW."""
    low_scores_df = (
        predictions_df.filter("probability_band = 'LOW'")
        .select(*DEAL_DAY_KEYS)
        .dropDuplicates()
    )
    open_deals_df = deals_df.filter("is_open = 1").select(
        "opportunity_id", "owner_user_id", "account_id", "amount"
    )

    def append_alerts(batch_df: DataFrame, batch_id: int) -> None:
        sinks.append_batch(
            store.log(sinks.LAYER, "risk_alerts"),
            batch_df.join(open_deals_df, "opportunity_id"),
            batch_id,
        )

    return sinks.start(
        low_scores_df, append_alerts, store, "risk_alerts", trigger_interval
    )


def risk_alerts(store: Store) -> DataFrame:
    """Return all alerts raised so far."""
    alert_log = store.log(sinks.LAYER, "risk_alerts")
    return (
        alert_log.read()
        if alert_log.exists()
        else create_empty_df(store.spark, ALERT_SCHEMA)
    )


def start_model_disagreements(
    predictions_df: DataFrame,
    responses_df: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Pair the latest XGBoost and LLM scores for each deal and day, regardless of arrival order.

    A stream-stream join would keep every row in state and emit every pair. Aggregating the union of both streams
    keeps only the latest row from each side.
    """
    combined_df = union_by_name(
        [
            predictions_df.selectExpr(
                *DEAL_DAY_KEYS, f"{_sort_key_struct(PREDICTION_RECENCY)} AS xgb"
            ),
            predictions.parse_responses(responses_df).selectExpr(
                *DEAL_DAY_KEYS,
                f"{_sort_key_struct([*REPLY_RECENCY, 'llm_win_probability'])} AS llm",
            ),
        ]
    )
    pairs_df = (
        summarise(combined_df, *DEAL_DAY_KEYS, xgb="max(xgb)", llm="max(llm)")
        .filter("xgb IS NOT NULL AND llm IS NOT NULL")
        .selectExpr(
            *DEAL_DAY_KEYS,
            "xgb.win_probability AS xgb_win_probability",
            "llm.llm_win_probability",
        )
        .selectExpr(
            "*",
            f"{predictions.probability_gap()} AS probability_delta",
            f"{predictions.is_disagreement()} AS disagreement_flag",
        )
    )
    return sinks.start(
        pairs_df,
        _score_pairs_table(store).upsert,
        store,
        "model_disagreements",
        trigger_interval,
        "update",
    )


def model_disagreements(store: Store) -> DataFrame:
    """Return all score pairs so far, with large probability differences flagged."""
    return _score_pairs_table(store).read()


def _sort_key_struct(sort_exprs: Sequence[str]) -> str:
    """Build a SQL struct that orders by ``sort_exprs``. Plain columns remain accessible as struct fields."""
    return f"struct({', '.join(sort_exprs)})"


def _latest_predictions_table(store: Store) -> KeyedTable:
    return KeyedTable(
        store, "latest_predictions", ["opportunity_id"], SCHEMAS["ml_predictions"]
    )


def _score_pairs_table(store: Store) -> KeyedTable:
    return KeyedTable(store, "model_disagreements", DEAL_DAY_KEYS, PAIR_SCHEMA)
