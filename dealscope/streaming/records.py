"""Streaming jobs over raw CRM exports. Each micro-batch reads and writes only the data affected by its records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dealscope.operators.frames import union_by_name, summarise
from dealscope.plans import staging
from dealscope.plans.summaries import engagement_aggregates
from dealscope.settings import Settings
from dealscope.sources.schemas import SCHEMAS
from dealscope.sources.store import Store
from dealscope.streaming import sinks
from dealscope.streaming.sinks import KeyedTable

ACTIVITY_COUNT_KEYS = (
    "opportunity_id",
    "activity_date",
    "is_positive_outcome",
    "is_negative_outcome",
)
ACTIVITY_COUNT_SCHEMA = """
    opportunity_id string, activity_date date, is_positive_outcome int, is_negative_outcome int, activities bigint"""
ENGAGEMENT_SCHEMA = """
    opportunity_id string, total_activities bigint, total_positive_activities bigint,
    total_negative_activities bigint, positive_activity_ratio double, last_activity_date date,
    days_since_last_activity int, activities_last_14_days bigint, engagement_score double"""


def start_opportunity_merge(
    raw_df: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each deal's current raw version, deduplicating in Spark's state store by the batch model's rules."""
    latest_df = staging.current_versions_streaming(raw_df, "crm_opportunities")
    table = _versions(store, "crm_opportunities")
    return sinks.start(
        latest_df, table.upsert, store, "opportunity_merge", trigger_interval, "update"
    )


def merged_opportunities(store: Store, settings: Settings) -> DataFrame:
    """Return the cleaned deal table. Cleaning on read keeps ages and days overdue correct for unchanged deals."""
    return staging.opportunities(_versions(store, "crm_opportunities").read(), settings)


def start_deal_engagement(
    raw_df: DataFrame,
    store: Store,
    settings: Settings,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update each deal's engagement metrics as activities and their corrections arrive.

    A superseded version is retracted from the deal and day it was counted under. Spark's state store does not
    emit the values it replaces, so previous versions are looked up in a stored table. A deal's last activity date
    cannot be maintained by retraction, so activities are counted per deal and day, and the metrics of the deals
    affected by a micro-batch are re-aggregated from those counts.
    """

    def to_count_deltas(versions_df: DataFrame, sign: int) -> DataFrame:
        activities_df = staging.activities(versions_df, settings).filter(
            "opportunity_id IS NOT NULL"
        )
        return activities_df.selectExpr(*ACTIVITY_COUNT_KEYS, f"{sign}L AS activities")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        versions_table = _versions(store, "crm_activities")
        counts_table = _activity_counts_table(store)
        batch_size = batch_df.count()
        incoming_ids_df = staging.with_record_id(batch_df, "crm_activities").select(
            "record_id"
        )
        previous_df = versions_table.read(
            among=incoming_ids_df.distinct(), before=batch_id
        )
        latest_df = staging.current_versions(
            union_by_name([batch_df, previous_df.drop("record_id")]), "crm_activities"
        )
        deltas_df = union_by_name(
            [
                to_count_deltas(
                    versions_table.upsert(latest_df, batch_id, batch_size), +1
                ),
                to_count_deltas(previous_df, -1),
            ]
        )
        previous_counts_df = counts_table.read(
            among=deltas_df.select("opportunity_id").distinct(), before=batch_id
        )
        updated_counts_df = summarise(
            union_by_name([previous_counts_df, deltas_df]),
            *ACTIVITY_COUNT_KEYS,
            activities="sum(activities)",
        )
        _engagement_table(store).upsert(
            _aggregate_engagement(
                counts_table.upsert(updated_counts_df, batch_id, batch_size), settings
            ),
            batch_id,
        )

    return sinks.start(
        raw_df, process_batch, store, "deal_engagement", trigger_interval
    )


def deal_engagement(store: Store) -> DataFrame:
    """Return the stored metrics for each deal with activity, relative to the as-of date of its last update."""
    return _engagement_table(store).read().filter("total_activities > 0")


def deal_engagement_as_of(store: Store, settings: Settings) -> DataFrame:
    """Compute engagement metrics for any as-of date from the stored counts, without scanning activities."""
    return _aggregate_engagement(_activity_counts_table(store).read(), settings).filter(
        "total_activities > 0"
    )


def _aggregate_engagement(counts_df: DataFrame, settings: Settings) -> DataFrame:
    masked_dates_df = counts_df.selectExpr(
        "* EXCEPT (activity_date)",
        "IF(activities > 0, activity_date, NULL) AS activity_date",
    )
    return summarise(
        masked_dates_df,
        "opportunity_id",
        **engagement_aggregates(settings, "activities"),
    )


def _versions(store: Store, table: str) -> KeyedTable:
    return KeyedTable(
        store, f"current_{table}", ["record_id"], f"record_id string, {SCHEMAS[table]}"
    )


def _activity_counts_table(store: Store) -> KeyedTable:
    return KeyedTable(
        store, "activity_tallies", ACTIVITY_COUNT_KEYS, ACTIVITY_COUNT_SCHEMA
    )


def _engagement_table(store: Store) -> KeyedTable:
    return KeyedTable(store, "deal_engagement", ["opportunity_id"], ENGAGEMENT_SCHEMA)
