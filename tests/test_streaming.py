"""Tests that streaming results match the batch models regardless of arrival order or restarts."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dealscope import Models, Settings
from dealscope.queries.statements import statement
from dealscope.sources.schemas import VERSION_COLUMNS, column_types
from dealscope.streaming import records, scores, sinks
from tests.support import append_parquet_file, index_rows_by_key

# Stream name -> (source tables, function that starts the query, function that reads its output).
STREAMS = {
    "stream_scored_deals": (
        ["ml_predictions"],
        lambda models, store, predictions_df: scores.start_latest_predictions(
            predictions_df, store
        ),
        lambda models, store: scores.scored_deals(models.stg_opportunities, store),
    ),
    "stream_risk_alerts": (
        ["ml_predictions"],
        lambda models, store, predictions_df: scores.start_risk_alerts(
            predictions_df, models.stg_opportunities, store
        ),
        lambda models, store: scores.risk_alerts(store),
    ),
    "stream_model_disagreements": (
        ["ml_predictions", "llm_responses"],
        lambda models, store, predictions_df, responses_df: scores.start_model_disagreements(
            predictions_df, responses_df, store
        ),
        lambda models, store: scores.model_disagreements(store),
    ),
    "stream_opportunity_merge": (
        ["crm_opportunities"],
        lambda models, store, raw_df: records.start_opportunity_merge(raw_df, store),
        lambda models, store: records.merged_opportunities(store, models.settings),
    ),
    "stream_deal_engagement": (
        ["crm_activities"],
        lambda models, store, raw_df: records.start_deal_engagement(
            raw_df, store, models.settings
        ),
        lambda models, store: records.deal_engagement(store),
    ),
}


def test_activity_update_reassigns_engagement_to_another_deal(spark, store, tmp_path):
    models = Models.open(spark, str(tmp_path))

    def ingest_and_get_engagement(*versions):
        columns = ("activity_id", "opportunity_id", "activity_date")
        append_parquet_file(
            tmp_path,
            "crm_activities",
            [dict(zip(columns, version)) for version in versions],
        )
        records.start_deal_engagement(
            models.arriving("crm_activities"), store, models.settings
        ).awaitTermination()
        engagement = index_rows_by_key(records.deal_engagement(store), "opportunity_id")
        return {
            deal_id: (row["total_activities"], row["last_activity_date"])
            for deal_id, row in engagement.items()
        }

    assert records.deal_engagement(store).count() == 0
    assert ingest_and_get_engagement(
        ("1", "A", "2024-01-01"), ("2", "A", "2024-06-01"), ("3", "B", "2024-02-01")
    ) == {
        "A": (2, date(2024, 6, 1)),
        "B": (1, date(2024, 2, 1)),
    }
    assert ingest_and_get_engagement(
        ("2", "C", "2024-06-02"), ("3", None, "2024-02-02"), ("1", "B", "2023-01-01")
    ) == {
        "A": (1, date(2024, 1, 1)),
        "C": (1, date(2024, 6, 2)),
    }
    june_engagement_df = records.deal_engagement_as_of(
        store, Settings(as_of=date(2024, 6, 3))
    )
    assert dict(
        june_engagement_df.select("opportunity_id", "activities_last_14_days").collect()
    ) == {"A": 0, "C": 1}


@pytest.mark.parametrize("name", ["stream_opportunity_merge", "stream_deal_engagement"])
def test_small_upsert_avoids_full_table_scan_and_rewrite(
    spark, store, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(sinks, "SNAPSHOT_EVERY", 1)
    monkeypatch.setattr(sinks, "BUCKET_SCALE", 4)
    [table], start_query, read_output = STREAMS[name]
    models = Models.open(spark, str(tmp_path))
    sink_dir = Path(store.root.uri, sinks.LAYER)

    def ingest_batch(record_ids, version_date):
        key_column = next(iter(column_types(table)))
        version_column = VERSION_COLUMNS[table]
        append_parquet_file(
            tmp_path,
            table,
            [
                {
                    key_column: f"A{n}",
                    "opportunity_id": f"D{n}",
                    version_column: version_date,
                }
                for n in record_ids
            ],
        )
        start_query(models, store, models.arriving(table)).awaitTermination()
        return set(sink_dir.rglob("*.parquet"))

    initial_files = ingest_batch(range(20_000), "2024-01-01")
    keys = ", ".join(f"'{prefix}{number}'" for prefix in "AD" for number in range(10))
    buckets = spark.sql(f"SELECT pmod(xxhash64(col1), 64) FROM VALUES {keys}").collect()
    affected_partitions = {f"bucket_of_64={bucket}" for (bucket,) in buckets}
    # Temporarily corrupt all files outside the updated keys' buckets so the batch fails if it reads any of them.
    file_backups = {
        file: file.read_bytes()
        for file in initial_files
        if file.parent.name not in affected_partitions
    }
    for file in file_backups:
        file.write_bytes(b"damaged")
    new_files = ingest_batch(range(10), "2024-02-02") - initial_files
    for file, content in file_backups.items():
        file.write_bytes(content)

    assert len(file_backups) > len(initial_files) / 2
    assert sum(pq.read_metadata(file).num_rows for file in new_files) < 100
    date_counts_df = (
        read_output(models, store)
        .groupBy("last_activity_date" if "engagement" in name else "created_date")
        .count()
    )
    assert dict(date_counts_df.collect()) == {
        date(2024, 1, 1): 19_990,
        date(2024, 2, 2): 10,
    }


def test_keyed_table_reads_are_consistent_across_compactions(spark, store, monkeypatch):
    monkeypatch.setattr(sinks, "SNAPSHOT_EVERY", 2)
    table = sinks.KeyedTable(store, "numbers", ["id"], "id bigint, batch int")
    expected_states = [{}]
    for batch_id, size in enumerate([9000, 5, 3, 4, 6, 2, 1]):
        table.upsert(
            spark.range(size).selectExpr("id", f"{batch_id} AS batch"), batch_id, size
        )
        expected_states.append(
            expected_states[-1] | dict.fromkeys(range(size), batch_id)
        )
    for before in (0, 3, 5, 7):
        assert dict(table.read(before=before).collect()) == expected_states[before]
    assert dict(table.read(among=spark.range(1, 8)).collect()) == {
        key: expected_states[-1][key] for key in range(1, 8)
    }
