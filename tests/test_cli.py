"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import json
import re

import pytest

from dealscope import cli
from dealscope.retrieval import generation
from dealscope.streaming import scores
from tests.fake_models import ExampleWinRateModel
from tests.support import index_rows_by_key, read_rows


@pytest.fixture
def run(small, store):
    return lambda *args: cli.main(
        [*args, "--source", small, "--target", store.root.uri]
    )


def test_pipeline_runs_from_raw_tables_to_ml_and_llm_scores(
    spark, run, small, store, tmp_path, capsys, monkeypatch
):
    as_of_args = ("--as-of", "2025-01-02")
    assert run("import-history") == run("import-history") == 0
    assert run("build", "--select", "fact_opportunities", "ml", *as_of_args) == 0
    assert run("score", *as_of_args) == 1
    assert "train one first" in capsys.readouterr().err

    for command in ("train", "tune", "score", "publish"):
        assert run(command, *as_of_args) == 0
    predictions_df = store.log("ml", "ml_predictions").read()
    new_count = predictions_df.filter("prediction_date = DATE '2025-01-02'").count()
    assert (
        new_count > 0
        and predictions_df.count()
        == len(read_rows(small, "ml_predictions")) + new_count
    )
    capsys.readouterr()
    assert run("runs") == 0
    assert json.loads(capsys.readouterr().out)["version"] == "v1"

    assert run("vector-store", "--text-vectors", *as_of_args) == 0
    assert run("second-opinion", "--text-vectors", *as_of_args) == 1
    assert "no language model is configured" in capsys.readouterr().err
    assert store.log("ml", "llm_predictions").newest().label == "history"
    monkeypatch.setattr(generation, "configured_model", lambda _: ExampleWinRateModel())
    assert run("second-opinion", "--text-vectors", *as_of_args) == 0
    assert run("compare", "--output", str(tmp_path / "compared"), *as_of_args) == 0
    comparisons = index_rows_by_key(
        spark.read.parquet(str(tmp_path / "compared")), "opportunity_id"
    )
    assert any(
        "most similar deals were won" in row["llm_reasoning"]
        for row in comparisons.values()
    )

    capsys.readouterr()
    assert (
        run("sql", "SELECT max(prediction_date) FROM gold_fact_opportunities_scored")
        == 0
    )
    assert "2025-01-02" in capsys.readouterr().out
    join_clause = "llm_predictions JOIN model_comparison USING (opportunity_id)"
    assert (
        run(
            "sql",
            f"SELECT max(prediction_date), max(comparison_date) FROM {join_clause}",
        )
        == 0
    )
    assert capsys.readouterr().out.count("2025-01-02") == 2


def test_reports_and_measures_run_without_a_store(spark, small, capsys):
    assert cli.main(["queries"]) == 0
    assert re.search(
        r"stage_funnel +How many entered each stage", capsys.readouterr().out
    )
    assert cli.main(["query", "stage_funnel", "--source", small]) == 0
    assert "Qualified Lead" in capsys.readouterr().out
    year_args = ["--by", "fiscal_year", "--where", "fiscal_year=2023"]
    assert cli.main(["measure", "win_rate", *year_args, "--source", small]) == 0
    output = capsys.readouterr().out
    assert " 2023|" in output and " 2022|" not in output


def test_stream_processes_backlog_once_and_terminates(run, store):
    assert run("stream", "alerts") == 0
    alert_count = scores.risk_alerts(store).count()
    assert run("stream", "alerts") == 0
    assert scores.risk_alerts(store).count() == alert_count > 0


def test_rebuild_with_new_settings_supersedes_previous_version(
    run, store, tmp_path, capsys
):
    settings_path = tmp_path / "settings.json"
    assert run("build", "--select", "dim_date") == 0
    first_version = store.table("gold", "dim_date").newest()
    settings_path.write_text(
        '{"calendar_start": "2025-12-01", "defaults": {"account_tier": 2}}'
    )
    assert run("build", "--select", "dim_date", "--settings", str(settings_path)) == 0
    assert store.table("gold", "dim_date").read().count() == 31

    capsys.readouterr()
    assert run("superseded", "--keep", "1") == 0
    assert capsys.readouterr().out.split() == [first_version.folder.uri]

    settings_path.write_text('{"defaults": {"tier": 2}}')
    assert run("build", "--settings", str(settings_path)) == 1
    assert "no such setting: tier" in capsys.readouterr().err


def test_missing_inputs_are_reported(store, capsys):
    assert cli.main(["build", "--target", store.root.uri]) == 1
    assert (
        "neither in the source folder nor in the bronze layer"
        in capsys.readouterr().err
    )
