"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from dealscope import queries
from dealscope.jobs import (
    ingest,
    inputs,
    profile,
    refresh,
    reporting,
    scoring,
    second_opinion,
    training,
    warehouse,
)
from dealscope.learning.registry import LEAK_FREE_MODEL, WIN_MODEL, Registry
from dealscope.plans import measures, semantic
from dealscope.plans.models import Models
from dealscope.retrieval import generation
from dealscope.session import build_session
from dealscope.settings import DEFAULT_SETTINGS, Settings
from dealscope.sources.files import Location
from dealscope.sources.store import NotPublished, Store
from dealscope.streaming import records, scores

MAX_DISPLAY_ROWS = 40


@dataclass(frozen=True)
class Run:
    """Parsed options, store and settings passed to each subcommand handler."""

    options: argparse.Namespace
    store: Store
    settings: Settings

    def fresh_models(self) -> Models:
        """Return the models computed from the current inputs."""
        return inputs.open_models(self.store, self.options.source, self.settings)

    def models(self, *rebuilt: str) -> Models:
        """Return the models, using materialized warehouse tables where available."""
        return warehouse.with_stored_tables(self.fresh_models(), self.store, rebuilt)

    def features(self) -> DataFrame:
        return self.models().stored("deal_features")

    def supplied_vectors(self) -> DataFrame | None:
        return (
            None
            if self.options.text_vectors
            else self.fresh_models().raw("deal_embeddings")
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and display its result, if any, or write it to ``--output``."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dealscope").setLevel(logging.INFO)
    spark = build_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )
    store = Store(spark, options.target) if options.target else Store.temporary(spark)
    try:
        result = options.handler(Run(options, store, _load_settings(options)))
    except (NotPublished, FileNotFoundError, ValueError) as error:
        print(f"dealscope: {error}", file=sys.stderr)
        return 1
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=40)
    return 0


def _load_settings(options: argparse.Namespace) -> Settings:
    settings = (
        Settings.from_json(json.loads(options.settings.read_text()))
        if options.settings
        else DEFAULT_SETTINGS
    )
    return replace(settings, as_of=options.as_of or settings.as_of)


def _ingest(run: Run) -> DataFrame:
    """Load a folder of CSV exports into the bronze layer."""
    return ingest.profile_columns(
        ingest.ingest_csv_folder(run.options.exports, run.store)
    )


def _import_history(run: Run) -> None:
    """Start the store's prediction and reply logs from the supplied ones."""
    inputs.import_history(run.store, run.options.source)


def _build(run: Run) -> DataFrame:
    """Build and check the warehouse."""
    return warehouse.build(
        run.fresh_models(), run.store, run.options.select, run.options.run_id
    )


def _account_activity(run: Run) -> DataFrame:
    """Refresh each account's last activity date; shows the accounts that changed."""
    return warehouse.refresh_account_activity(run.fresh_models(), run.store).filter(
        "is_changed"
    )


def _profile(run: Run) -> DataFrame:
    """Write the profile reports of the feature table."""
    return profile.profile_features(run.models(), run.store)


def _train(run: Run) -> None:
    """Train and register the next version of the classifier."""
    if run.options.leak_free:
        train = training.train_leak_free_model
        features = training.leak_free_features(run.fresh_models())
    else:
        train = training.train_win_model
        features = run.features()
    if train(features, run.store, run_id=run.options.run_id) is None:
        raise ValueError("the training years need both won and lost deals")


def _runs(run: Run) -> None:
    """Print the record of every training run, one JSON object per line."""
    for record in Registry(
        run.store, LEAK_FREE_MODEL if run.options.leak_free else WIN_MODEL
    ).runs():
        print(json.dumps(record))


def _tune(run: Run) -> DataFrame:
    """Choose the newest model's decision threshold."""
    return training.tune_decision_threshold(run.features(), run.store).filter(
        "is_chosen OR is_best_f1"
    )


def _explain(run: Run) -> DataFrame:
    """Explain the newest model on the test deals."""
    return training.explain_win_model(run.features(), run.store)


def _score(run: Run) -> DataFrame:
    """Score the open deals into a staging CSV, without training."""
    return scoring.score_open_deals(
        run.features(), run.store, run.settings, run.options.run_id
    )


def _publish(run: Run) -> DataFrame:
    """Append a staging CSV to the prediction log and refresh the scored deal table."""
    path = run.options.staging
    staging = (
        Location(run.store.spark, path)
        if path
        else scoring.staged_batches(run.store).newest().folder
    )
    return scoring.publish_predictions(
        staging, run.models(refresh.SCORED_TABLE), run.store
    ).filter("appended_rows > 0")


def _refresh(run: Run) -> DataFrame:
    """Build, train, tune, score and publish. Run again on the same inputs and day, it resumes."""
    source = (
        Location(run.store.spark, run.options.source)
        if run.options.source
        else run.store.root / "bronze"
    )
    run_id = run.options.run_id or refresh.run_id_for(source, run.settings)
    return refresh.full_refresh(run.fresh_models(), run.store, run_id)


def _vector_store(run: Run) -> DataFrame:
    """Rebuild the searchable store of closed deals."""
    deals = run.models().stored("described_deals")
    return second_opinion.build_vector_store(
        deals, run.supplied_vectors(), run.store
    ).drop("vector")


def _second_opinion(run: Run) -> DataFrame:
    """Score the undecided deals with the language model."""
    models, store = run.models(), run.store
    if run.options.replay:
        reply_source = second_opinion.replaying(models.raw("llm_responses"))
    else:
        now = datetime.combine(run.settings.as_of, scoring.utc_now().time())
        reply_source = second_opinion.asking(
            generation.configured_model(store.spark), store, now
        )
    deals = models.stored("described_deals")
    results = second_opinion.score_undecided_deals(
        deals, run.supplied_vectors(), reply_source, store, run.settings
    )
    return results.drop("vector", "neighbour_ids")


def _compare(run: Run) -> DataFrame:
    """Compare the classifier with the language model."""
    return scoring.compare_models(run.fresh_models(), run.store)


def _reporting(run: Run) -> DataFrame:
    """Refresh the seven reporting tables, without training or scoring."""
    return semantic.join_reporting_tables(
        reporting.refresh(run.fresh_models(), run.store, run.options.run_id)
    )


def _stream(run: Run) -> DataFrame:
    """Apply newly arrived input files to a live table, and show that table."""
    store = run.store
    settings = run.settings
    interval = run.options.every
    models = run.fresh_models()
    read_stream = partial(models.arriving, files_per_batch=run.options.files_per_batch)
    match run.options.table:
        case "predictions":
            scores.start_latest_predictions(
                read_stream("ml_predictions"), store, interval
            ).awaitTermination()
            return scores.scored_deals(models.stg_opportunities, store)
        case "alerts":
            deals = models.stored("stg_opportunities")
            scores.start_risk_alerts(
                read_stream("ml_predictions"), deals, store, interval
            ).awaitTermination()
            return scores.risk_alerts(store)
        case "disagreements":
            logs = read_stream("ml_predictions"), read_stream("llm_responses")
            scores.start_model_disagreements(*logs, store, interval).awaitTermination()
            return scores.model_disagreements(store)
        case "opportunities":
            records.start_opportunity_merge(
                read_stream("crm_opportunities"), store, interval
            ).awaitTermination()
            return records.merged_opportunities(store, settings)
        case _:
            records.start_deal_engagement(
                read_stream("crm_activities"), store, settings, interval
            ).awaitTermination()
            return records.deal_engagement_as_of(store, settings)


def _queries(run: Run) -> None:
    """List the ready-made queries and what each returns."""
    for name, query in queries.catalogue().items():
        print(f"{name:30}{query.__doc__}")


def _query(run: Run) -> DataFrame:
    """Run one of the ready-made queries."""
    return queries.catalogue()[run.options.name](run.store.spark, run.models())


def _measure(run: Run) -> DataFrame:
    """Evaluate business measures, sliced by any columns of the star schema."""
    filters = {
        column: values.split(",")
        for column, _, values in (term.partition("=") for term in run.options.where)
    }
    return semantic.measure(
        run.models(), run.options.subject, run.options.names, run.options.by, filters
    )


def _sql(run: Run) -> DataFrame:
    """Run Spark SQL over the reporting tables and the views silver_<model>, gold_<model> and ml_<model>."""
    warehouse.attach(run.fresh_models(), run.store)
    reporting.register_views(run.store)
    return run.store.spark.sql(run.options.statement)


def _superseded(run: Run) -> None:
    """Print the folders of old warehouse tables, which your retention policy may delete."""
    for name, layer in warehouse.LAYER_BY_MODEL.items():
        for folder in run.store.table(layer, name).superseded(run.options.keep):
            print(folder.uri)


_OPTIONS = {
    "--source": dict(
        help="folder of <table>.parquet inputs (default: the target's bronze layer)"
    ),
    "--as-of": dict(
        type=date.fromisoformat,
        help=f"the day that counts as today (default: {DEFAULT_SETTINGS.as_of})",
    ),
    "--settings": dict(
        type=Path, help="JSON file of business rules that differ from the defaults"
    ),
    "--output": dict(
        help="write the whole result to this new Parquet folder instead of showing its start"
    ),
    "--master": dict(help="Spark master, when not started by spark-submit"),
    "--conf": dict(
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    ),
    "exports": dict(help="folder of <table>.csv files"),
    "--select": dict(
        nargs="+",
        default=[],
        metavar="NAME",
        help="layers or models to build (default: all)",
    ),
    "--run-id": dict(help="name of the run; give it again to resume after a stop"),
    "--leak-free": dict(
        action="store_true",
        help="the model that knows only what was known at Negotiation entry",
    ),
    "--staging": dict(help="CSV file or folder (default: the one staged last)"),
    "--text-vectors": dict(
        action="store_true",
        help="use vectors of the deals' descriptions, not deal_embeddings",
    ),
    "--replay": dict(
        action="store_true",
        help="use the day's logged replies instead of asking the model",
    ),
    "table": dict(
        choices=(
            "predictions",
            "alerts",
            "disagreements",
            "opportunities",
            "engagement",
        )
    ),
    "--every": dict(
        help="keep running at this interval, such as '1 minute' (default: stop when caught up)"
    ),
    "--files-per-batch": dict(type=int, help="most files to take into one batch"),
    "name": dict(
        choices=list(queries.catalogue()),
        metavar="NAME",
        help="one of those that 'queries' lists",
    ),
    "names": dict(
        nargs="+",
        choices=list(measures.MEASURES),
        metavar="MEASURE",
        help="%(choices)s",
    ),
    "--subject": dict(
        choices=semantic.SUBJECTS, default="deals", help="the rows to measure"
    ),
    "--by": dict(nargs="+", default=[], metavar="COLUMN", help="columns to group by"),
    "--where": dict(nargs="+", default=[], metavar="COLUMN=A,B", help="values to keep"),
    "statement": dict(help="a Spark SQL query"),
    "--keep": dict(
        type=int, default=2, help="newest versions to keep (default: %(default)s)"
    ),
}
_COMMON_OPTIONS = (
    "--source",
    "--as-of",
    "--settings",
    "--output",
    "--master",
    "--conf",
)

# Maps each handler to the options it takes in addition to the common ones. Subcommands are named after their handlers.
_COMMANDS = {
    _ingest: ["exports"],
    _import_history: [],
    _build: ["--select", "--run-id"],
    _account_activity: [],
    _profile: [],
    _train: ["--leak-free", "--run-id"],
    _tune: [],
    _explain: [],
    _score: ["--run-id"],
    _publish: ["--staging"],
    _refresh: ["--run-id"],
    _vector_store: ["--text-vectors"],
    _second_opinion: ["--text-vectors", "--replay"],
    _compare: [],
    _reporting: ["--run-id"],
    _stream: ["table", "--every", "--files-per-batch"],
    _runs: ["--leak-free"],
    _superseded: ["--keep"],
    _queries: [],
    _query: ["name"],
    _measure: ["names", "--subject", "--by", "--where"],
    _sql: ["statement"],
}
_COMMANDS_WITHOUT_STORE = (_queries, _query, _measure)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dealscope", description="CRM analytics and win prediction on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, command_options in _COMMANDS.items():
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        subparser.add_argument(
            "--target",
            required=handler not in _COMMANDS_WITHOUT_STORE,
            help="root folder of the store",
        )
        for option in (*command_options, *_COMMON_OPTIONS):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser
