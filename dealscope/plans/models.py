"""The dependency graph of warehouse models."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from dealscope.operators.joins import lookup_join
from dealscope.plans import features, predictions, staging, star, summaries
from dealscope.retrieval import descriptions
from dealscope.settings import DEFAULT_SETTINGS, Settings
from dealscope.sources.inputs import read_table, stream_table
from dealscope.sources.scratch import materialize

LARGEST_INPUTS = (
    "crm_activities",
    "crm_line_items",
    "crm_stage_history",
    "crm_opportunities",
)


class Models:
    """Warehouse models for one set of input tables, exposed as lazy DataFrames.

    Accessing a model builds query plans only for it and its dependencies. Nothing is computed, except that the
    feature table first materializes the cleaned deals, which it reads several times, and their median durations.

    Args:
        reader: Returns an input table by name.
        folder: Source directory for batch and streaming input files, if they share one.
        overrides: Inputs or models to use as is, such as tables that are already materialized.
        prefiltered_tables: Inputs for which deduplication only shuffles records with potentially duplicate IDs.
    """

    def __init__(
        self,
        spark: SparkSession,
        reader: Callable[[str], DataFrame],
        settings: Settings = DEFAULT_SETTINGS,
        folder: str | None = None,
        overrides: Mapping[str, DataFrame] | None = None,
        prefiltered_tables: Collection[str] = (),
    ):
        self.spark = spark
        self.settings = settings
        self.folder = folder
        self._read = reader
        self._sieved = prefiltered_tables
        self._given = dict(overrides or {})
        self._stored = set(self._given)
        vars(self).update(self._given)

    @classmethod
    def open(
        cls, spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
    ) -> Models:
        """Create models from a folder of ``<table>.parquet`` inputs, or return an existing instance unchanged."""
        if isinstance(source, Models):
            return source
        return cls(
            spark, partial(read_table, spark, str(source)), settings, str(source)
        )

    def using(self, **overrides: DataFrame) -> Models:
        """Return a new graph with some inputs or models overridden; downstream models use the overrides."""
        return Models(
            self.spark,
            self._read,
            self.settings,
            self.folder,
            self._given | overrides,
            self._sieved,
        )

    def sieving(self) -> Models:
        """Return a graph for large jobs that prefilters the largest inputs, trading extra scans for less shuffle."""
        materialized = {name: vars(self)[name] for name in self._stored}
        return Models(
            self.spark,
            self._read,
            self.settings,
            self.folder,
            materialized,
            LARGEST_INPUTS,
        )

    def under(self, settings: Settings) -> Models:
        """Return a new graph with the same inputs and different settings."""
        return Models(self.spark, self.raw, settings, self.folder)

    def raw(self, table: str) -> DataFrame:
        """Return a raw input table, or its override if there is one."""
        return self._given[table] if table in self._given else self._read(table)

    def arriving(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an input table's files as a streaming DataFrame."""
        if self.folder is None:
            raise ValueError("a stream needs a source folder in which files arrive")
        return stream_table(self.spark, self.folder, table, files_per_batch)

    def get(self, model: str) -> DataFrame:
        """Return a model by name."""
        return getattr(self, model)

    def stored(self, model: str) -> DataFrame:
        """Return a materialized model for reuse, computing it unless it is already materialized or overridden."""
        if model not in self._stored:
            setattr(self, model, materialize(self.get(model), model))
            self._stored.add(model)
        return self.get(model)

    def _versions(self, table: str) -> DataFrame:
        return staging.current_versions(self.raw(table), table, table in self._sieved)

    @cached_property
    def stg_accounts(self) -> DataFrame:
        return staging.accounts(self._versions("crm_accounts"), self.settings)

    @cached_property
    def stg_contacts(self) -> DataFrame:
        return staging.contacts(self._versions("crm_contacts"), self.settings)

    @cached_property
    def stg_users(self) -> DataFrame:
        return staging.users(self._versions("crm_users"), self.settings)

    @cached_property
    def stg_opportunities(self) -> DataFrame:
        return staging.opportunities(self._versions("crm_opportunities"), self.settings)

    @cached_property
    def stg_line_items(self) -> DataFrame:
        return staging.line_items(self._versions("crm_line_items"), self.settings)

    @cached_property
    def stg_stage_history(self) -> DataFrame:
        return staging.stage_history(self._versions("crm_stage_history"), self.settings)

    @cached_property
    def stg_activities(self) -> DataFrame:
        return staging.activities(self._versions("crm_activities"), self.settings)

    @cached_property
    def stg_contracts(self) -> DataFrame:
        return staging.contracts(self._versions("crm_contracts"), self.settings)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.products(self._versions("crm_products"), self.settings)

    @cached_property
    def agent_performance(self) -> DataFrame:
        return summaries.agent_performance(self.stg_opportunities, self.settings)

    @cached_property
    def client_deal_history(self) -> DataFrame:
        return summaries.client_deal_history(self.stg_opportunities, self.settings)

    @cached_property
    def deal_activity_summary(self) -> DataFrame:
        return summaries.deal_activity_summary(self.stg_activities, self.settings)

    @cached_property
    def deal_line_item_summary(self) -> DataFrame:
        return summaries.deal_line_item_summary(self.stg_line_items)

    @cached_property
    def deal_stage_durations(self) -> DataFrame:
        return summaries.deal_stage_durations(self.stg_stage_history)

    @cached_property
    def dim_account(self) -> DataFrame:
        return star.dim_account(
            self.stg_accounts, self.client_deal_history, self.settings
        )

    @cached_property
    def dim_user(self) -> DataFrame:
        return star.dim_user(self.stg_users, self.agent_performance, self.settings)

    @cached_property
    def dim_product(self) -> DataFrame:
        return star.dim_product(self.stg_products)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.spark, self.settings)

    @cached_property
    def fact_opportunities(self) -> DataFrame:
        return self._deal_fact(self.stg_opportunities, self.client_deal_history)

    def _deal_fact(
        self, deals: DataFrame, clients: DataFrame, *passthrough_cols: str
    ) -> DataFrame:
        return star.fact_opportunities(
            deals,
            users=self.stg_users,
            performance=self.agent_performance,
            clients=clients,
            engagement=self.deal_activity_summary,
            line_totals=self.deal_line_item_summary,
            stage_durations=self.deal_stage_durations,
            contracts=self.stg_contracts,
            settings=self.settings,
            carried=passthrough_cols,
        )

    def _deal_fact_with_account(self) -> DataFrame:
        """Add ``account`` to the fact table by lookup join if it is materialized, else via the client history join."""
        if "fact_opportunities" in self._stored:
            accounts = self.dim_account.selectExpr(
                "account_sk", features.ACCOUNT_STRUCT
            )
            return lookup_join(self.fact_opportunities, accounts, "account_sk")
        accounts = self.dim_account.selectExpr("account_id", features.ACCOUNT_STRUCT)
        clients = self.client_deal_history.join(accounts, "account_id", "full")
        return self._deal_fact(self.stg_opportunities, clients, "account")

    @cached_property
    def fact_line_items(self) -> DataFrame:
        return star.fact_line_items(self.stg_line_items, self.stg_opportunities)

    @cached_property
    def fact_stage_history(self) -> DataFrame:
        return star.fact_stage_history(self.stg_stage_history, self.stg_opportunities)

    @cached_property
    def fact_opportunities_scored(self) -> DataFrame:
        """The deal fact table with predictions, joined while still partitioned by deal unless already materialized."""
        if "fact_opportunities" in self._stored:
            return star.with_prediction(
                self.fact_opportunities, self.latest_predictions
            )
        deals = star.with_prediction(self.stg_opportunities, self.latest_predictions)
        return self._deal_fact(
            deals,
            self.client_deal_history,
            *deals.drop(*self.stg_opportunities.columns).columns,
        )

    @cached_property
    def deal_features(self) -> DataFrame:
        medians = features.median_days_to_close(self.stored("stg_opportunities"))
        return features.deal_features(
            self._deal_fact_with_account(), medians, self.settings
        )

    @cached_property
    def described_deals(self) -> DataFrame:
        """The feature table with each deal's ``description``."""
        return descriptions.with_description(
            self.deal_features, self.stg_opportunities, self.stg_users
        )

    @cached_property
    def latest_predictions(self) -> DataFrame:
        return predictions.latest_predictions(self.raw("ml_predictions"))

    @cached_property
    def latest_replies(self) -> DataFrame:
        return predictions.latest_replies(self.raw("llm_responses"))

    @cached_property
    def model_comparison(self) -> DataFrame:
        return predictions.model_comparison(
            self.latest_predictions, self.latest_replies, self.settings
        )

    @cached_property
    def scored_deals(self) -> DataFrame:
        """Cleaned deals with their latest prediction; most reports need only this, not the full scored fact table."""
        return star.with_prediction(self.stg_opportunities, self.latest_predictions)


Source = str | Models
