"""Storage locations and models of the raw, silver and gold layers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.campaigns.current_list import CAMPAIGNS, REJECTED_LINES
from millrace.plans.campaigns.history import CAMPAIGN_HISTORY
from millrace.plans.layers.facts import (
    CHANNEL_PERFORMANCE,
    CONVERSION_FUNNEL,
    funnel_fact,
    build_performance_fact,
)
from millrace.plans.layers.raw import RAW_SESSIONS, RAW_SPEND
from millrace.plans.layers.sessions import (
    CHANNEL_VIEW,
    STAGED_SESSIONS,
    channel_view,
    complete,
    from_staged,
)
from millrace.plans.layers.spend import SPEND_VIEW, build_spend_view
from millrace.sources.scratch import create_scratch_folder
from millrace.sources.store import Table, TableStore

Models = dict[str, DataFrame]

FACT_TABLES = (CHANNEL_PERFORMANCE, CONVERSION_FUNNEL)


@dataclass(frozen=True)
class Warehouse:
    """The root folders of the raw tables, the cleaned (silver) tables and the fact (gold) tables."""

    raw: str
    silver: str
    gold: str

    @classmethod
    def under(cls, root: str) -> Warehouse:
        return cls(f"{root}/raw", f"{root}/silver", f"{root}/gold")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        return cls.under(create_scratch_folder(spark, "warehouse"))

    @property
    def run_state(self) -> str:
        return f"{self.gold}/_runs"

    @property
    def homes(self) -> dict[Table, str]:
        """Mapping from each table in the daily run to its layer's root folder."""
        return {
            **dict.fromkeys(
                (RAW_SESSIONS, RAW_SPEND, CAMPAIGNS, REJECTED_LINES), self.raw
            ),
            **dict.fromkeys((CAMPAIGN_HISTORY, STAGED_SESSIONS), self.silver),
            **dict.fromkeys(FACT_TABLES, self.gold),
        }

    def store_of(self, spark: SparkSession, table: Table) -> TableStore:
        return TableStore(spark, self.homes[table])

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        return self.store_of(spark, table).read(table)

    def unused_folders(self, spark: SparkSession) -> list[str]:
        """List the folders of superseded loads and partitions across all layers."""
        return [
            path
            for root in sorted({*self.homes.values()})
            for path in TableStore(spark, root).unused_folders()
        ]

    def register_views(self, spark: SparkSession) -> None:
        """Register temp views for the current snapshot of each published table and for the two silver views."""
        stores = {root: TableStore(spark, root) for root in set(self.homes.values())}
        models = {
            table.name: stores[root].read(table)
            for table, root in self.homes.items()
            if stores[root].has(table)
        }
        if STAGED_SESSIONS.name in models and RAW_SPEND.name in models:
            models |= build_silver_models(
                models[STAGED_SESSIONS.name], models[RAW_SPEND.name]
            )
        register_temp_views(models)


@dataclass(frozen=True)
class Published:
    """Accessors that expose a warehouse's tables as input DataFrames for the analyses."""

    spark: SparkSession
    warehouse: Warehouse

    @property
    def raw(self) -> DataFrame:
        return self.warehouse.read(self.spark, RAW_SESSIONS)

    @property
    def sessions(self) -> DataFrame:
        return from_staged(self.warehouse.read(self.spark, STAGED_SESSIONS))

    @property
    def complete(self) -> DataFrame:
        return complete(self.sessions)

    @property
    def spend(self) -> DataFrame:
        return build_spend_view(self.warehouse.read(self.spark, RAW_SPEND))

    @property
    def history(self) -> DataFrame:
        return self.warehouse.read(self.spark, CAMPAIGN_HISTORY)

    @property
    def fact(self) -> DataFrame:
        return self.warehouse.read(self.spark, CHANNEL_PERFORMANCE)

    @property
    def funnel(self) -> DataFrame:
        return self.warehouse.read(self.spark, CONVERSION_FUNNEL)

    @property
    def models(self) -> Models:
        staged_df, raw_spend_df = (
            self.warehouse.read(self.spark, table)
            for table in (STAGED_SESSIONS, RAW_SPEND)
        )
        store = TableStore(self.spark, self.warehouse.gold)
        return build_silver_models(staged_df, raw_spend_df) | {
            table.name: store.read(table) for table in FACT_TABLES
        }


def build_silver_models(staged_df: DataFrame, raw_spend_df: DataFrame) -> Models:
    """Return the staged sessions, spend view and channel view, keyed by name."""
    return {
        STAGED_SESSIONS.name: staged_df,
        SPEND_VIEW: build_spend_view(raw_spend_df),
        CHANNEL_VIEW: channel_view(staged_df),
    }


def build_gold_models(silver: Models, keys_are_unique: bool) -> Models:
    """Return both fact tables, keyed by name."""
    return {
        CHANNEL_PERFORMANCE.name: build_performance_fact(
            silver[CHANNEL_VIEW], silver[SPEND_VIEW], keys_are_unique
        ),
        CONVERSION_FUNNEL.name: funnel_fact(silver[CHANNEL_VIEW]),
    }


def write_facts(store: TableStore, silver: Models, keys_are_unique: bool) -> Models:
    """Write both fact tables without committing, and read them back for testing."""
    gold = build_gold_models(silver, keys_are_unique)
    for table in FACT_TABLES:
        store.replace(table, gold[table.name])
    return {table.name: store.read(table) for table in FACT_TABLES}


def register_temp_views(models: Models) -> None:
    for name, df in models.items():
        df.createOrReplaceTempView(name)
