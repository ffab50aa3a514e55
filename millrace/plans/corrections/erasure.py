"""Erase visitors, such as bots or people who request deletion, from every warehouse layer.

The daily run rebuilds the warehouse from the exports, so permanent erasure requires deleting from those too.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from millrace.functions.channels import session_channel_group
from millrace.operators.frames import union_by_name
from millrace.operators.keysets import KeySet
from millrace.operators.removal import delete_rows
from millrace.plans.behaviour.robots import find_high_activity_days
from millrace.plans.layers.facts import (
    CONVERSION_FUNNEL,
    FACT_KEYS,
    funnel_fact,
    refresh_performance,
)
from millrace.plans.layers.raw import (
    RAW_SESSIONS,
    RAW_SPEND,
    load_sessions,
    load_spend,
    read_shards,
)
from millrace.plans.layers.sessions import (
    STAGED_SESSIONS,
    VISITOR_KEY,
    from_staged,
    write_staged,
)
from millrace.plans.runs.steps import NO_DELAY_POLICY, Policy, run_steps
from millrace.plans.runs.warehouse import (
    Published,
    Warehouse,
    build_silver_models,
    write_facts,
)
from millrace.sources.exports import AD_SPEND
from millrace.sources.scratch import materialise, scratch_scope
from millrace.sources.store import Partitions, Table, TableStore

log = logging.getLogger(__name__)


def erase_visitors(
    warehouse: Warehouse, visitors: DataFrame, policy: Policy = NO_DELAY_POLICY
) -> list[str]:
    """Delete all rows for any number of `full_visitor_id` values and refresh both fact tables. Null ids are ignored.

    Only date partitions containing those visitors are rewritten, so the operation is idempotent. Returns the replaced
    folders, which still contain deleted rows: the erasure is complete once a retention job has removed them.
    """
    spark = visitors.sparkSession

    def erase_sessions_and_refresh_facts() -> None:
        silver = TableStore(spark, warehouse.silver)
        gold = TableStore(spark, warehouse.gold)
        if affected_partitions := _erase_from_table(
            silver, STAGED_SESSIONS, visitor_ids.toDF("user_pseudo_id")
        ):
            sessions = from_staged(silver.read(STAGED_SESSIONS, affected_partitions))
            refresh_performance(
                gold, sessions, Published(spark, warehouse).spend, affected_partitions
            )
            gold.replace_partitions(
                CONVERSION_FUNNEL, affected_partitions, funnel_fact(sessions)
            )
            # Commit gold first: if the job fails between commits, silver still identifies the partitions to refresh.
            gold.commit()
            silver.commit()

    def erase_raw_rows() -> None:
        raw = TableStore(spark, warehouse.raw)
        if _erase_from_table(raw, RAW_SESSIONS, visitor_ids):
            raw.commit()

    with scratch_scope():
        visitor_ids = materialise(
            visitors.select(VISITOR_KEY).dropna().distinct(), "erased"
        )
        steps = {
            "erase_sessions": erase_sessions_and_refresh_facts,
            "erase_raw_rows": erase_raw_rows,
        }
        run_steps(spark, warehouse.run_state, f"erasure {uuid.uuid4()}", steps, policy)
    return warehouse.unused_folders(spark)


def visitor_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Erase bots and shared browser ids, then return each layer's totals per day and channel group."""
    tables = Published(spark, _build_without_quality_gates(spark, source_dir))
    replaced_folders = erase_visitors(
        tables.warehouse, find_high_activity_days(tables.raw)
    )
    log.info("%d replaced folders await removal", len(replaced_folders))

    def select_keys_with_counter(
        df: DataFrame, date_column: str, count_column: str
    ) -> DataFrame:
        keys = col(date_column).alias("activity_date"), session_channel_group(
            "channel_grouping"
        ).alias("channel_group")
        return df.select(*keys, lit(1).alias(count_column))

    layers = union_by_name(
        select_keys_with_counter(tables.raw, "event_date", "raw_rows"),
        select_keys_with_counter(tables.sessions, "session_date", "staged_rows"),
        tables.fact.select(
            *FACT_KEYS, "sessions", "users", "purchases", "revenue_usd", "spend_usd"
        ),
        tables.funnel.select(*FACT_KEYS, "view_item_events"),
    )
    sums = (F.sum(name).alias(name) for name in layers.drop(*FACT_KEYS).columns)
    return (
        layers.filter("activity_date IS NOT NULL")
        .groupBy(*FACT_KEYS)
        .agg(*sums)
        .fillna(0)
    )


def _erase_from_table(
    store: TableStore, table: Table, visitor_ids: DataFrame
) -> Partitions:
    """Delete the visitors' rows and return the rewritten partitions. Other partitions have only their ids scanned."""
    return delete_rows(store, table, KeySet(visitor_ids, visitor_ids.columns))


def _build_without_quality_gates(spark: SparkSession, source_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    raw, silver, gold = (
        TableStore(spark, root)
        for root in (warehouse.raw, warehouse.silver, warehouse.gold)
    )
    export = read_shards(spark, source_dir, None)
    load_sessions(raw, export)
    load_spend(raw, AD_SPEND.read_verified(spark, source_dir), None)
    write_staged(silver, export)
    silver.commit()
    write_facts(
        gold,
        build_silver_models(silver.read(STAGED_SESSIONS), raw.read(RAW_SPEND)),
        keys_are_unique=False,
    )
    gold.commit()
    return warehouse
