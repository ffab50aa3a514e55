"""Merge late-arriving rows into a stored session table, with the same result as a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, when

from millrace.operators.upsert import (
    get_replaced_rows,
    find_rows_to_upsert,
    delete_and_insert_rows,
)
from millrace.plans.layers.raw import is_on_time
from millrace.plans.layers.sessions import (
    VISIT_KEYS,
    deduplicate_visits,
    flatten,
    with_channel,
)
from millrace.sources.exports import WEB_SESSIONS
from millrace.sources.store import Table, TableStore

# Flattened sessions with an `outcome`: whether a merge has `inserted` or `updated` them or left them `unchanged`.
MERGED_SESSIONS = Table(
    "merged_sessions", partition_by="session_date", cluster_by=("device_category",)
)


def build_sessions(store: TableStore, raw: DataFrame) -> None:
    """Overwrite the table with the deduplicated sessions from `raw`."""
    sessions = deduplicate_visits(flatten(raw))
    store.publish(MERGED_SESSIONS, sessions.withColumn("outcome", lit("unchanged")))


def merge_late_rows(store: TableStore, late_rows: DataFrame) -> None:
    """Insert new visits and replace stored ones with earlier-starting rows, which may change their date partition."""
    upserts = find_rows_to_upsert(
        store, MERGED_SESSIONS, flatten(late_rows), VISIT_KEYS, rank="session_start"
    )
    if upserts.isEmpty():
        return
    outcome = when(isnull("displaced"), "inserted").otherwise("updated")
    delete_and_insert_rows(
        store,
        MERGED_SESSIONS,
        VISIT_KEYS,
        get_replaced_rows(upserts),
        upserts.withColumn("outcome", outcome),
    )
    store.commit()


def incremental_session_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the session table from on-time rows, merge the late-arriving rows twice, and return the result."""
    store = TableStore.temporary(spark)
    export = WEB_SESSIONS.read(spark, source_dir)
    build_sessions(store, export.filter(is_on_time()))
    for _ in range(2):
        merge_late_rows(store, export.filter(~is_on_time()))
    return with_channel(store.read(MERGED_SESSIONS)).select(
        *VISIT_KEYS,
        "session_date",
        "session_start",
        "channel_group",
        "purchase_count",
        "session_revenue_usd",
        "outcome",
    )
