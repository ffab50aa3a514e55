"""Incrementally maintained visitor profiles.

A profile is stored as partial aggregates, one per visit bucket in which the visitor has sessions. A micro-batch
recomputes only the affected ones, from buckets it already reads, and appends them as a new version. Its cost therefore
scales with batch size, not with the length of visitor history. `read_profiles` merges the latest partial profiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, isnotnull, lit

from millrace.functions.measures import sum_usd
from millrace.operators.dedupe import deduplicate_by_key
from millrace.operators.keysets import KeySet
from millrace.plans.layers.sessions import SESSION_ORDER, IS_COMPLETE, VISITOR_KEY
from millrace.sources.exports import LEAN_WEB_SESSIONS
from millrace.sources.store import Table, TableStore
from millrace.streaming.jobs import StreamJob, count_applied_batches
from millrace.streaming.replay import replay
from millrace.streaming.sessions import LIVE_SESSIONS, merge_sessions, session_rows

PARTIAL_PROFILES = Table(
    "visitor_profile_parts", partition_by="visit_bucket", cluster_by=(VISITOR_KEY,)
)

_PARTIAL_PROFILE_KEY = (VISITOR_KEY, "visit_bucket")


def build_partial_profiles(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions per visitor and bucket. A group with no complete session still yields an empty profile."""
    touchpoint = f"struct({', '.join(SESSION_ORDER)}, channel_group)"
    session_metrics = sessions.withColumn("counts", expr(IS_COMPLETE)).selectExpr(
        *_PARTIAL_PROFILE_KEY,
        "bigint(counts) AS sessions",
        "if(counts, purchase_count, 0) AS purchases",
        "if(counts, session_revenue_usd, 0) AS revenue_usd",
        f"if(counts, {touchpoint}, NULL) AS first",
        f"if(counts, {touchpoint}, NULL) AS last",
        "if(counts AND purchase_count > 0, session_start, NULL) AS first_purchase_start",
    )
    return session_metrics.groupBy(*_PARTIAL_PROFILE_KEY).agg(
        *_build_merge_aggregates()
    )


def update_profiles(store: TableStore, batch: DataFrame) -> None:
    """Upsert sessions and recompute the affected partial profiles, dropping sessions superseded by an earlier row."""
    changed_keys = KeySet(
        merge_sessions(store, batch).filter(isnotnull(VISITOR_KEY)),
        _PARTIAL_PROFILE_KEY,
        "visit_bucket",
    )
    partial_profiles = build_partial_profiles(
        changed_keys.keep_in(store.read(LIVE_SESSIONS, changed_keys.partitions))
    )
    store.append(
        PARTIAL_PROFILES,
        partial_profiles.withColumn("version", lit(count_applied_batches(store))),
    )
    if fragmented := store.fragmented(PARTIAL_PROFILES):
        store.replace_partitions(
            PARTIAL_PROFILES,
            fragmented,
            _get_latest_partial_profiles(store.read(PARTIAL_PROFILES, fragmented)),
        )


VISITOR_PROFILES = StreamJob((LEAN_WEB_SESSIONS,), session_rows, update_profiles)


def read_profiles(store: TableStore) -> DataFrame:
    """Return one row per visitor with a complete session. Visitor filters are pushed down to the sorted files."""
    profiles = (
        _get_latest_partial_profiles(store.read(PARTIAL_PROFILES))
        .groupBy(VISITOR_KEY)
        .agg(*_build_merge_aggregates())
    )
    return profiles.filter("sessions > 0").selectExpr(
        VISITOR_KEY,
        "sessions",
        "purchases",
        "revenue_usd",
        "first.session_start AS first_start",
        "first.channel_group AS first_group",
        "last.session_start AS last_start",
        "last.channel_group AS last_group",
        "first_purchase_start",
    )


def stream_visitor_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the session stream and return each visitor's first and latest channel, sessions, purchases and revenue."""
    return read_profiles(replay(spark, source_dir, VISITOR_PROFILES))


def _get_latest_partial_profiles(partial_profiles: DataFrame) -> DataFrame:
    return deduplicate_by_key(partial_profiles, _PARTIAL_PROFILE_KEY, desc("version"))


def _build_merge_aggregates() -> list[Column]:
    """Build the aggregate expressions that merge profiles covering disjoint sets of sessions."""
    return [
        F.sum("sessions").alias("sessions"),
        F.sum("purchases").alias("purchases"),
        sum_usd("revenue_usd").alias("revenue_usd"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min("first_purchase_start").alias("first_purchase_start"),
    ]
