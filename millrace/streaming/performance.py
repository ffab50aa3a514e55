"""Incremental updates to the daily channel fact table from a session stream and a spend stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from millrace.functions.measures import sum_usd
from millrace.operators.frames import union_by_name
from millrace.operators.upsert import get_replaced_rows
from millrace.plans.layers.facts import CHANNEL_PERFORMANCE, refresh_performance
from millrace.plans.layers.sessions import with_keys
from millrace.plans.layers.spend import build_spend_view
from millrace.sources.exports import AD_SPEND, LEAN_WEB_SESSIONS
from millrace.sources.store import (
    Table,
    TableStore,
    in_partitions,
    collect_partition_values,
)
from millrace.streaming.jobs import StreamJob
from millrace.streaming.replay import replay
from millrace.streaming.sessions import LIVE_SESSIONS, merge_sessions, session_rows

# Total spend ingested so far, with one row per day and channel group.
SPEND_TOTALS = Table("spend_totals")

# Index for pruning the live sessions' partitions by date: one row per session date and visit bucket.
BUCKETS_BY_DAY = Table("buckets_by_day")


def both_streams(export_df: DataFrame, spend: DataFrame) -> DataFrame:
    """Union the streams into rows with either a `session` or a `spend` struct, so the fact table has one writer."""
    return union_by_name(
        session_rows(export_df).select(struct("*").alias("session")),
        build_spend_view(spend).select(
            struct("spend_date", "channel_group", "daily_spend_usd").alias("spend")
        ),
    )


def update_fact(store: TableStore, batch: DataFrame) -> None:
    """Merge a micro-batch, then recompute the days with added or removed sessions or new spend.

    Distinct user counts are non-additive, so those days are re-aggregated from the sessions,
    reading only the buckets that contain them.
    """
    upserted = merge_sessions(
        store, batch.filter("session IS NOT NULL").select("session.*")
    )
    new_spend = batch.filter("spend IS NOT NULL").select("spend.*")
    store.declare(SPEND_TOTALS, like=new_spend)
    grouped_spend = union_by_name(store.read(SPEND_TOTALS), new_spend).groupBy(
        "spend_date", "channel_group"
    )
    store.replace(
        SPEND_TOTALS,
        grouped_spend.agg(sum_usd("daily_spend_usd").alias("daily_spend_usd")),
    )

    day_buckets = upserted.select("session_date", "visit_bucket")
    store.declare(BUCKETS_BY_DAY, like=day_buckets)
    store.replace(
        BUCKETS_BY_DAY,
        union_by_name(store.read(BUCKETS_BY_DAY), day_buckets).distinct(),
    )

    changes = union_by_name(
        day_buckets,
        get_replaced_rows(upserted),
        new_spend.selectExpr("spend_date AS session_date"),
    )
    days = collect_partition_values(changes, "session_date") - {None}
    buckets = collect_partition_values(
        store.read(BUCKETS_BY_DAY).filter(in_partitions("session_date", days)),
        "visit_bucket",
    )
    refresh_performance(
        store,
        with_keys(store.read(LIVE_SESSIONS, buckets)),
        store.read(SPEND_TOTALS),
        days,
    )


PERFORMANCE = StreamJob((LEAN_WEB_SESSIONS, AD_SPEND), both_streams, update_fact)


def stream_channel_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the session and spend streams and return the channel fact table, which excludes null dates."""
    return replay(spark, source_dir, PERFORMANCE).read(CHANNEL_PERFORMANCE)
