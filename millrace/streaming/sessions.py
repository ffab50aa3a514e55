"""Streaming session deduplication that handles duplicate and partial visit records arriving out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from millrace.functions.dates import SECONDS_PER_DAY
from millrace.operators.upsert import upsert
from millrace.plans.layers.sessions import (
    FUNNEL_COUNTS,
    VISIT_KEYS,
    VISITOR_KEY,
    flatten,
    with_channel,
    with_keys,
)
from millrace.sources.exports import LEAN_WEB_SESSIONS
from millrace.sources.store import Table, TableStore
from millrace.streaming.jobs import StreamJob
from millrace.streaming.replay import replay

LIVE_SESSIONS = Table(
    "live_sessions", partition_by="visit_bucket", cluster_by=("session_date",)
)

_IDS_PER_BUCKET = 14 * SECONDS_PER_DAY
_NUM_TIME_BUCKETS = 256
_NUM_HASH_BUCKETS = 16

_SESSION_ATTRIBUTE_COLUMNS = (
    "session_date",
    "session_start",
    "channel",
    "channel_group",
    *FUNNEL_COUNTS,
    "purchase_count",
    "session_revenue_usd",
)


def with_visit_bucket(rows: DataFrame) -> DataFrame:
    """Add the `visit_bucket` partition column used to store and look up a visit.

    It depends only on the visit keys, so all rows of a visit share a partition regardless of date. Most visit IDs
    are derived from timestamps, so a daily delivery touches only a few buckets. An ID that is null or a small
    counter carries no time information, so those visits are hash-partitioned by visitor.
    """
    time_bucket = f"pmod(visit_id div {_IDS_PER_BUCKET}, {_NUM_TIME_BUCKETS})"
    hash_bucket = (
        f"{_NUM_TIME_BUCKETS} + pmod(xxhash64({VISITOR_KEY}), {_NUM_HASH_BUCKETS})"
    )
    return rows.withColumn(
        "visit_bucket",
        expr(f"if(visit_id >= {_IDS_PER_BUCKET}, {time_bucket}, {hash_bucket})"),
    )


def session_rows(export_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the export, select keys, date, start, channel group, sales and `extra_columns`, and add the bucket."""
    columns = (
        *VISIT_KEYS,
        "session_date",
        "session_start",
        "channel_group",
        "purchase_count",
        "session_revenue_usd",
    )
    return with_visit_bucket(
        with_channel(flatten(export_df)).select(*columns, *extra_columns)
    )


def merge_sessions(store: TableStore, rows: DataFrame) -> DataFrame:
    """Upsert `session_rows`, keeping each visit's earliest row. Return the upserted rows and the dates they replace."""
    return upsert(
        store,
        LIVE_SESSIONS,
        rows,
        (*VISIT_KEYS, "visit_bucket"),
        "session_start",
        "session_date",
    )


SESSIONS = StreamJob(
    (LEAN_WEB_SESSIONS,),
    lambda export_df: session_rows(export_df, "channel", *FUNNEL_COUNTS),
    merge_sessions,
)


def stream_staged_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the session stream and return the session table, which matches the batch-built one."""
    sessions = replay(spark, source_dir, SESSIONS).read(LIVE_SESSIONS)
    return with_keys(sessions).select(
        *VISIT_KEYS, "session_key", *_SESSION_ATTRIBUTE_COLUMNS
    )
