"""Sliding-window funnel event counts per channel group, to detect a broken checkout within an hour."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count_if,
    expr,
    inline,
    timestamp_millis,
    window,
)

from millrace.functions.channels import session_channel_group
from millrace.functions.dates import month_start, to_utc_date
from millrace.functions.hits import ACTIONS, FUNNEL
from millrace.operators.frames import union_by_name
from millrace.operators.upsert import upsert
from millrace.plans.layers.sessions import VISIT_KEYS
from millrace.sources.exports import LEAN_WEB_SESSIONS
from millrace.sources.store import Table, TableStore, collect_partition_values
from millrace.streaming.jobs import StreamJob
from millrace.streaming.replay import replay
from millrace.streaming.sessions import with_visit_bucket

WINDOW_DURATION = "1 hour"
SLIDE_DURATION = "15 minutes"

WINDOW_COUNTS = Table(
    "funnel_windows", partition_by="month", cluster_by=("window_start",)
)

# Keys of the rows already counted, used to detect duplicates no matter how late they arrive.
DEDUPLICATION_STATE = Table("counted_rows", partition_by="visit_bucket")
_DEDUP_KEY = (*VISIT_KEYS, "visit_start_time", "visit_bucket")

_FUNNEL_STEP_BY_COLUMN = dict(
    zip(
        ("view_events", "cart_events", "checkout_events", "purchase_hits"),
        FUNNEL,
        strict=True,
    )
)


def funnel_rows(export_df: DataFrame) -> DataFrame:
    """Select the deduplication key, channel group and `events` of export rows that have timestamped funnel hits."""
    hits = arrays_zip(
        col("hits.time_ms").alias("time_ms"), col(ACTIONS).alias("action")
    )
    events = F.filter(
        hits, lambda hit: hit.time_ms.isNotNull() & hit.action.isin(*chain(*FUNNEL))
    )
    df = with_visit_bucket(export_df).select(
        *_DEDUP_KEY,
        session_channel_group("channel_grouping").alias("channel_group"),
        events.alias("events"),
    )
    return df.filter("visit_start_time IS NOT NULL AND array_size(events) > 0")


def count_events_by_window(df: DataFrame) -> DataFrame:
    """Count events per window and channel group. Expects deduplicated `funnel_rows` output."""
    event_time = timestamp_millis(expr("1000 * visit_start_time + time_ms"))
    return (
        df.select("visit_start_time", "channel_group", inline("events"))
        .groupBy(
            window(event_time, WINDOW_DURATION, SLIDE_DURATION)["start"].alias(
                "window_start"
            ),
            "channel_group",
        )
        .agg(
            *(
                count_if(col("action").isin(*codes)).alias(name)
                for name, codes in _FUNNEL_STEP_BY_COLUMN.items()
            )
        )
        .withColumn("month", month_start(to_utc_date("window_start")))
    )


def update_windows(store: TableStore, batch: DataFrame) -> None:
    """Deduplicate the batch against stored state and add its event counts to the affected month partitions."""
    store.declare(DEDUPLICATION_STATE, like=batch.select(*_DEDUP_KEY))
    new_counts = count_events_by_window(
        upsert(store, DEDUPLICATION_STATE, batch, _DEDUP_KEY, rank="visit_start_time")
    )
    months = collect_partition_values(new_counts, "month")
    store.declare(WINDOW_COUNTS, like=new_counts)
    windows = union_by_name(store.read(WINDOW_COUNTS, months), new_counts).groupBy(
        "month", "window_start", "channel_group"
    )
    store.replace_partitions(
        WINDOW_COUNTS,
        months,
        windows.agg(*(F.sum(name).alias(name) for name in _FUNNEL_STEP_BY_COLUMN)),
    )


FUNNEL_WINDOWS = StreamJob((LEAN_WEB_SESSIONS,), funnel_rows, update_windows)


def stream_funnel_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count views, carts, checkouts and purchase hits per channel group in 1-hour windows sliding every 15 minutes."""
    return replay(spark, source_dir, FUNNEL_WINDOWS).read(WINDOW_COUNTS).drop("month")
