"""Alternative session definitions: stitching split visits, and sessionising a flat event export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, struct, unix_micros, when

from millrace.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    floor_div,
    to_utc_date,
)
from millrace.functions.hits import hit_count
from millrace.functions.measures import zero_if_null, sum_usd
from millrace.plans.layers.sessions import (
    FUNNEL_COUNTS,
    VISIT_KEYS,
    flatten,
    with_channel,
)
from millrace.sources.exports import EVENTS, WEB_SESSIONS

VISIT_GAP_SECONDS = 6 * SECONDS_PER_HOUR

# Maps each funnel count column to its event type in the flat export.
_COUNTED_EVENTS = {
    "view_count": "view",
    "cart_count": "click",
    "purchase_count": "purchase",
}


def stitch_visits(raw: DataFrame) -> DataFrame:
    """Sum the fragments of each visit with non-null ids, taking date, start time and channel group from the first."""
    start_cols = ("session_start", "session_date", "channel_group")
    count_cols = ("hit_count", *FUNNEL_COUNTS, "purchase_count")
    flat_df = with_channel(
        flatten(raw.dropna(subset=VISIT_KEYS), hit_count().alias("hit_count"))
    )
    fragments = flat_df.select(
        *VISIT_KEYS, *start_cols, *count_cols, "session_revenue_usd"
    ).distinct()
    visits = fragments.groupBy(*VISIT_KEYS).agg(
        count("*").alias("pieces"),
        F.min(struct(*start_cols)).alias("opening"),
        *(F.sum(name).alias(name) for name in count_cols),
        sum_usd("session_revenue_usd").alias("session_revenue_usd"),
    )
    return visits.select(
        *VISIT_KEYS,
        "pieces",
        "opening.session_date",
        "opening.session_start",
        "opening.channel_group",
        *count_cols,
        "session_revenue_usd",
    )


def sessionise_events(
    events: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Return one row per user, visit and UTC date. A visit ends after more than `gap_seconds` of inactivity.

    Events are pre-aggregated into time buckets too short to contain such a gap. Visit boundaries
    are then detected across buckets, of which even the most active user has only a few per day.
    """
    gap_micros = gap_seconds * MICROS_PER_SECOND
    event_micros = unix_micros("ts")
    event_type = col("event_type")
    buckets = (
        events.filter("user_id IS NOT NULL AND ts IS NOT NULL")
        .groupBy(
            "user_id",
            to_utc_date("ts").alias("event_date"),
            floor_div(event_micros, gap_micros).alias("span"),
        )
        .agg(
            F.min(event_micros).alias("opened"),
            F.max(event_micros).alias("closed"),
            count("*").alias("event_count"),
            *(
                count_if(event_type == funnel_event).alias(name)
                for name, funnel_event in _COUNTED_EVENTS.items()
            ),
            F.sum(when(event_type == "purchase", col("value"))).alias("revenue_usd"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("opened")
    is_same_visit = col("opened") - lag("closed").over(user_window) <= gap_micros
    sessionised = buckets.withColumn(
        "visit_opened", when(is_same_visit, None).otherwise(col("opened"))
    ).withColumns(
        {
            "visit_number": count("visit_opened").over(user_window),
            "visit_id": floor_div(
                F.max("visit_opened").over(user_window), MICROS_PER_SECOND
            ),
        }
    )
    return sessionised.groupBy("user_id", "visit_number", "event_date", "visit_id").agg(
        floor_div(F.min("opened"), MICROS_PER_SECOND).alias("visit_start_time"),
        *(F.sum(name).alias(name) for name in ("event_count", *_COUNTED_EVENTS)),
        zero_if_null(F.sum("revenue_usd")).alias("revenue_usd"),
    )


def stitched_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return stitched visits, including the hits and revenue after midnight that plain deduplication drops."""
    return stitch_visits(WEB_SESSIONS.read(spark, source_dir))


def event_session_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up the flat event export into daily session rows, split at midnight to match the session export."""
    return sessionise_events(EVENTS.read(spark, source_dir))
