"""Bot detection: find visitors whose daily activity is implausibly high for one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    count,
    expr,
    struct,
    when,
)

from millrace.functions.channels import group_bit
from millrace.functions.dates import seconds_between
from millrace.functions.hits import hit_count
from millrace.functions.measures import sum_usd
from millrace.operators.running import highest, look_back
from millrace.plans.layers.sessions import (
    SESSION_ORDER,
    VISITOR_KEY,
    complete,
    build_sessions,
)
from millrace.sources.exports import WEB_SESSIONS
from millrace.sources.scratch import materialise

MIN_SESSIONS = 5
MIN_HITS = 200


def find_high_activity_days(
    raw: DataFrame, min_sessions: int = MIN_SESSIONS, min_hits: int = MIN_HITS
) -> DataFrame:
    """Return visitor-days that meet either threshold, with their share of daily sessions and shortest session gap."""
    order_by = ("activity_date", *SESSION_ORDER)
    sessions = (
        complete(build_sessions(raw, hit_count().alias("hit_count")))
        .withColumnRenamed("session_date", "activity_date")
        .select(
            VISITOR_KEY,
            *order_by,
            "hit_count",
            "session_revenue_usd",
            group_bit().alias("group_bit"),
        )
    )
    with_previous_session = look_back(
        sessions,
        VISITOR_KEY,
        order_by,
        previous=highest(struct("activity_date", "session_start")),
    )
    same_day = expr("previous.activity_date = activity_date")
    visitor_days = with_previous_session.groupBy(VISITOR_KEY, "activity_date").agg(
        count("*").alias("sessions"),
        F.sum("hit_count").alias("hit_count"),
        bit_count(bit_or("group_bit")).cast("bigint").alias("channel_groups"),
        sum_usd("session_revenue_usd").alias("revenue_usd"),
        F.min(
            when(same_day, seconds_between("previous.session_start", "session_start"))
        ).alias("shortest_gap"),
    )
    # Visitors below both thresholds are only needed for the daily total, so aggregate them to one row per day.
    is_high_activity = (col("sessions") >= min_sessions) | (
        col("hit_count") >= min_hits
    )
    subtotals = visitor_days.groupBy(
        "activity_date",
        when(is_high_activity, struct(*visitor_days.columns)).alias("busy"),
    )
    subtotals = materialise(
        subtotals.agg(F.sum("sessions").alias("sessions")), "visitor-days"
    )
    high_activity_days = subtotals.filter("busy IS NOT NULL").select("busy.*")

    # One row per calendar day, so small enough to broadcast.
    daily_totals = subtotals.groupBy("activity_date").agg(
        F.sum("sessions").alias("day_sessions")
    )
    return high_activity_days.join(broadcast(daily_totals), "activity_date").selectExpr(
        *high_activity_days.drop("shortest_gap").columns,
        "sessions / day_sessions AS share_of_day",
        "shortest_gap AS shortest_gap_seconds",
    )


def heavy_visitor_days(
    spark: SparkSession,
    source_dir: str,
    min_sessions: int = MIN_SESSIONS,
    min_hits: int = MIN_HITS,
) -> DataFrame:
    """Find bots and shared browser ids that inflate daily traffic."""
    return find_high_activity_days(
        WEB_SESSIONS.read(spark, source_dir), min_sessions, min_hits
    )
