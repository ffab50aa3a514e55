"""Assisted conversions: the channels a buyer used before the converting session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode_outer,
    expr,
    lit,
    map_filter,
    map_from_arrays,
    when,
)

from millrace.functions.channels import GROUPS
from millrace.functions.dates import SECONDS_PER_DAY, seconds_between
from millrace.functions.measures import sum_usd
from millrace.operators.running import highest, look_back
from millrace.plans.layers.sessions import (
    SESSION_ORDER,
    VISITOR_KEY,
    read_complete_sessions,
)

LOOKBACK_SECONDS = 30 * SECONDS_PER_DAY
UNASSISTED = "(none)"


def count_assists(
    sessions: DataFrame, lookback_seconds: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Count conversions by assisting and closing channel group, once for each group that assisted.

    Only strictly earlier sessions count as assists. Each conversion gets a marker row that sorts before all
    sessions with the same start time and picks up each group's latest session start. This avoids a self-join.
    """
    events = sessions.select(
        VISITOR_KEY,
        *SESSION_ORDER,
        "channel_group",
        "session_revenue_usd",
        expr("explode(if(converts, array(false, true), array(true))) AS is_touch"),
    )
    start = col("session_start")
    touch_group = when(col("is_touch"), col("channel_group"))
    latest_starts = {
        f"latest_{i}": highest(when(touch_group == group, start))
        for i, group in enumerate(GROUPS)
    }
    order = ("session_start", "is_touch", "visit_id")
    conversions = look_back(events, VISITOR_KEY, order, **latest_starts).filter(
        "NOT is_touch"
    )

    lead_times = map_from_arrays(
        lit(list(GROUPS)),
        array(*(seconds_between(name, start) for name in latest_starts)),
    )
    assists = conversions.select(
        explode_outer(
            map_filter(lead_times, lambda _, seconds: seconds <= lookback_seconds)
        ).alias("assisting_group", "lead"),
        col("channel_group").alias("closing_group"),
        "session_revenue_usd",
    )
    return (
        assists.fillna({"assisting_group": UNASSISTED})
        .groupBy("assisting_group", "closing_group")
        .agg(
            count("*").alias("conversions"),
            sum_usd("session_revenue_usd").alias("revenue_usd"),
            avg("lead").alias("mean_lead_seconds"),
        )
    )


def assisted_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report conversions by assisting and closing channel group, using a 30-day lookback window."""
    return count_assists(read_complete_sessions(spark, source_dir))
