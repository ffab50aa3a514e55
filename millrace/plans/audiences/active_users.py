"""Exact distinct visitor counts over rolling date windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    date_add,
    datediff,
    expr,
    inline,
    lead,
    least,
    lit,
    struct,
)

from millrace.functions.channels import explode_group_with_all
from millrace.functions.measures import safe_divide
from millrace.operators.calendar import fill_missing_days
from millrace.plans.layers.facts import FACT_KEYS
from millrace.plans.layers.sessions import VISITOR_KEY, read_complete_sessions

WINDOW_DAYS = (1, 7, 28)


def count_active_users(sessions: DataFrame) -> DataFrame:
    """Count distinct visitors in the trailing windows ending on each calendar day, per group and overall.

    On any date, a visitor is counted only through their most recent active day. Visitors can therefore be
    aggregated by how long each active day remains their latest, before exploding to one row per date.
    """
    max_window_days = max(WINDOW_DAYS)
    # Each visitor's set has at most one entry per day and group, regardless of their session count.
    active_days = (
        sessions.groupBy(VISITOR_KEY)
        .agg(collect_set(struct("session_date", "channel_group")).alias("days"))
        .select(VISITOR_KEY, inline("days"))
        .select(
            VISITOR_KEY, "session_date", explode_group_with_all().alias("channel_group")
        )
    )
    next_active_day = lead("session_date").over(
        Window.partitionBy(VISITOR_KEY, "channel_group").orderBy("session_date")
    )
    days_as_latest = least(
        datediff(next_active_day, "session_date"), lit(max_window_days)
    )
    intervals = (
        active_days.withColumn("days_as_latest", days_as_latest)
        .filter("days_as_latest > 0")
        .groupBy("session_date", "channel_group", "days_as_latest")
        .agg(count("*").alias("visitors"))
    )
    counts = (
        intervals.withColumn(
            "last_day", F.max("session_date").over(Window.partitionBy())
        )
        .withColumn(
            "age",
            expr(
                "explode(sequence(0, least(days_as_latest - 1, datediff(last_day, session_date))))"
            ),
        )
        .groupBy(
            date_add("session_date", "age").alias("activity_date"), "channel_group"
        )
        .agg(
            *(
                expr(f"sum(if(age < {days}, visitors, 0)) AS users_{days}d")
                for days in WINDOW_DAYS
            )
        )
    )
    filled_counts = fill_missing_days(counts, ["channel_group"], "activity_date")
    return filled_counts.select(
        *FACT_KEYS,
        *(f"users_{days}d" for days in WINDOW_DAYS),
        safe_divide("users_1d", f"users_{max_window_days}d").alias("stickiness"),
    )


def rolling_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report 1-, 7- and 28-day active users per channel group. These distinct counts are not additive across days."""
    return count_active_users(read_complete_sessions(spark, source_dir))
