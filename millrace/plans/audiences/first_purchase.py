"""Kaplan-Meier estimate of the time to first purchase for new visitors.

Visitors who have not purchased yet are right-censored at the end of the observation period. This avoids
penalising channels whose visitors arrived recently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    product,
    struct,
    when,
)

from millrace.functions.dates import SECONDS_PER_DAY, floor_div, seconds_between
from millrace.plans.layers.sessions import (
    SESSION_ORDER,
    VISITOR_KEY,
    read_complete_sessions,
)
from millrace.sources.scratch import materialise


def compute_time_to_first_purchase(sessions: DataFrame) -> DataFrame:
    """Compute the number of first-time buyers and the cumulative purchase rate.

    Results are grouped by the channel group of the visitor's first complete session and the whole days since it.
    """
    visitors = sessions.groupBy(VISITOR_KEY).agg(
        F.min(struct(*SESSION_ORDER, "channel_group")).alias("opening"),
        F.min(when(col("converts"), col("session_start"))).alias("bought_at"),
        F.max("session_start").alias("last_seen"),
    )
    visitors = materialise(
        visitors.select("opening.*", "bought_at", "last_seen").drop("visit_id"),
        "visitors",
    )
    observation_end = visitors.agg(F.max("last_seen")).scalar()
    duration_days = floor_div(
        seconds_between("session_start", coalesce("bought_at", observation_end)),
        SECONDS_PER_DAY,
    )
    event_counts = (
        visitors.withColumn("wait_days", duration_days)
        .groupBy(col("channel_group").alias("first_group"), "wait_days")
        .agg(
            count("bought_at").alias("buyers"),
            count_if(isnull("bought_at")).alias("still_waiting"),
        )
    )
    # One row per group and elapsed day, so window partition sizes are bounded by the date range.
    group_window = Window.partitionBy("first_group")
    at_risk = F.sum(col("buyers") + col("still_waiting")).over(
        group_window.orderBy(desc("wait_days"))
    )
    survival_prob = product(1 - col("buyers") / col("at_risk")).over(
        group_window.orderBy("wait_days")
    )
    return event_counts.withColumn("at_risk", at_risk).select(
        "first_group",
        "wait_days",
        "at_risk",
        "buyers",
        "still_waiting",
        (1 - survival_prob).alias("bought_share"),
    )


def time_to_first_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the share of each channel group's new visitors who purchase within a given number of days."""
    return compute_time_to_first_purchase(read_complete_sessions(spark, source_dir))
