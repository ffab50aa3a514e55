"""Cohort retention and customer acquisition cost by channel.

Sessions are pre-aggregated by visitor and month, so per-visitor windows run over months rather than sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, struct, when

from millrace.functions.dates import month_start, months_apart
from millrace.functions.measures import subtract_usd, safe_divide, sum_usd
from millrace.plans.layers.sessions import (
    SESSION_ORDER,
    VISITOR_KEY,
    read_complete_sessions,
    sales,
)
from millrace.plans.layers.spend import read_spend


def retention(sessions: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by the month and group of a visitor's first complete session."""
    visitor_months = sessions.groupBy(
        VISITOR_KEY, month_start("session_date").alias("month")
    ).agg(F.min(struct(*SESSION_ORDER, "channel_group")).alias("opening"), *sales())
    visitor_window = Window.partitionBy(VISITOR_KEY)
    cohort_months = (
        visitor_months.withColumns(
            {
                "cohort_month": F.min("month").over(visitor_window),
                "first_group": F.min("opening").over(visitor_window)["channel_group"],
            }
        )
        .groupBy(
            "cohort_month",
            "first_group",
            months_apart("month", "cohort_month").alias("months_since"),
        )
        .agg(
            count("*").alias("active_visitors"),
            sum_usd("revenue_usd").alias("revenue_usd"),
        )
    )
    cumulative_window = Window.partitionBy("cohort_month", "first_group").orderBy(
        "months_since"
    )
    return cohort_months.withColumn(
        "cohort_size", first("active_visitors").over(cumulative_window)
    ).select(
        "cohort_month",
        "first_group",
        "months_since",
        "cohort_size",
        "active_visitors",
        safe_divide("active_visitors", "cohort_size").alias("retention"),
        "revenue_usd",
        safe_divide(sum_usd("revenue_usd", cumulative_window), "cohort_size").alias(
            "value_per_visitor"
        ),
    )


def summarise_new_and_repeat_buyers(sessions: DataFrame, spend: DataFrame) -> DataFrame:
    """Aggregate first and repeat conversions from complete sessions by month and group, and join them to spend."""
    keys = ["month", "channel_group"]
    buyer_months = (
        sessions.filter("converts")
        .groupBy(
            VISITOR_KEY, month_start("session_date").alias("month"), "channel_group"
        )
        .agg(
            count("*").alias("conversions"),
            F.min(struct(*SESSION_ORDER, "session_revenue_usd")).alias("opening"),
            *sales(),
        )
    )
    is_first_conversion = col("opening") == F.min("opening").over(
        Window.partitionBy(VISITOR_KEY)
    )
    buyers = (
        buyer_months.withColumn(
            "new_usd", when(is_first_conversion, col("opening.session_revenue_usd"))
        )
        .groupBy(*keys)
        .agg(
            count("new_usd").alias("new_buyers"),
            (F.sum("conversions") - count("new_usd")).alias("repeat_sessions"),
            sum_usd("new_usd").alias("new_revenue_usd"),
            subtract_usd(sum_usd("revenue_usd"), sum_usd("new_usd")).alias(
                "repeat_revenue_usd"
            ),
        )
    )
    monthly_spend = (
        spend.filter("spend_date IS NOT NULL")
        .groupBy(month_start("spend_date").alias("month"), "channel_group")
        .agg(sum_usd("daily_spend_usd").alias("spend_usd"))
    )
    return (
        buyers.join(monthly_spend, keys, "full")
        .fillna(0)
        .withColumn("cost_per_new_buyer", safe_divide("spend_usd", "new_buyers"))
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report retention and revenue by acquisition month and channel group."""
    return retention(read_complete_sessions(spark, source_dir))


def new_buyer_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the cost per first-time buyer by month and channel group, with repeat business shown separately."""
    return summarise_new_and_repeat_buyers(
        read_complete_sessions(spark, source_dir), read_spend(spark, source_dir)
    )
