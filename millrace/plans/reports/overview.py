"""Summary reports for the whole period, built from the channel fact table.

Ratios are computed from sums, never by averaging daily ratios. Daily user counts are non-additive and never summed.
Windows here run over one row per channel group, so at most eight rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    isnotnull,
    negative,
    row_number,
    struct,
    try_divide,
    when,
)

from millrace.functions.channels import PAID_GROUPS
from millrace.functions.dates import month_start
from millrace.functions.measures import (
    cost_per_acquisition,
    subtract_usd,
    zero_if_null,
    safe_divide,
    return_on_ad_spend,
    sum_usd,
)
from millrace.plans.layers.facts import read_additive_fact


def sum_fact_measures() -> tuple[Column, ...]:
    """Return sum expressions for the fact table's four additive measures."""
    return (
        F.sum("sessions").alias("sessions"),
        F.sum("purchases").alias("purchases"),
        sum_usd("revenue_usd").alias("revenue_usd"),
        sum_usd("spend_usd").alias("spend_usd"),
    )


def compute_headline_metrics(fact: DataFrame) -> DataFrame:
    """Return one row with totals, paid ROAS, the top groups by revenue per session and by volume, and the peak month."""
    group_and_month_totals = (
        fact.withColumn("month", month_start("activity_date"))
        .groupingSets([["channel_group"], ["month"]], "channel_group", "month")
        .agg(*sum_fact_measures())
        .withColumn("value", safe_divide("revenue_usd", "sessions"))
    )
    sessions = col("sessions")
    revenue = col("revenue_usd")
    is_group_total = isnotnull("channel_group")
    is_paid = col("channel_group").isin(*PAID_GROUPS)
    return group_and_month_totals.agg(
        zero_if_null(F.sum(when(is_group_total, sessions))).alias("total_sessions"),
        sum_usd(when(is_group_total, revenue)).alias("total_revenue_usd"),
        sum_usd(when(is_paid, col("spend_usd"))).alias("paid_spend_usd"),
        sum_usd(when(is_paid, revenue)).alias("paid_revenue_usd"),
        _top_candidate("channel_group", "value", is_group_total & (sessions > 0)).alias(
            "by_value"
        ),
        _top_candidate(
            "channel_group", "sessions", is_group_total & (sessions > 0)
        ).alias("by_volume"),
        _top_candidate("month", "sessions", isnotnull("month")).alias("peak"),
    ).select(
        "total_sessions",
        "total_revenue_usd",
        "paid_spend_usd",
        "paid_revenue_usd",
        safe_divide("paid_revenue_usd", "paid_spend_usd").alias("paid_return"),
        expr("by_value.channel_group AS top_value_group"),
        expr("by_value.value AS top_revenue_per_session"),
        expr("by_volume.channel_group AS top_volume_group"),
        try_divide("by_volume.sessions", "total_sessions").alias("top_volume_share"),
        expr("peak.month AS peak_month"),
        expr("peak.sessions AS peak_month_sessions"),
    )


def build_scorecard(fact: DataFrame) -> DataFrame:
    """Return each channel group's totals, shares, CPA, ROAS, and ranks by revenue per session and by volume."""
    global_window = Window.partitionBy()
    group_totals = fact.groupBy("channel_group").agg(*sum_fact_measures())
    return group_totals.withColumn(
        "revenue_per_session", safe_divide("revenue_usd", "sessions")
    ).select(
        "*",
        safe_divide("sessions", F.sum("sessions").over(global_window)).alias(
            "session_share"
        ),
        safe_divide("revenue_usd", sum_usd("revenue_usd", global_window)).alias(
            "revenue_share"
        ),
        cost_per_acquisition(),
        return_on_ad_spend(),
        _rank_by("revenue_per_session").alias("value_rank"),
        _rank_by("sessions").alias("volume_rank"),
    )


def summarise_paid_and_unpaid(fact: DataFrame) -> DataFrame:
    """Return totals for paid and unpaid channel groups, classified by actual spend rather than by name."""
    group_totals = fact.groupBy("channel_group").agg(*sum_fact_measures())
    funding = when(expr("spend_usd > 0"), "paid").otherwise("unpaid")
    totals = group_totals.groupBy(funding.alias("funding")).agg(
        count("*").alias("channel_groups"), *sum_fact_measures()
    )
    return totals.drop("purchases").withColumns(
        {
            "net_usd": subtract_usd("revenue_usd", "spend_usd"),
            "revenue_share": safe_divide(
                "revenue_usd", sum_usd("revenue_usd", Window.partitionBy())
            ),
        }
    )


def headline_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the key metrics for the whole period in one row."""
    return compute_headline_metrics(read_additive_fact(spark, source_dir))


def channel_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare channel groups by revenue and traffic."""
    return build_scorecard(read_additive_fact(spark, source_dir))


def paid_vs_unpaid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare revenue from paid and unpaid channels."""
    return summarise_paid_and_unpaid(read_additive_fact(spark, source_dir))


def _top_candidate(dimension: str, measure: str, is_candidate: Column) -> Column:
    """Return a struct with the dimension and measure of the highest-measure candidate; ties go to the lowest dimension."""
    return F.min(when(is_candidate, struct(negative(measure), dimension, measure)))


def _rank_by(measure: str) -> Column:
    return (
        row_number().over(Window.orderBy(desc(measure), "channel_group")).cast("bigint")
    )
