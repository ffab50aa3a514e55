"""Estimate each paid channel's incrementality from a geo holdout test that paused it in randomly assigned markets.

Each market is normalised by its own pre-test baseline to control for market size. Lift is the difference in growth
between the control and paused markets, expressed as a share of control revenue.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from millrace.functions.channels import (
    DISPLAY,
    PAID_SEARCH,
    normalise_text,
    spend_channel_group,
)
from millrace.functions.measures import safe_divide, sum_usd
from millrace.operators.frames import union_by_name
from millrace.plans.layers.raw import DayRange
from millrace.sources.exports import MARKET_SALES, MARKET_SPEND, MARKETS

TEST_PERIOD = DayRange(date(2017, 6, 5), date(2017, 7, 30))

CONTROL_ARM = "control"
PAUSED_ARMS = {PAID_SEARCH: "search_off", DISPLAY: "display_off"}


def compute_market_growth(
    sales: DataFrame, spend: DataFrame, period: DayRange = TEST_PERIOD
) -> DataFrame:
    """Return each market's ratio of test to pre-test mean daily revenue, plus test revenue and spend by channel group.

    Only days with non-null revenue count. A market needs such days in both periods, and a positive pre-test mean.
    """
    period_spend = spend.filter(period.holds("spend_date")).withColumnRenamed(
        "spend_date", "sales_date"
    )
    channel_group = spend_channel_group(normalise_text("channel"))
    spend_by_group = array(
        *(
            sum_usd(when(channel_group == name, col("spend_usd")))
            for name in PAUSED_ARMS
        )
    )
    daily_totals = (
        union_by_name(sales.filter(col("sales_date") <= period.last), period_spend)
        .groupBy("market_id", "sales_date")
        .agg(F.max("revenue_usd").alias("revenue_usd"), spend_by_group.alias("spent"))
        .filter("revenue_usd IS NOT NULL")
    )
    in_period = period.holds("sales_date")
    test_revenue, baseline_revenue = (
        when(condition, col("revenue_usd")) for condition in (in_period, ~in_period)
    )
    spend_totals = array(*(sum_usd(col("spent")[i]) for i in range(len(PAUSED_ARMS))))
    markets = daily_totals.groupBy("market_id").agg(
        try_divide(sum_usd(test_revenue), count(test_revenue)).alias("mean_during"),
        try_divide(sum_usd(baseline_revenue), count(baseline_revenue)).alias(
            "mean_before"
        ),
        sum_usd(test_revenue).alias("period_revenue_usd"),
        map_from_arrays(lit(list(PAUSED_ARMS)), spend_totals).alias("spend"),
    )
    return markets.filter("mean_during IS NOT NULL AND mean_before > 0").selectExpr(
        "market_id",
        "mean_during / mean_before AS growth",
        "period_revenue_usd",
        "spend",
    )


def estimate_lift_by_group(markets: DataFrame, growth: DataFrame) -> DataFrame:
    """Estimate mean growth per arm, the standard error of the difference, and incremental ROAS per paid channel group.

    Only groups with markets in both the control and paused arms are returned.
    """
    arm = col("test_arm")
    paused_arms = map_from_arrays(
        lit(list(PAUSED_ARMS)), lit(list(PAUSED_ARMS.values()))
    )
    market_groups = growth.join(markets, "market_id").select(
        "*", explode(paused_arms).alias("channel_group", "paused_arm")
    )
    is_control = arm == CONTROL_ARM
    control_growth = when(is_control, col("growth"))
    paused_growth = when(arm == col("paused_arm"), col("growth"))
    variance = sum(
        try_divide(var_samp(sample), count(sample))
        for sample in (control_growth, paused_growth)
    )
    lift_share = safe_divide(
        avg(control_growth) - avg(paused_growth), avg(control_growth)
    )
    group_stats = market_groups.groupBy("channel_group").agg(
        count(control_growth).alias("control_markets"),
        count(paused_growth).alias("paused_markets"),
        avg(control_growth).alias("control_growth"),
        avg(paused_growth).alias("paused_growth"),
        sqrt(variance).alias("growth_gap_error"),
        lift_share.alias("lift_share"),
        sum_usd(when(is_control, expr("spend[channel_group]"))).alias("spend_usd"),
        (lift_share * sum_usd(when(is_control, col("period_revenue_usd")))).alias(
            "added_revenue_usd"
        ),
    )
    valid_groups = group_stats.filter("control_markets > 0 AND paused_markets > 0")
    return valid_groups.withColumn(
        "incremental_return", safe_divide("added_revenue_usd", "spend_usd")
    )


def holdout_lift(
    spark: SparkSession, source_dir: str, period: DayRange = TEST_PERIOD
) -> DataFrame:
    """Estimate each paid channel group's incremental revenue per dollar of spend from the geo holdout test."""
    markets, sales, spend = (
        export.read(spark, source_dir)
        for export in (MARKETS, MARKET_SALES, MARKET_SPEND)
    )
    return estimate_lift_by_group(markets, compute_market_growth(sales, spend, period))
