"""Time series reports. All windows run over daily or monthly totals, so their size is bounded by the date range."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    month,
    row_number,
    try_divide,
    unix_date,
    when,
)

from millrace.functions.channels import PAID_GROUPS
from millrace.functions.dates import iso_weekday, month_start
from millrace.functions.measures import (
    cost_per_acquisition,
    subtract_usd,
    safe_divide,
    return_on_ad_spend,
    sum_usd,
)
from millrace.operators.calendar import fill_missing_days, trailing_days_window
from millrace.plans.layers.facts import (
    CHANNEL_PERFORMANCE,
    CONVERSION_FUNNEL,
    FACT_KEYS,
    FUNNEL_EVENTS,
    funnel_fact,
    read_additive_fact,
    read_performance,
    with_funnel_rates,
)
from millrace.plans.layers.raw import DayRange
from millrace.plans.layers.sessions import read_complete_sessions, read_sessions
from millrace.plans.reports.overview import sum_fact_measures
from millrace.sources.store import TableStore

# Default dashboard filters.
HOLIDAY_SEASON = DayRange(date(2016, 11, 1), date(2016, 12, 31))
PAID_AND_REFERRAL = (*PAID_GROUPS, "Referral")


def summarise_by_month(fact: DataFrame) -> DataFrame:
    """Return monthly totals, the relative change in sessions from the previous calendar month, and a peak month flag."""
    totals = (
        fact.dropna(subset="activity_date")
        .groupBy(month_start("activity_date").alias("month"))
        .agg(*sum_fact_measures())
    )
    previous_month_window = Window.orderBy(
        expr("12 * year(month) + month(month)")
    ).rangeBetween(-1, -1)
    previous_sessions = F.sum("sessions").over(previous_month_window)
    return totals.withColumns(
        {
            "session_change": try_divide(
                col("sessions") - previous_sessions, previous_sessions
            ),
            "is_peak": row_number().over(Window.orderBy(desc("sessions"), "month"))
            == 1,
        }
    )


def build_daily_series(
    fact: DataFrame, days: DayRange, groups: Sequence[str]
) -> DataFrame:
    """Return daily totals and cumulative revenue for the selected days and channel groups."""
    filtered = fact.filter(
        days.holds("activity_date") & col("channel_group").isin(*groups)
    )
    return (
        filtered.groupBy("activity_date")
        .agg(*sum_fact_measures())
        .select("*", cost_per_acquisition(), return_on_ad_spend())
        .withColumn(
            "revenue_to_date_usd",
            sum_usd("revenue_usd", Window.orderBy("activity_date")),
        )
    )


def stored_series(
    store: TableStore, days: DayRange, groups: Sequence[str]
) -> DataFrame:
    """Run `build_daily_series` on the stored fact table, reading only the selected date partitions."""
    return build_daily_series(
        store.read(CHANNEL_PERFORMANCE, days.partitions()), days, groups
    )


def stored_funnel(
    store: TableStore, days: DayRange, groups: Sequence[str]
) -> DataFrame:
    """Roll up the stored funnel by day for the selected days and groups. The grand total row has a null date."""
    filtered = store.read(CONVERSION_FUNNEL, days.partitions()).filter(
        col("channel_group").isin(*groups)
    )
    return with_funnel_rates(
        filtered.rollup("activity_date").agg(
            *(F.sum(name).alias(name) for name in FUNNEL_EVENTS)
        )
    )


def compute_trailing_roas(
    fact: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute each paid group's revenue, spend and ROAS over trailing calendar days, plus its cumulative profit."""
    trailing_metrics = []
    for days in window_days:
        window = trailing_days_window(["channel_group"], "activity_date", days)
        revenue = sum_usd("revenue_usd", window)
        spend = sum_usd("spend_usd", window)
        trailing_metrics += [
            revenue.alias(f"revenue_{days}d_usd"),
            spend.alias(f"spend_{days}d_usd"),
            safe_divide(revenue, spend).alias(f"return_{days}d"),
        ]
    cumulative_window = Window.partitionBy("channel_group").orderBy(
        unix_date("activity_date")
    )
    net_to_date = sum_usd(subtract_usd("revenue_usd", "spend_usd"), cumulative_window)
    return _filter_paid_days(fact).select(
        *FACT_KEYS, *trailing_metrics, net_to_date.alias("net_to_date_usd")
    )


def flag_roas_drops(
    fact: DataFrame,
    lookback_days: int = 28,
    min_baseline_days: int = 14,
    threshold_ratio: float = 0.5,
) -> DataFrame:
    """Return each day with paid spend, flagged if its ROAS is below `threshold_ratio` times that of the preceding days."""
    baseline_window = trailing_days_window(
        ["channel_group"], "activity_date", lookback_days, ending=-1
    )
    baseline_days = count("*").over(baseline_window)
    baseline_roas = safe_divide(
        sum_usd("revenue_usd", baseline_window), sum_usd("spend_usd", baseline_window)
    )
    with_baseline = (
        _filter_paid_days(fact)
        .filter("spend_usd > 0")
        .select(
            *FACT_KEYS,
            "spend_usd",
            "revenue_usd",
            "return_on_ad_spend",
            baseline_days.alias("baseline_days"),
            when(baseline_days >= min_baseline_days, baseline_roas).alias(
                "baseline_return"
            ),
        )
    )
    is_below_threshold = col("return_on_ad_spend") < threshold_ratio * col(
        "baseline_return"
    )
    return with_baseline.withColumns(
        {
            "underperforming": coalesce(is_below_threshold, lit(False)),
            "shortfall_usd": when(
                is_below_threshold, expr("spend_usd * baseline_return - revenue_usd")
            ).otherwise(0.0),
        }
    )


def count_daily_sessions(sessions: DataFrame) -> DataFrame:
    """Count sessions by day and channel group."""
    by_day = sessions.withColumnRenamed("session_date", "activity_date").groupBy(
        *FACT_KEYS
    )
    return by_day.agg(count("*").alias("sessions"))


def compute_seasonality(sessions: DataFrame) -> DataFrame:
    """Compute each group's mean daily complete sessions by weekday and by month of year, relative to its overall mean."""
    daily_counts = fill_missing_days(
        count_daily_sessions(sessions), ["channel_group"], "activity_date"
    )
    cycles = {"weekday": iso_weekday("activity_date"), "month": month("activity_date")}
    return (
        daily_counts.withColumn(
            "overall_mean", avg("sessions").over(Window.partitionBy("channel_group"))
        )
        .withColumns(
            {cycle: position.cast("bigint") for cycle, position in cycles.items()}
        )
        .unpivot(
            ["channel_group", "sessions", "overall_mean"],
            list(cycles),
            "cycle",
            "position",
        )
        .groupBy("channel_group", "cycle", "position")
        .agg(
            count("*").alias("days"),
            avg("sessions").alias("mean_sessions"),
            safe_divide(avg("sessions"), F.max("overall_mean")).alias("seasonal_index"),
        )
    )


def monthly_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report sessions, revenue and spend by month, with month-over-month session growth and the peak month."""
    return summarise_by_month(read_additive_fact(spark, source_dir))


def dashboard_filtered(
    spark: SparkSession,
    source_dir: str,
    days: DayRange = HOLIDAY_SEASON,
    groups: Sequence[str] = PAID_AND_REFERRAL,
) -> DataFrame:
    """Publish the channel fact table to a temporary store and query the daily series for the selected days and groups."""
    store = TableStore.temporary(spark)
    store.publish(CHANNEL_PERFORMANCE, read_performance(spark, source_dir))
    return stored_series(store, days, groups)


def funnel_dashboard(
    spark: SparkSession,
    source_dir: str,
    days: DayRange = HOLIDAY_SEASON,
    groups: Sequence[str] = PAID_AND_REFERRAL,
) -> DataFrame:
    """Report the funnel from item view to purchase for the selected days and groups, using the stored fact table."""
    store = TableStore.temporary(spark)
    store.publish(CONVERSION_FUNNEL, funnel_fact(read_sessions(spark, source_dir)))
    return stored_funnel(store, days, groups)


def trailing_return_on_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each paid group's trailing 7-day and 28-day ROAS and its cumulative profit or loss."""
    return compute_trailing_roas(read_additive_fact(spark, source_dir))


def underperforming_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag the days on which a paid group's ROAS fell below half of its trailing baseline."""
    return flag_roas_drops(read_additive_fact(spark, source_dir))


def seasonal_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the weekly and yearly seasonality of each channel group's traffic, for planning."""
    return compute_seasonality(read_complete_sessions(spark, source_dir))


def _filter_paid_days(fact: DataFrame) -> DataFrame:
    return fact.filter(
        isnotnull("activity_date") & col("channel_group").isin(*PAID_GROUPS)
    )
