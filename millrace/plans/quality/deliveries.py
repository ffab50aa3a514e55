"""Source delivery audits: missing days, duplicate rows and late-arriving rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    datediff,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from millrace.functions.channels import PAID_GROUPS
from millrace.functions.dates import DATE_FORMAT, parse_date
from millrace.functions.measures import zero_if_null, safe_divide, sum_usd
from millrace.operators.calendar import build_date_spine, fill_missing_days
from millrace.plans.layers.raw import (
    REPORTED_SHARDS,
    REPORTED_SPEND_DAYS,
    DayRange,
    ShardRange,
)
from millrace.plans.layers.sessions import VISIT_KEYS, build_sessions
from millrace.plans.layers.spend import read_spend
from millrace.sources.exports import WEB_SESSIONS


def audit_shards(
    export: DataFrame, expected: ShardRange = REPORTED_SHARDS
) -> DataFrame:
    """Return row counts and arrival lag per shard, with zero counts for expected shards that are missing."""
    shard_day_counts = export.groupBy("shard_suffix", "date_text").agg(
        count("*").alias("row_count"),
        count_distinct(struct(*VISIT_KEYS, "visit_start_time")).alias("distinct_rows"),
    )
    row_count = col("row_count")
    lag_days = _lag_days()
    # Duplicates have the same date, so a shard's daily distinct counts can be summed.
    delivered_shards = shard_day_counts.groupBy("shard_suffix").agg(
        F.sum(row_count).alias("row_count"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.sum(when(expr("date_text = shard_suffix"), row_count)).alias("same_day_rows"),
        F.sum(when(lag_days > 0, row_count)).alias("late_rows"),
        F.max(lag_days).alias("max_lag_days"),
    )
    date_spine = build_date_spine(
        export.sparkSession,
        date.fromisoformat(expected.first),
        date.fromisoformat(expected.last),
    )
    expected_shards = date_spine.select(
        date_format("day", DATE_FORMAT).alias("shard_suffix")
    )
    return delivered_shards.join(expected_shards, "shard_suffix", "full").select(
        "shard_suffix",
        isnull(row_count).alias("missing"),
        *(
            zero_if_null(name).alias(name)
            for name in ("row_count", "distinct_rows", "same_day_rows", "late_rows")
        ),
        "max_lag_days",
    )


def summarise_by_arrival_lag(export: DataFrame) -> DataFrame:
    """Aggregate sessions and revenue by arrival lag in days, with cumulative shares.

    Sessions without a date or a dated shard have a null lag and sort last. There is one row per lag, so the
    date range bounds the size of the unpartitioned windows.
    """
    lag_totals = (
        build_sessions(export, _lag_days().alias("lag_days"))
        .groupBy("lag_days")
        .agg(
            count("*").alias("sessions"),
            sum_usd("session_revenue_usd").alias("revenue_usd"),
        )
    )
    running_window = Window.orderBy(asc_nulls_last("lag_days"))
    total_window = Window.partitionBy()
    return lag_totals.withColumns(
        {
            "session_share_so_far": safe_divide(
                F.sum("sessions").over(running_window),
                F.sum("sessions").over(total_window),
            ),
            "revenue_share_so_far": safe_divide(
                sum_usd("revenue_usd", running_window),
                sum_usd("revenue_usd", total_window),
            ),
        }
    )


def build_spend_calendar(
    spend: DataFrame, date_range: DayRange = REPORTED_SPEND_DAYS
) -> DataFrame:
    """Return one row per paid channel and day in the range, with the length of the gap containing each missing day."""
    channel_keys = ["channel", "channel_group"]
    in_range = date_range.holds("spend_date")
    # Out-of-range lines are excluded from the totals, but their channel still appears in the calendar.
    day = when(in_range, col("spend_date")).otherwise(date_range.first)
    daily_spend = (
        spend.filter(col("channel_group").isin(*PAID_GROUPS))
        .groupBy(*channel_keys, day.alias("day"))
        .agg(
            count_if(in_range).alias("line_count"),
            sum_usd(when(in_range, col("daily_spend_usd"))).alias("spend_usd"),
        )
    )
    is_missing = col("line_count") == 0
    grid = fill_missing_days(
        daily_spend, channel_keys, "day", lit(date_range.first), lit(date_range.last)
    )
    gaps = grid.withColumn(
        "gap_no",
        count_if(~is_missing).over(Window.partitionBy(*channel_keys).orderBy("day")),
    )
    gap_length = count_if(is_missing).over(Window.partitionBy(*channel_keys, "gap_no"))
    return gaps.select(
        col("day").alias("spend_date"),
        *channel_keys,
        "line_count",
        "spend_usd",
        is_missing.alias("missing"),
        when(is_missing, gap_length).otherwise(0).alias("gap_days"),
    )


def shard_delivery_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit the session export for missing shards and for duplicate or late-arriving rows in each shard."""
    return audit_shards(WEB_SESSIONS.read(spark, source_dir))


def arrival_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report session and revenue completeness by arrival lag, to show when daily figures stabilise."""
    return summarise_by_arrival_lag(WEB_SESSIONS.read(spark, source_dir))


def spend_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report spend for every day and paid channel, to show gaps in an ad network's deliveries."""
    return build_spend_calendar(read_spend(spark, source_dir))


def _lag_days() -> Column:
    return datediff(parse_date("shard_suffix"), parse_date("date_text")).cast("bigint")
