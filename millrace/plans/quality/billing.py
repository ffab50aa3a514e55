"""Ad network billing audits: spend spike detection and reconciliation against campaign reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile, when

from millrace.functions.channels import normalise_text, spend_channel_group
from millrace.functions.dates import month_start
from millrace.functions.measures import subtract_usd, sum_usd
from millrace.operators.calendar import trailing_days_window
from millrace.operators.frames import union_by_name
from millrace.plans.campaigns.spend_reports import read_current_reports
from millrace.plans.layers.spend import read_spend


def detect_spend_spikes(
    spend: DataFrame, factor: float = 3.0, lookback_days: int = 28, min_days: int = 7
) -> DataFrame:
    """Return the days on which a group's spend exceeds `factor` times its trailing median over days with spend.

    The median is used so that one spike does not mask the next.
    """
    lookback_window = trailing_days_window(
        ["channel_group"], "spend_date", lookback_days, ending=-1
    )
    median_spend = when(
        count("*").over(lookback_window) >= min_days,
        percentile("spend_usd", 0.5).over(lookback_window),
    )
    return (
        spend.filter("spend_date IS NOT NULL")
        .groupBy("spend_date", "channel_group")
        .agg(sum_usd("daily_spend_usd").alias("spend_usd"))
        .filter("spend_usd > 0")
        .withColumn("usual_usd", median_spend)
        .filter(col("spend_usd") > factor * col("usual_usd"))
        .withColumn("excess_usd", subtract_usd("spend_usd", "usual_usd"))
    )


def reconcile_billed_and_reported(spend: DataFrame, reports: DataFrame) -> DataFrame:
    """Reconcile billing lines with current campaign reports per month and group. Undated lines get a null month."""
    combined = union_by_name(
        spend.selectExpr(
            "spend_date", "channel_group", "daily_spend_usd AS billed_usd"
        ),
        reports.select(
            "spend_date",
            spend_channel_group(normalise_text("channel")).alias("channel_group"),
            "spend_usd",
        ),
    )
    monthly_totals = combined.groupBy(
        month_start("spend_date").alias("month"), "channel_group"
    ).agg(
        sum_usd("billed_usd").alias("billed_usd"),
        sum_usd("spend_usd").alias("reported_usd"),
    )
    return monthly_totals.withColumn(
        "unreported_usd", subtract_usd("billed_usd", "reported_usd")
    )


def runaway_spend_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the days on which a channel group spent over three times its trailing median, e.g. after a mistyped bid."""
    return detect_spend_spikes(read_spend(spark, source_dir))


def billing_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly billed spend that is missing from campaign reports and thus excluded from campaign returns."""
    return reconcile_billed_and_reported(
        read_spend(spark, source_dir), read_current_reports(spark, source_dir)
    )
