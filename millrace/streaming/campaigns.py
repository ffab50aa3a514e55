"""Streaming jobs that maintain the campaign history and campaign spend alerts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, when

from millrace.functions.measures import sum_usd
from millrace.plans.campaigns.history import (
    CAMPAIGN_HISTORY,
    VERSION_COLUMNS,
    merge_extracts,
)
from millrace.plans.campaigns.spend_reports import CURRENT_REPORTS, upsert_reports
from millrace.sources.exports import CAMPAIGN_EXTRACTS, CAMPAIGN_SPEND
from millrace.sources.store import Table, TableStore, collect_partition_values
from millrace.streaming.jobs import StreamJob
from millrace.streaming.replay import replay

SPEND_ALERTS = Table(
    "spend_alerts", partition_by="month", cluster_by=("campaign_name",)
)
MONTHLY_LIMIT_USD = 100.0

# Extracts must arrive complete and in date order; a micro-batch may contain several.
HISTORY_JOB = StreamJob(
    (CAMPAIGN_EXTRACTS,),
    lambda extracts: extracts,
    merge_extracts,
    needs_whole_deliveries=True,
)


def find_months_over_limit(reports: DataFrame, limit_usd: float) -> DataFrame:
    """Return each campaign and month whose reported spend exceeds the limit, with the date it was first exceeded."""
    group_keys = ("campaign_name", "month")
    daily_spend = (
        reports.filter("campaign_name IS NOT NULL")
        .groupBy(*group_keys, "spend_date")
        .agg(sum_usd("spend_usd").alias("spend_usd"))
        .withColumn(
            "so_far_usd",
            sum_usd("spend_usd", Window.partitionBy(*group_keys).orderBy("spend_date")),
        )
    )
    over_limit_date = when(col("so_far_usd") > limit_usd, col("spend_date"))
    monthly_spend = daily_spend.groupBy(*group_keys).agg(
        sum_usd("spend_usd").alias("month_spend_usd"),
        F.min(over_limit_date).alias("crossed_on"),
        min_by("so_far_usd", over_limit_date).alias("spend_at_crossing_usd"),
    )
    return monthly_spend.filter(col("month_spend_usd") > limit_usd)


def update_alerts(store: TableStore, batch: DataFrame, limit_usd: float) -> None:
    """Upsert a batch of reports and recompute alerts for the affected months, removing any that no longer apply."""
    months = collect_partition_values(upsert_reports(store, batch), "month")
    store.replace_partitions(
        SPEND_ALERTS,
        months,
        find_months_over_limit(store.read(CURRENT_REPORTS, months), limit_usd),
    )


def build_alerts_job(limit_usd: float = MONTHLY_LIMIT_USD) -> StreamJob:
    return StreamJob(
        (CAMPAIGN_SPEND,),
        lambda reports: reports.drop("channel"),
        partial(update_alerts, limit_usd=limit_usd),
    )


def stream_campaign_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the extracts as a stream and return the resulting campaign version history."""
    return (
        replay(spark, source_dir, HISTORY_JOB)
        .read(CAMPAIGN_HISTORY)
        .select(*VERSION_COLUMNS)
    )


def stream_spend_alerts(
    spark: SparkSession, source_dir: str, limit_usd: float = MONTHLY_LIMIT_USD
) -> DataFrame:
    """Return the monthly campaign spend alerts still active after replaying all reports and corrections."""
    return replay(spark, source_dir, build_alerts_job(limit_usd)).read(SPEND_ALERTS)
