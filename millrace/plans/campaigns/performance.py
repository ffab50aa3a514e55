"""Spend and revenue metrics for campaigns and their owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    get,
    isnotnull,
    struct,
    when,
)

from millrace.functions.channels import is_tagged_campaign
from millrace.functions.dates import month_start
from millrace.functions.measures import sum_usd
from millrace.operators.skew import salted_lookup_join
from millrace.plans.campaigns.history import build_scd2_versions
from millrace.plans.campaigns.spend_reports import read_current_reports
from millrace.plans.layers.facts import join_spend
from millrace.plans.layers.sessions import (
    VISIT_KEYS,
    VISITOR_KEY,
    read_complete_sessions,
    sales,
)
from millrace.sources.exports import CAMPAIGN_EXTRACTS


def filter_campaign_sessions(sessions: DataFrame) -> DataFrame:
    """Return the sessions tagged with a campaign, with its name as `campaign_name`."""
    renamed = sessions.withColumnRenamed("traffic_source_campaign", "campaign_name")
    return renamed.filter(is_tagged_campaign("campaign_name"))


def attribute_to_owners(sessions: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate complete sessions by their campaign's owner and budget tier as of the session start.

    Each campaign's versions, at most one per extract, are collected into an array. The as-of join is then a
    salted lookup of one row per campaign, which avoids both session fan-out and skew from a dominant campaign.
    """
    version = struct("valid_from", "valid_to", "owner", "budget_tier")
    campaign_versions = history.groupBy("campaign_name").agg(
        collect_list(version).alias("versions")
    )
    visits = salted_lookup_join(
        filter_campaign_sessions(sessions),
        campaign_versions,
        "campaign_name",
        VISIT_KEYS,
        "left",
    )
    start = col("session_start")
    effective_versions = F.filter(
        "versions",
        lambda v: (v.valid_from <= start)
        & (v.valid_to.isNull() | (start < v.valid_to)),
    )
    with_version = visits.withColumn("version", get(effective_versions, 0))
    status = (
        when(isnotnull("version"), "matched")
        .when(isnotnull("versions"), "before_first_version")
        .otherwise("unlisted")
    )
    return with_version.groupBy(
        status.alias("match_status"), "version.owner", "version.budget_tier"
    ).agg(
        count_distinct("campaign_name").alias("campaigns"),
        count("*").alias("sessions"),
        *sales(),
    )


def summarise_campaigns_by_month(
    sessions: DataFrame, reports: DataFrame, history: DataFrame
) -> DataFrame:
    """Aggregate complete sessions and current spend reports by month and campaign, and add the current owner."""
    join_keys = ["month", "campaign_name"]
    activity = (
        filter_campaign_sessions(sessions)
        .groupBy(month_start("session_date").alias("month"), "campaign_name")
        .agg(
            count("*").alias("sessions"),
            count_distinct(VISITOR_KEY).alias("users"),
            *sales(),
        )
    )
    spend = (
        reports.filter(is_tagged_campaign("campaign_name"))
        .groupBy(month_start("spend_date").alias("month"), "campaign_name")
        .agg(sum_usd("spend_usd").alias("spend_usd"))
    )
    owners = history.filter("is_open").selectExpr(
        "campaign_name", "owner AS current_owner"
    )
    monthly_metrics = join_spend(activity, spend, join_keys)
    return monthly_metrics.join(owners, "campaign_name", "left").select(
        *join_keys, "current_owner", *monthly_metrics.drop(*join_keys).columns
    )


def revenue_by_campaign_owner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute sessions and revenue to the campaign's owner at the time of the visit."""
    history = build_scd2_versions(CAMPAIGN_EXTRACTS.read(spark, source_dir))
    return attribute_to_owners(read_complete_sessions(spark, source_dir), history)


def campaign_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute cost per acquisition and return on ad spend per campaign and month."""
    history = build_scd2_versions(CAMPAIGN_EXTRACTS.read(spark, source_dir))
    reports = read_current_reports(spark, source_dir)
    return summarise_campaigns_by_month(
        read_complete_sessions(spark, source_dir), reports, history
    )
