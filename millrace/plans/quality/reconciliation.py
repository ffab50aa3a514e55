"""Reconciliation checks for dropped rows, mismatched purchase totals and unmapped channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when

from millrace.functions.channels import NAMED_GROUPS, OTHER, normalise_text
from millrace.functions.hits import PURCHASE, count_actions
from millrace.functions.measures import (
    MICROS_PER_USD,
    micros,
    subtract_usd,
    zero_if_null,
    sum_usd,
)
from millrace.operators.dedupe import join_null_safe
from millrace.operators.frames import union_by_name
from millrace.plans.layers.sessions import (
    VISIT_KEYS,
    flatten,
    read_sessions,
    sales,
    build_sessions,
)
from millrace.plans.layers.spend import read_spend
from millrace.sources.exports import WEB_SESSIONS


def reconcile_raw_rows(raw: DataFrame) -> DataFrame:
    """Split daily raw row counts and revenue into exact duplicates, dropped session fragments and kept sessions."""
    fragment_cols = (
        "session_start",
        "session_date",
        "purchase_count",
        "session_revenue_usd",
    )
    fragments = (
        flatten(raw)
        .groupBy(*VISIT_KEYS, *fragment_cols)
        .agg(count("*").alias("copies"))
    )
    raw_totals = fragments.groupBy("session_date").agg(
        F.sum("copies").alias("raw_rows"),
        (F.sum(micros("session_revenue_usd") * col("copies")) / MICROS_PER_USD).alias(
            "raw_usd"
        ),
        count("*").alias("pieces"),
        F.sum("purchase_count").alias("piece_purchases"),
        sum_usd("session_revenue_usd").alias("piece_usd"),
    )
    # Both branches use every column of `fragments`, so Spark scans and shuffles the export only once.
    sessions = (
        fragments.groupBy(*VISIT_KEYS)
        .agg(F.min(struct(*fragment_cols, "copies")).alias("kept"))
        .select("kept.*")
    )
    deduped_totals = sessions.groupBy("session_date").agg(
        count("*").alias("kept_rows"), *sales()
    )
    return join_null_safe(raw_totals, deduped_totals, ["session_date"], "left").select(
        col("session_date").alias("activity_date"),
        "raw_rows",
        expr("raw_rows - pieces AS copied_rows"),
        (col("pieces") - zero_if_null("kept_rows")).alias("dropped_rows"),
        zero_if_null("kept_rows").alias("kept_rows"),
        subtract_usd("raw_usd", "piece_usd").alias("copied_revenue_usd"),
        subtract_usd("piece_usd", zero_if_null("revenue_usd")).alias(
            "dropped_revenue_usd"
        ),
        zero_if_null("revenue_usd").alias("kept_revenue_usd"),
        (col("piece_purchases") - zero_if_null("purchases")).alias("dropped_purchases"),
    )


def find_purchase_mismatches(raw: DataFrame) -> DataFrame:
    """Return sessions whose purchase count is inconsistent with their purchase hits or revenue, with the issue type."""
    sessions = build_sessions(raw, count_actions(PURCHASE).alias("purchase_hits"))
    issue = (
        when(expr("purchase_hits < purchase_count"), "hits_missing")
        .when(expr("purchase_hits > purchase_count"), "hits_extra")
        .when(expr("purchase_count > 0 AND session_revenue_usd = 0"), "no_revenue")
        .when(expr("purchase_count = 0 AND session_revenue_usd != 0"), "no_purchase")
    )
    return sessions.select(
        *VISIT_KEYS,
        "session_date",
        "channel_group",
        issue.alias("issue"),
        "purchase_count",
        "purchase_hits",
        col("session_revenue_usd").alias("revenue_usd"),
    ).filter("issue IS NOT NULL")


def find_unmapped_channels(sessions: DataFrame, spend: DataFrame) -> DataFrame:
    """Return the channel values that fall back to `Other`, suggesting the likely group for misspelt group names."""
    normalised_value = normalise_text("raw_value")
    likely_group = coalesce(
        *(when(normalised_value == group.lower(), group) for group in NAMED_GROUPS)
    )
    unmapped = union_by_name(
        _summarise_unmapped_values(
            sessions, "channel_grouping", "session_revenue_usd", "session_date"
        ).withColumns({"side": lit("sessions"), "likely_group": likely_group}),
        _summarise_unmapped_values(
            spend, "channel", "daily_spend_usd", "spend_date"
        ).withColumn("side", lit("spend")),
    )
    return unmapped.select(
        "side",
        "raw_value",
        "likely_group",
        "row_count",
        "amount_usd",
        "first_date",
        "last_date",
    )


def raw_to_staged_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile raw rows to staged sessions by day, including the revenue dropped by deduplication."""
    return reconcile_raw_rows(WEB_SESSIONS.read(spark, source_dir))


def purchase_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report sessions with inconsistent purchase metrics, a sign of broken tracking."""
    return find_purchase_mismatches(WEB_SESSIONS.read(spark, source_dir))


def unmapped_channel_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the raw channel values that fall back to `Other`, with their revenue or spend."""
    return find_unmapped_channels(
        read_sessions(spark, source_dir), read_spend(spark, source_dir)
    )


def _summarise_unmapped_values(
    df: DataFrame, value_col: str, amount_col: str, date_col: str
) -> DataFrame:
    return (
        df.filter(col("channel_group") == OTHER)
        .groupBy(col(value_col).alias("raw_value"))
        .agg(
            count("*").alias("row_count"),
            sum_usd(amount_col).alias("amount_usd"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
        )
    )
