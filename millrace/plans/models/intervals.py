"""Confidence intervals for each channel group's return on ad spend (ROAS), where a few visitors drive most revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from millrace.functions.measures import micros, sum_usd
from millrace.operators.bootstrap import bootstrap_sums
from millrace.plans.layers.sessions import VISITOR_KEY, read_complete_sessions
from millrace.plans.layers.spend import read_spend
from millrace.sources.scratch import materialise

BOOTSTRAP_REPLICATES = 2_000


def bootstrap_roas_intervals(
    sessions: DataFrame,
    spend: DataFrame,
    confidence: float = 0.95,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Return the ROAS of each channel group with spend, and its percentile bootstrap interval from resampling visitors."""
    group_spend = (
        spend.groupBy("channel_group")
        .agg(sum_usd("daily_spend_usd").alias("spend_usd"))
        .filter("spend_usd > 0")
    )
    # Safe to broadcast: one row per channel group, so at most eight rows.
    paid_sessions = sessions.join(broadcast(group_spend), "channel_group")
    visitor_revenue = paid_sessions.groupBy(
        "channel_group", "spend_usd", VISITOR_KEY
    ).agg(F.sum(micros("session_revenue_usd")).alias("value"))
    value_counts = materialise(
        visitor_revenue.groupBy("channel_group", "spend_usd", "value").count(), "values"
    )

    observed = value_counts.groupBy("channel_group", "spend_usd").agg(
        F.sum("count").alias("visitors"),
        expr("sum(value * count) AS return_on_ad_spend"),
    )
    quantiles = {
        "return_low": (1 - confidence) / 2,
        "return_high": (1 + confidence) / 2,
    }
    bounds = (
        bootstrap_sums(value_counts, "channel_group", replicates, seed)
        .groupBy("channel_group")
        .agg(
            *(
                expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY total) AS {name}")
                for name, q in quantiles.items()
            )
        )
    )
    roas_cols = (
        (col(name) / micros("spend_usd")).alias(name)
        for name in ("return_on_ad_spend", *quantiles)
    )
    return observed.join(bounds, "channel_group").select(
        "channel_group", "visitors", "spend_usd", *roas_cols
    )


def return_on_spend_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a 95% confidence interval for each channel group's ROAS, to distinguish real profit from sampling noise."""
    return bootstrap_roas_intervals(
        read_complete_sessions(spark, source_dir), read_spend(spark, source_dir)
    )
