"""Rule-based attribution: first touch, last touch, last non-direct touch, linear and time decay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from millrace.functions.channels import DIRECT
from millrace.functions.dates import SECONDS_PER_DAY, seconds_between
from millrace.plans.attribution.journeys import with_conversion
from millrace.plans.layers.sessions import (
    SESSION_ORDER,
    VISITOR_KEY,
    read_complete_sessions,
)

HALF_LIFE_SECONDS = 7 * SECONDS_PER_DAY


def attribute_by_rules(
    sessions: DataFrame, half_life_seconds: int = HALF_LIFE_SECONDS
) -> DataFrame:
    """Attribute purchases and revenue to channel groups under each model. All models allocate the same total.

    Journeys are pre-aggregated to one row per group, so a window partition has at most eight rows for any journey.
    """
    age_seconds = seconds_between("session_start", "conversion.session_start")
    journey_groups = (
        with_conversion(sessions)
        .groupBy(VISITOR_KEY, "conversion", "channel_group")
        .agg(
            F.min(struct(*SESSION_ORDER)).alias("first"),
            F.max(struct(*SESSION_ORDER)).alias("last"),
            count("*").alias("touches"),
            F.sum(F.pow(0.5, age_seconds / half_life_seconds)).alias("recency"),
        )
    )
    journey_window = Window.partitionBy(VISITOR_KEY, "conversion")

    def assign_full_credit(agg_func, sort_key: Column) -> Column:
        return (sort_key == agg_func(sort_key).over(journey_window)).cast("double")

    def assign_weighted_credit(weight_col: str) -> Column:
        return col(weight_col) / F.sum(weight_col).over(journey_window)

    shares = {
        "first_touch": assign_full_credit(F.min, col("first")),
        "last_touch": assign_full_credit(F.max, col("last")),
        "last_non_direct": assign_full_credit(
            F.max, struct(col("channel_group") != DIRECT, "last")
        ),
        "linear": assign_weighted_credit("touches"),
        "time_decay": assign_weighted_credit("recency"),
    }
    return (
        journey_groups.withColumns(shares)
        .unpivot(["channel_group", "conversion"], list(shares), "model", "share")
        .groupBy("model", "channel_group")
        .agg(
            expr("sum(share * conversion.purchase_count) AS credited_purchases"),
            expr("sum(share * conversion.session_revenue_usd) AS credited_revenue_usd"),
        )
    )


def touch_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report purchases and revenue by channel group under five rule-based attribution models."""
    return attribute_by_rules(read_complete_sessions(spark, source_dir))
