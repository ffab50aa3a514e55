"""Approximate distinct visitor counts using fixed-size, mergeable sketches."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    theta_intersection_agg,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from millrace.functions.channels import GROUPS, explode_group_with_all
from millrace.functions.dates import month_start, week_start
from millrace.functions.measures import safe_divide
from millrace.plans.layers.sessions import VISITOR_KEY, read_complete_sessions
from millrace.sources.store import Table, TableStore

DAILY_SKETCHES = Table("daily_visitor_sketches", cluster_by=("activity_date",))

# Sketches have 2^14 slots, which gives a standard error of 0.8%.
SKETCH_SIZE_LOG2 = 14


def build_daily_sketches(sessions: DataFrame) -> DataFrame:
    """Count complete sessions and build a HyperLogLog sketch of their visitors per day and channel group."""
    return sessions.groupBy(
        col("session_date").alias("activity_date"), "channel_group"
    ).agg(
        count("*").alias("sessions"),
        hll_sketch_agg(xxhash64(VISITOR_KEY), SKETCH_SIZE_LOG2).alias("visitors"),
    )


def estimate_users_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into weekly, monthly and total user estimates, per channel group and overall."""
    grains = {
        "week": week_start("activity_date"),
        "month": month_start("activity_date"),
        "total": lit(None).cast("date"),
    }
    return (
        sketches.withColumns(grains)
        .withColumn("channel_group", explode_group_with_all())
        .unpivot(
            ["channel_group", "sessions", "visitors"],
            list(grains),
            "grain",
            "period_start",
        )
        .groupBy("grain", "period_start", "channel_group")
        .agg(
            F.sum("sessions").alias("sessions"),
            hll_sketch_estimate(hll_union_agg("visitors")).alias("approx_users"),
        )
    )


def estimate_audience_overlap(sessions: DataFrame) -> DataFrame:
    """Estimate visitor overlap for each pair of channel groups, using Theta sketches as they support intersection."""
    audiences = sessions.groupBy("channel_group").agg(
        theta_sketch_agg(xxhash64(VISITOR_KEY), SKETCH_SIZE_LOG2).alias("visitors")
    )
    # The channel taxonomy is fixed, so its 28 pairs can be a literal.
    pairs = lit([list(pair) for pair in combinations(sorted(GROUPS), 2)])
    union_size = theta_sketch_estimate(theta_union_agg("visitors", SKETCH_SIZE_LOG2))
    intersection_size = theta_sketch_estimate(theta_intersection_agg("visitors"))
    return (
        audiences.withColumn("pair", explode(pairs))
        .filter("array_contains(pair, channel_group)")
        .groupBy(expr("pair[0] AS group_a"), expr("pair[1] AS group_b"))
        .agg(
            count("*").alias("audiences"),
            union_size.alias("approx_either"),
            least(intersection_size, union_size).alias("approx_both"),
        )
        .filter("audiences = 2")
        .drop("audiences")
        .withColumn("jaccard", safe_divide("approx_both", "approx_either"))
    )


def approx_users_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a sketch per day and channel group, then estimate users over longer periods from the sketches alone."""
    store = TableStore.temporary(spark)
    store.publish(
        DAILY_SKETCHES, build_daily_sketches(read_complete_sessions(spark, source_dir))
    )
    return estimate_users_by_period(store.read(DAILY_SKETCHES))


def approx_audience_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate shared visitors per pair of channel groups, to show where ads reach people who visit anyway."""
    return estimate_audience_overlap(read_complete_sessions(spark, source_dir))
