"""Breakdowns at a finer grain than the channel fact table: by device, and by source and medium."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    expr,
    last,
    lit,
    struct,
    when,
)

from millrace.functions.channels import device_or_unknown
from millrace.functions.dates import month_start
from millrace.functions.measures import zero_if_null, safe_divide, sum_usd
from millrace.operators.skew import get_shuffle_parallelism
from millrace.plans.layers.facts import FACT_KEYS, aggregate_daily_spend, join_spend
from millrace.plans.layers.sessions import (
    VISITOR_KEY,
    read_complete_sessions,
    read_sessions,
    sales,
)
from millrace.plans.layers.spend import read_spend
from millrace.sources.exports import WEB_SESSIONS

UNALLOCATED = "(unallocated)"

# Each grouping set (subset of these dimensions) is encoded as a bitmask, with one bit per included dimension.
_DIMENSIONS = ("month", "channel_group", "device_category")

SESSIONS_PER_TASK = 100_000


def build_session_cube(
    sessions: DataFrame, expected_sessions: int | None = None
) -> DataFrame:
    """Build a cube of complete sessions by month, channel group and device, with exact user and buyer counts.

    A cube with distinct counts would shuffle every visitor once per grouping set. Instead, sessions are
    pre-aggregated by visitor and dimensions, then repartitioned by visitor. Each row flags the grouping
    sets in which it is the visitor's first occurrence, which reduces the distinct counts to sums.

    `expected_sessions` only sizes the number of partitions for the sort and never changes the result.
    If omitted, the sessions are counted first.
    """
    if expected_sessions is None:
        expected_sessions = sessions.count()
    num_partitions = max(
        get_shuffle_parallelism(sessions.sparkSession),
        ceil(expected_sessions / SESSIONS_PER_TASK),
    )
    visitor_totals = (
        sessions.withColumns(
            {
                "month": month_start("session_date"),
                "device_category": device_or_unknown(),
            }
        )
        .groupBy(VISITOR_KEY, *_DIMENSIONS)
        .agg(
            count("*").alias("sessions"), *sales(), bool_or("converts").alias("bought")
        )
        .repartition(num_partitions, VISITOR_KEY)
    )
    sum_exprs = (
        F.sum("sessions").alias("sessions"),
        F.sum("purchases").alias("purchases"),
        sum_usd("revenue_usd").alias("revenue_usd"),
    )
    totals_by_mask = (
        _with_first_occurrence_masks(visitor_totals)
        .groupBy(*_DIMENSIONS, "as_user", "as_buyer")
        .agg(count("*").alias("visitors"), *sum_exprs)
    )
    grouping_cols = {
        name: expr(f"if(getbit(subset, {bit}) = 1, {name}, NULL)")
        for bit, name in enumerate(_DIMENSIONS)
    }
    return (
        totals_by_mask.withColumn(
            "subset", explode(lit(list(range(2 ** len(_DIMENSIONS)))))
        )
        .withColumns(grouping_cols)
        .groupBy(*_DIMENSIONS)
        .agg(
            *sum_exprs,
            *(
                expr(f"sum(visitors * getbit(as_{role}, subset)) AS {role}s")
                for role in ("user", "buyer")
            ),
        )
        .select(*_DIMENSIONS, "sessions", "users", "buyers", "purchases", "revenue_usd")
    )


def summarise_by_source_and_medium(sessions: DataFrame, spend: DataFrame) -> DataFrame:
    """Aggregate sessions and spend over the whole period and join them on `channel` (source and medium)."""
    session_totals = sessions.groupBy("channel").agg(
        count("*").alias("sessions"),
        count_distinct(VISITOR_KEY).alias("users"),
        *sales(),
    )
    spend_totals = spend.groupBy("channel").agg(
        sum_usd("daily_spend_usd").alias("spend_usd")
    )
    return join_spend(session_totals, spend_totals, ["channel"])


def allocate_spend_to_devices(sessions: DataFrame, spend: DataFrame) -> DataFrame:
    """Allocate each channel group's daily spend evenly across its complete sessions, then aggregate by device.

    Spend with no matching session is reported under its group as `(unallocated)`, so totals are preserved.
    """
    device_shares = (
        sessions.withColumnRenamed("session_date", "activity_date")
        .groupBy(*FACT_KEYS, device_or_unknown().alias("device_category"))
        .agg(count("*").alias("sessions"), *sales())
        .withColumn(
            "share",
            safe_divide(
                "sessions", F.sum("sessions").over(Window.partitionBy(*FACT_KEYS))
            ),
        )
    )
    return (
        device_shares.join(aggregate_daily_spend(spend), FACT_KEYS, "full")
        .fillna({"device_category": UNALLOCATED, "share": 1.0})
        .groupBy("channel_group", "device_category")
        .agg(
            zero_if_null(F.sum("sessions")).alias("sessions"),
            sum_usd("revenue_usd").alias("revenue_usd"),
            # Sum as decimals so that a charge and its credit cancel to exactly 0.
            zero_if_null(
                expr("double(sum(cast(spend_usd * share AS decimal(38, 18))))")
            ).alias("allocated_spend_usd"),
        )
        .withColumn(
            "return_on_ad_spend", safe_divide("revenue_usd", "allocated_spend_usd")
        )
    )


def channel_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report sessions, users, buyers and revenue by month, channel group and device, with all subtotals."""
    return build_session_cube(
        read_complete_sessions(spark, source_dir),
        WEB_SESSIONS.read(spark, source_dir).count(),
    )


def source_medium_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report revenue and spend by source and medium, one level below channel group."""
    return summarise_by_source_and_medium(
        read_sessions(spark, source_dir), read_spend(spark, source_dir)
    )


def device_spend_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate spend and return on ad spend (ROAS) by channel group and device."""
    return allocate_spend_to_devices(
        read_complete_sessions(spark, source_dir), read_spend(spark, source_dir)
    )


def _with_first_occurrence_masks(df: DataFrame) -> DataFrame:
    """Add `as_user` and `as_buyer` bitmasks marking a visitor's first row and first converting row per grouping set.

    Every subset of three dimensions is a prefix of one of their three rotations, so three sorts are enough. Each
    window result is encoded into the masks and dropped immediately to keep it out of the next sort.
    """
    role_filters = {"as_user": lit(True), "as_buyer": col("bought")}
    df = df.withColumns(dict.fromkeys(role_filters, lit(0)))
    seen = set()
    for rotation in range(len(_DIMENSIONS)):
        sort_cols = _DIMENSIONS[rotation:] + _DIMENSIONS[:rotation]
        subsets = [
            sort_cols[:size]
            for size in range(len(sort_cols) + 1)
            if frozenset(sort_cols[:size]) not in seen
        ]
        seen.update(map(frozenset, subsets))
        preceding_window = (
            Window.partitionBy(VISITOR_KEY)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        previous, masks = {}, {}
        for role, eligible in role_filters.items():
            name = f"previous_{role}"
            previous[name] = last(
                when(eligible, struct(*sort_cols)), ignorenulls=True
            ).over(preceding_window)
            masks[role] = col(role) + eligible.cast("int") * sum(
                _first_occurrence_bit(dims, col(name)) for dims in subsets
            )
        df = df.withColumns(previous).withColumns(masks).drop(*previous)
    return df


def _first_occurrence_bit(subset: tuple[str, ...], previous: Column) -> Column:
    """Return the mask bit for `subset`, or 0 if the row matches `previous` on every dimension in the subset."""
    is_first = previous.isNull()
    for name in subset:
        is_first = is_first | (previous[name] != col(name))
    return is_first.cast("int") * 2 ** sum(
        1 << _DIMENSIONS.index(name) for name in subset
    )
