"""Approximate monthly distributions, using sketches whose size does not grow with the session count."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, inline, percentile_approx

from millrace.functions.dates import month_start
from millrace.plans.layers.sessions import read_complete_sessions

QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}

# A frequent-items sketch tracking t items overestimates any count by at most 3.5 / t of the total row count.
_FREQUENT_ITEMS_ERROR = 3.5


def estimate_revenue_quantiles(
    sessions: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate revenue quantiles of converting complete sessions, with a relative rank error of at most `rank_error`."""
    quantiles = percentile_approx(
        "session_revenue_usd", list(QUANTILES.values()), ceil(1 / rank_error)
    )
    return (
        sessions.filter("converts")
        .groupBy(month_start("session_date").alias("month"), "channel_group")
        .agg(
            count("*").alias("converting_sessions"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("session_revenue_usd").alias("max_usd"),
        )
    )


def find_top_sources(
    sessions: DataFrame, min_share: float = 0.01, count_error: float = 0.002
) -> DataFrame:
    """Return the channels that account for at least `min_share` of a month's sessions.

    Counts are never underestimated, and are overestimated by at most `count_error` of the monthly total.
    There are therefore no false negatives, and any false positive is within that error of the threshold.
    """
    top_k = ceil(1 / (min_share - count_error))
    max_items_tracked = max(top_k, ceil(_FREQUENT_ITEMS_ERROR / count_error))
    monthly_counts = sessions.groupBy(month_start("session_date").alias("month")).agg(
        count("*").alias("month_sessions"),
        expr(f"approx_top_k(channel, {top_k}, {max_items_tracked}) AS labels"),
    )
    return (
        monthly_counts.select("*", inline("labels").alias("channel", "approx_sessions"))
        .filter(expr("approx_sessions / month_sessions") >= min_share)
        .select("month", "channel", "month_sessions", "approx_sessions")
    )


def approx_revenue_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report order value quantiles by month and channel group, since a few very large orders distort the mean."""
    return estimate_revenue_quantiles(read_complete_sessions(spark, source_dir))


def approx_top_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the source/medium pairs that account for at least 1% of a month's traffic."""
    return find_top_sources(read_complete_sessions(spark, source_dir))
