"""Landing page performance metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from millrace.functions.hits import hit_count, landing_page
from millrace.functions.measures import safe_divide, sum_usd
from millrace.plans.layers.sessions import complete, build_sessions
from millrace.sources.exports import WEB_SESSIONS


def summarise_by_landing_page(raw: DataFrame) -> DataFrame:
    """Aggregate complete sessions by landing page and channel group. A bounce is a session with exactly one hit."""
    sessions = complete(
        build_sessions(
            raw,
            landing_page().alias("landing_page"),
            (hit_count() == 1).alias("bounced"),
        )
    )
    page_totals = sessions.groupBy("landing_page", "channel_group").agg(
        count("*").alias("sessions"),
        count_if("bounced").alias("bounces"),
        count_if("converts").alias("converting_sessions"),
        sum_usd("session_revenue_usd").alias("revenue_usd"),
    )
    return page_totals.withColumns(
        {
            "bounce_rate": safe_divide("bounces", "sessions"),
            "conversion_rate": safe_divide("converting_sessions", "sessions"),
        }
    )


def landing_page_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return bounces, conversions and revenue by landing page and channel group."""
    return summarise_by_landing_page(WEB_SESSIONS.read(spark, source_dir))
