"""Cart abandonment and recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, when

from millrace.functions.dates import SECONDS_PER_DAY, seconds_between
from millrace.operators.running import look_ahead, running_min
from millrace.plans.layers.sessions import (
    SESSION_ORDER,
    VISIT_KEYS,
    VISITOR_KEY,
    read_complete_sessions,
)

RECOVERY_SECONDS = 7 * SECONDS_PER_DAY


def find_abandoned_carts(
    sessions: DataFrame, recovery_seconds: int = RECOVERY_SECONDS
) -> DataFrame:
    """Return complete sessions with a cart but no purchase, plus the visitor's next purchase in the recovery window."""
    cart_columns = (
        *VISIT_KEYS,
        "session_start",
        "channel_group",
        "add_to_cart_count",
        "reached_checkout",
    )
    carts_and_purchases = (
        sessions.filter("converts OR add_to_cart_count > 0")
        .withColumn("reached_checkout", expr("begin_checkout_count > 0"))
        .select(*cart_columns, "converts", "session_revenue_usd")
    )
    purchase = when(
        col("converts"), struct(*SESSION_ORDER, "channel_group", "session_revenue_usd")
    )
    with_next_purchase = look_ahead(
        carts_and_purchases,
        VISITOR_KEY,
        SESSION_ORDER,
        next_purchase=running_min(purchase),
    )

    in_recovery_window = (
        seconds_between("session_start", "next_purchase.session_start")
        <= recovery_seconds
    )
    return (
        with_next_purchase.filter("NOT converts")
        .withColumn("recovery", when(in_recovery_window, col("next_purchase")))
        .selectExpr(
            *cart_columns,
            "recovery.session_start AS recovered_at",
            "recovery.channel_group AS recovered_group",
            "recovery.session_revenue_usd AS recovered_revenue_usd",
        )
    )


def cart_abandonment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return abandoned carts for retargeting, with the channel group that recovered each within a week, if any."""
    return find_abandoned_carts(read_complete_sessions(spark, source_dir))
