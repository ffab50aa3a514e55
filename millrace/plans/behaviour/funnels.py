"""Conversion funnels from item view to purchase, by event count and by strict event order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    first,
    inline,
    lag,
    lit,
    struct,
    when,
)

from millrace.functions.channels import device_or_unknown, explode_group_with_all
from millrace.functions.hits import funnel_depth
from millrace.functions.measures import safe_divide
from millrace.plans.layers.sessions import (
    FUNNEL_COUNTS,
    complete,
    read_sessions,
    build_sessions,
)
from millrace.sources.exports import WEB_SESSIONS

# Maps each funnel stage to the session column that counts its events.
STAGES = dict(
    zip(
        ("view", "cart", "checkout", "purchase"),
        (*FUNNEL_COUNTS, "purchase_count"),
        strict=True,
    )
)

# Output columns counting the sessions that completed the first one, two, three and four stages in order.
_STAGE_REACHED_COLUMNS = ("viewed", "carted", "checked_out", "purchased")


def compute_stage_totals(sessions: DataFrame) -> DataFrame:
    """Compute each stage's event count, session count and conversion rates, per channel group and overall."""
    stages = (
        struct(
            lit(stage_no).cast("bigint").alias("stage_no"),
            lit(stage).alias("stage"),
            F.sum(count_column).alias("events"),
            count_if(col(count_column) > 0).alias("sessions_reaching"),
        )
        for stage_no, (stage, count_column) in enumerate(STAGES.items(), 1)
    )
    totals = (
        sessions.groupBy("channel_group")
        .agg(array(*stages).alias("stages"))
        .select(explode_group_with_all().alias("channel_group"), inline("stages"))
        .groupBy("channel_group", "stage_no", "stage")
        .agg(
            F.sum("events").alias("events"),
            F.sum("sessions_reaching").alias("sessions_reaching"),
        )
    )
    funnel_window = Window.partitionBy("channel_group").orderBy("stage_no")
    has_previous_stage = expr("stage_no > 1")
    return totals.withColumns(
        {
            "rate_from_previous": when(
                has_previous_stage,
                safe_divide("events", lag("events").over(funnel_window)),
            ),
            "rate_from_view": when(
                has_previous_stage,
                safe_divide("events", first("events").over(funnel_window)),
            ),
        }
    )


def compute_strict_funnel(raw: DataFrame) -> DataFrame:
    """Count complete sessions whose own hits reach each stage in order, per channel group and device."""
    sessions = complete(build_sessions(raw, funnel_depth().alias("depth")))
    counts = sessions.groupBy(
        "channel_group", device_or_unknown().alias("device_category")
    ).agg(
        count("*").alias("sessions"),
        *(
            count_if(col("depth") >= depth).alias(name)
            for depth, name in enumerate(_STAGE_REACHED_COLUMNS, 1)
        ),
    )
    return counts.withColumn("completion_rate", safe_divide("purchased", "viewed"))


def funnel_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the funnel for the whole period, per channel group and overall."""
    return compute_stage_totals(read_sessions(spark, source_dir))


def ordered_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count sessions that view, add to cart, check out and purchase in that order, by channel group and device."""
    return compute_strict_funnel(WEB_SESSIONS.read(spark, source_dir))
