"""Conversion paths: the sequence of channel groups in each journey."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    nullif,
    sort_array,
    struct,
    when,
)

from millrace.functions import ColumnOrName, as_column
from millrace.functions.dates import seconds_between
from millrace.functions.measures import safe_divide, sum_usd
from millrace.operators.running import SLICE_COLUMN
from millrace.plans.attribution.journeys import JOURNEY_KEYS, with_journey
from millrace.plans.layers.sessions import SESSION_ORDER, read_complete_sessions

SEPARATOR = " > "


def count_paths(sessions: DataFrame) -> DataFrame:
    """Aggregate journeys, conversions and revenue by path, collapsing consecutive repeats of a group.

    Paths are never truncated. For a skewed visitor, the path is built per slice and the segments are
    concatenated, so a task holds the path string but never all of its sessions.
    """
    converts = col("converts")
    step = nullif("channel_group", "previous_group")
    path_segments = (
        with_journey(sessions, "session_revenue_usd")
        .filter(step.isNotNull() | converts)
        .groupBy(*JOURNEY_KEYS, SLICE_COLUMN)
        .agg(
            _concat_in_order(step, *SESSION_ORDER).alias("path"),
            count(step).alias("steps"),
            F.min("session_start").alias("began"),
            F.max(when(converts, col("session_start"))).alias("converted"),
            F.max(when(converts, col("session_revenue_usd"))).alias("revenue_usd"),
        )
    )
    journeys = path_segments.groupBy(*JOURNEY_KEYS).agg(
        _concat_in_order(when(expr("steps > 0"), col("path")), SLICE_COLUMN).alias(
            "path"
        ),
        F.sum("steps").alias("steps"),
        seconds_between(F.min("began"), F.max("converted")).alias("seconds_to_convert"),
        F.max("revenue_usd").alias("revenue_usd"),
    )
    return journeys.groupBy("path", "steps").agg(
        count("*").alias("journeys"),
        count("seconds_to_convert").alias("conversions"),
        sum_usd("revenue_usd").alias("revenue_usd"),
        safe_divide(count("seconds_to_convert"), count("*")).alias("conversion_rate"),
        avg("seconds_to_convert").alias("mean_seconds_to_convert"),
    )


def conversion_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report every observed sequence of channel groups with its conversion rate."""
    return count_paths(read_complete_sessions(spark, source_dir))


def _concat_in_order(text: ColumnOrName, *order: str) -> Column:
    sortable_entry = when(
        isnotnull(text), struct(*order, as_column(text).alias("text"))
    )
    return array_join(sort_array(collect_list(sortable_entry))["text"], SEPARATOR)
