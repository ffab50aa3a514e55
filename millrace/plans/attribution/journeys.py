"""Journeys: a visitor's complete sessions in order, split after each converting session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from millrace.operators.running import (
    running_count_if,
    highest,
    look_ahead,
    look_back,
    running_min,
)
from millrace.plans.layers.sessions import SESSION_ORDER, VISITOR_KEY

JOURNEY_KEYS = (VISITOR_KEY, "journey_no")


def with_journey(sessions: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each complete session with its `journey_no` and `previous_group` (null at the start of a journey)."""
    touches = sessions.select(
        VISITOR_KEY, *SESSION_ORDER, "channel_group", "converts", *extra_cols
    )
    non_converting_group = when(~col("converts"), col("channel_group")).alias("group")
    journey_touches = look_back(
        touches,
        VISITOR_KEY,
        SESSION_ORDER,
        journey_no=running_count_if("converts"),
        previous=highest(struct(*SESSION_ORDER, non_converting_group)),
    )
    return journey_touches.withColumn("previous_group", col("previous.group")).drop(
        "previous"
    )


def with_conversion(sessions: DataFrame) -> DataFrame:
    """Return the complete sessions of converting journeys, each with the `conversion` that ends its journey."""
    conversion_cols = (*SESSION_ORDER, "purchase_count", "session_revenue_usd")
    touches = sessions.select(
        VISITOR_KEY, *conversion_cols, "channel_group", "converts"
    )
    current_conversion = when(col("converts"), struct(*conversion_cols))
    with_next_conversion = look_ahead(
        touches, VISITOR_KEY, SESSION_ORDER, conversion=running_min(current_conversion)
    )
    return with_next_conversion.withColumn(
        "conversion", coalesce(current_conversion, "conversion")
    ).filter("conversion IS NOT NULL")
