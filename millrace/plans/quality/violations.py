"""Row-level data test violations, for debugging a failed load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from millrace.functions.keys import session_key
from millrace.operators.frames import union_by_name
from millrace.plans.layers.sessions import STAGED_SESSIONS, VISIT_KEYS, read_sessions
from millrace.plans.layers.spend import SPEND_VIEW, read_spend
from millrace.plans.quality.data_tests import EXPECTATIONS
from millrace.sources.exports import WEB_SESSIONS


def find_duplicate_session_keys(raw: DataFrame) -> DataFrame:
    """Return session keys duplicated in the raw data, and those that would still collide after deduplication.

    Distinct visits collide when their IDs concatenate to the same string, so the length of `visit_id`
    (at most 20 characters) distinguishes them. A bitmask of lengths counts them in a single aggregation.
    """
    duplicate_keys = (
        raw.dropna(subset=VISIT_KEYS)
        .groupBy(session_key(*VISIT_KEYS).alias("session_key"))
        .agg(
            count("*").alias("raw"),
            expr(
                "bigint(bit_count(bit_or(shiftleft(1L, length(string(visit_id))))))"
            ).alias("distinct_visits"),
        )
        .filter("raw > 1")
        .withColumn("staged", col("distinct_visits"))
    )
    layer_counts = duplicate_keys.unpivot(
        ["session_key", "distinct_visits"], ["raw", "staged"], "layer", "occurrences"
    )
    return layer_counts.filter("occurrences > 1").select(
        "layer", "session_key", "occurrences", "distinct_visits"
    )


def find_null_violations(sessions: DataFrame, spend: DataFrame) -> DataFrame:
    """Return one row per failed not-null check for each session and spend record."""
    return union_by_name(
        _explode_null_columns(sessions, STAGED_SESSIONS.name).selectExpr(
            "model",
            "column_name",
            "session_date AS row_date",
            *VISIT_KEYS,
            "channel",
            "session_revenue_usd AS amount_usd",
        ),
        _explode_null_columns(spend, SPEND_VIEW).selectExpr(
            "model",
            "column_name",
            "spend_date AS row_date",
            "channel",
            "daily_spend_usd AS amount_usd",
        ),
    )


def unique_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report duplicate session keys before and after deduplication, to distinguish duplicates from key collisions."""
    return find_duplicate_session_keys(WEB_SESSIONS.read(spark, source_dir))


def not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the sessions and spend records that fail a not-null test."""
    return find_null_violations(
        read_sessions(spark, source_dir), read_spend(spark, source_dir)
    )


def _explode_null_columns(df: DataFrame, model: str) -> DataFrame:
    required_columns = EXPECTATIONS[model].not_null
    failing_rows = df.filter(
        " OR ".join(f"{column} IS NULL" for column in required_columns)
    )
    null_columns = array_compact(
        array(*(when(isnull(column), column) for column in required_columns))
    )
    return failing_rows.withColumns(
        {"model": lit(model), "column_name": explode(null_columns)}
    )
