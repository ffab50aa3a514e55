"""The channel performance and conversion funnel fact tables, each with one row per date and channel group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, length, lit

from millrace.functions.keys import channel_date_key, concat_key_parts
from millrace.functions.measures import (
    cost_per_acquisition,
    safe_divide,
    return_on_ad_spend,
    sum_usd,
)
from millrace.plans.layers.sessions import (
    FUNNEL_COUNTS,
    VISIT_KEYS,
    flatten,
    read_sessions,
    sales,
    build_sessions,
)
from millrace.plans.layers.spend import read_spend
from millrace.sources.exports import WEB_SESSIONS
from millrace.sources.store import (
    Partitions,
    Table,
    TableStore,
    in_partitions,
    collect_partition_values,
)

FACT_KEYS = ["activity_date", "channel_group"]
FUNNEL_EVENTS = (
    "view_item_events",
    "add_to_cart_events",
    "begin_checkout_events",
    "purchase_events",
)

CHANNEL_PERFORMANCE = Table(
    "channel_performance", "activity_date", cluster_by=("channel_group",)
)
CONVERSION_FUNNEL = Table(
    "conversion_funnel", "activity_date", cluster_by=("channel_group",)
)


def aggregate_daily_spend(spend: DataFrame) -> DataFrame:
    """Aggregate cleaned spend records to `spend_usd` per date and channel group."""
    grouped = spend.withColumnRenamed("spend_date", "activity_date").groupBy(*FACT_KEYS)
    return grouped.agg(sum_usd("daily_spend_usd").alias("spend_usd"))


def join_spend(
    activity: DataFrame, spend: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Full outer join session and spend totals, fill missing measures with 0, and add CPA and ROAS.

    Null join keys never match, so sessions and spend with a null date stay in separate rows.
    """
    return (
        activity.join(spend, join_keys, "full")
        .fillna(0)
        .select("*", cost_per_acquisition(), return_on_ad_spend())
    )


def no_key_collision_condition(flat_df: DataFrame) -> Column:
    """Return a predicate that is true for dates on which session keys in `flat_df` cannot collide.

    A key concatenates the visitor and visit ids without a separator, so a collision requires ids of different lengths.
    A single column-pruned scan finds the few dates that have such ids.
    """
    id_length = length(col("visit_id").cast("string"))
    dates = flat_df.groupBy("session_date").agg(
        (F.min(id_length) < F.max(id_length)).alias("mixed")
    )
    return ~coalesce(
        in_partitions(
            "session_date",
            collect_partition_values(dates.filter("mixed"), "session_date"),
        ),
        lit(False),
    )


def build_performance_fact(
    sessions: DataFrame, spend: DataFrame, keys_are_unique: bool | Column = False
) -> DataFrame:
    """Aggregate sessions, users, purchases, revenue and spend, with cost per acquisition and return on ad spend.

    Sessions are counted as distinct session keys. Where a data test or `no_key_collision_condition` has established
    `keys_are_unique`, they are counted per visitor. Only on other dates is each key also shuffled as its own group.
    """
    key = (
        concat_key_parts(*VISIT_KEYS)
        if set(VISIT_KEYS) <= set(sessions.columns)
        else col("session_key")
    )
    partial_aggs = (
        sessions.withColumns(
            {
                "key": key,
                "is_unique": lit(keys_are_unique),
                "activity_date": col("session_date"),
            }
        )
        .withColumn(
            "is_key",
            expr(
                "explode(if(is_unique OR key IS NULL, array(false), array(false, true)))"
            ),
        )
        .groupBy(*FACT_KEYS, "is_key", expr("if(is_key, key, user_pseudo_id) AS unit"))
        .agg(
            expr("count_if(is_unique AND key IS NOT NULL) AS unique_keys"),
            expr("sum(if(is_key, 0, purchase_count)) AS purchase_count"),
            sum_usd(expr("if(is_key, 0, session_revenue_usd)")).alias(
                "session_revenue_usd"
            ),
        )
    )
    activity = partial_aggs.groupBy(*FACT_KEYS).agg(
        expr("sum(if(is_key, 1, unique_keys)) AS sessions"),
        expr("count_if(NOT is_key AND unit IS NOT NULL) AS users"),
        *sales(),
    )
    return _with_surrogate_key(
        join_spend(activity, aggregate_daily_spend(spend), FACT_KEYS)
    )


def with_funnel_rates(events: DataFrame) -> DataFrame:
    """Add conversion rates between consecutive `FUNNEL_EVENTS`. As ratios of event counts, they can exceed 1."""
    return events.withColumns(
        {
            "view_to_cart_rate": safe_divide("add_to_cart_events", "view_item_events"),
            "cart_to_checkout_rate": safe_divide(
                "begin_checkout_events", "add_to_cart_events"
            ),
            "checkout_to_purchase_rate": safe_divide(
                "purchase_events", "begin_checkout_events"
            ),
        }
    )


def funnel_fact(sessions: DataFrame) -> DataFrame:
    """Aggregate funnel event counts and conversion rates per date and channel group."""
    column_aliases = zip((*FUNNEL_COUNTS, "purchase_count"), FUNNEL_EVENTS, strict=True)
    grouped = sessions.withColumnRenamed("session_date", "activity_date").groupBy(
        *FACT_KEYS
    )
    return with_funnel_rates(
        _with_surrogate_key(
            grouped.agg(
                *(F.sum(column).alias(alias) for column, alias in column_aliases)
            )
        )
    )


def refresh_performance(
    store: TableStore, sessions: DataFrame, spend: DataFrame, dates: Partitions
) -> None:
    """Recompute the given date partitions of the fact from stored sessions. Rows with no source data left are removed."""
    sessions = sessions.filter(in_partitions("session_date", dates))
    fact = build_performance_fact(
        sessions,
        spend.filter(in_partitions("spend_date", dates)),
        no_key_collision_condition(sessions),
    )
    store.replace_partitions(CHANNEL_PERFORMANCE, dates, fact)


def read_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    export = WEB_SESSIONS.read(spark, source_dir)
    return build_performance_fact(
        build_sessions(export),
        read_spend(spark, source_dir),
        no_key_collision_condition(flatten(export)),
    )


def read_additive_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the fact without the non-additive `users` measure. A constant visitor id avoids shuffling by visitor."""
    export = WEB_SESSIONS.read(spark, source_dir)
    sessions = build_sessions(export).withColumn("user_pseudo_id", lit(""))
    return build_performance_fact(
        sessions,
        read_spend(spark, source_dir),
        no_key_collision_condition(flatten(export)),
    ).drop("users")


def channel_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the daily revenue and spend fact for each channel group, and read it back."""
    store = TableStore.temporary(spark)
    store.publish(CHANNEL_PERFORMANCE, read_performance(spark, source_dir))
    return store.read(CHANNEL_PERFORMANCE)


def conversion_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish each channel group's daily funnel from item view to purchase, and read it back."""
    store = TableStore.temporary(spark)
    store.publish(CONVERSION_FUNNEL, funnel_fact(read_sessions(spark, source_dir)))
    return store.read(CONVERSION_FUNNEL)


def _with_surrogate_key(df: DataFrame) -> DataFrame:
    return df.select(channel_date_key(*FACT_KEYS).alias("channel_date_key"), "*")
