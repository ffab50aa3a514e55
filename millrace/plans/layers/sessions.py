"""Build sessions from export rows.

The export contains duplicate rows and splits visits at midnight. Each visit is deduplicated to the row with the
earliest start time (nulls first); its other rows are dropped along with their hits and revenue.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, timestamp_seconds

from millrace.functions import ColumnOrName
from millrace.functions.channels import session_channel_group, source_medium
from millrace.functions.dates import parse_date
from millrace.functions.hits import CART, CHECKOUT, VIEW, count_actions
from millrace.functions.keys import session_key
from millrace.functions.measures import MICROS_PER_USD, zero_if_null, sum_usd
from millrace.operators.dedupe import deduplicate_by_key
from millrace.sources.exports import WEB_SESSIONS
from millrace.sources.store import Table, TableStore

VISITOR_KEY = "full_visitor_id"
VISIT_KEYS = (VISITOR_KEY, "visit_id")

# Sort order of a visitor's sessions.
SESSION_ORDER = ("session_start", "visit_id")

IS_COMPLETE = " AND ".join(
    f"{name} IS NOT NULL" for name in (*VISIT_KEYS, "session_start", "session_date")
)

FUNNEL_COUNTS = ("view_item_count", "add_to_cart_count", "begin_checkout_count")

STAGED_SESSIONS = Table(
    "staged_sessions", partition_by="session_date", cluster_by=("device_category",)
)
CHANNEL_VIEW = "sessions_with_channel"

_STAGED_COLUMNS = (
    "session_key",
    "user_pseudo_id",
    "session_date",
    "session_start",
    "channel_grouping",
    "device_category",
    "operating_system",
    "traffic_source_source",
    "traffic_source_medium",
    "traffic_source_campaign",
    "session_revenue_usd",
    "purchase_count",
    *FUNNEL_COUNTS,
)
_CHANNEL_VIEW_COLUMNS = (
    "session_key",
    "user_pseudo_id",
    "session_date",
    "session_start",
    "device_category",
    "channel",
    "channel_group",
    "traffic_source_campaign",
    *FUNNEL_COUNTS,
    "purchase_count",
    "session_revenue_usd",
)


def flatten(raw: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Flatten export or raw rows into typed columns. Spark prunes any that are unused downstream."""
    return raw.select(*_flat_columns(), *extra_cols)


def with_keys(flat_df: DataFrame) -> DataFrame:
    """Add the session and visitor keys used by the published tables."""
    return flat_df.withColumns(_key_columns())


def with_channel(flat_df: DataFrame) -> DataFrame:
    """Add the `source / medium` label and the channel group to flattened or staged rows."""
    return flat_df.withColumns(_channel_columns())


def deduplicate_visits(flat_df: DataFrame) -> DataFrame:
    """Keep the earliest row of each visit. Sorting by visit id first avoids most string comparisons."""
    return deduplicate_by_key(flat_df, ("visit_id", VISITOR_KEY), "session_start")


def build_sessions(raw: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Return one flat row per visit, with keys and channel. `extra_cols` are evaluated on `raw`, before the shuffle."""
    return with_channel(with_keys(deduplicate_visits(flatten(raw, *extra_cols))))


def complete(sessions: DataFrame) -> DataFrame:
    """Filter to sessions with non-null ids, start time and date, and flag those with a purchase as `converts`."""
    return sessions.filter(IS_COMPLETE).withColumn(
        "converts", expr("purchase_count > 0")
    )


@cache
def sales() -> tuple[Column, Column]:
    """Return the `purchases` and `revenue_usd` aggregate expressions for a group of sessions."""
    return F.sum("purchase_count").alias("purchases"), sum_usd(
        "session_revenue_usd"
    ).alias("revenue_usd")


def to_staged(sessions: DataFrame) -> DataFrame:
    """Project sessions to the staged table schema. `visit_id` is retained because session keys can collide."""
    return sessions.select(*_STAGED_COLUMNS, "visit_id")


def write_staged(store: TableStore, raw: DataFrame) -> None:
    """Overwrite the staged table with sessions from `raw`. Keys compress poorly, so they are added after the shuffle."""
    rebalanced = deduplicate_visits(flatten(raw)).hint(
        "rebalance", STAGED_SESSIONS.partition_by
    )
    store.replace(STAGED_SESSIONS, to_staged(with_keys(rebalanced)), rebalance=False)


def from_staged(staged: DataFrame) -> DataFrame:
    """Convert staged rows to the `build_sessions` schema, so that analyses can read from the warehouse."""
    return with_channel(staged.withColumn(VISITOR_KEY, col("user_pseudo_id")))


def channel_view(staged: DataFrame) -> DataFrame:
    """Return staged sessions with the channel label and group in place of the export's channel fields."""
    return with_channel(staged).select(*_CHANNEL_VIEW_COLUMNS)


def read_sessions(
    spark: SparkSession, source_dir: str, *extra_cols: ColumnOrName
) -> DataFrame:
    return build_sessions(WEB_SESSIONS.read(spark, source_dir), *extra_cols)


def read_complete_sessions(
    spark: SparkSession, source_dir: str, *extra_cols: ColumnOrName
) -> DataFrame:
    return complete(read_sessions(spark, source_dir, *extra_cols))


def staged_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage one typed row per session, with funnel counts derived from its hits, and read the table back."""
    return _stage_and_read_sessions(spark, source_dir).select(*_STAGED_COLUMNS)


def sessions_with_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register and return a view that adds the channel label and group to the stored staged sessions."""
    channel_view(_stage_and_read_sessions(spark, source_dir)).createOrReplaceTempView(
        CHANNEL_VIEW
    )
    return spark.table(CHANNEL_VIEW)


def _stage_and_read_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore.temporary(spark)
    write_staged(store, WEB_SESSIONS.read(spark, source_dir))
    store.commit()
    return store.read(STAGED_SESSIONS)


# Nearly every job and micro-batch needs these columns. They are cached because building each
# expression node requires a JVM call.
@cache
def _flat_columns() -> tuple[Column, ...]:
    return (
        *map(col, VISIT_KEYS),
        parse_date("date_text").alias("session_date"),
        timestamp_seconds("visit_start_time").alias("session_start"),
        *map(
            col,
            ("channel_grouping", "device.device_category", "device.operating_system"),
        ),
        *(
            col(f"traffic_source.{name}").alias(f"traffic_source_{name}")
            for name in ("source", "medium", "campaign")
        ),
        (zero_if_null("totals.transaction_revenue") / MICROS_PER_USD).alias(
            "session_revenue_usd"
        ),
        zero_if_null("totals.transactions").alias("purchase_count"),
        count_actions(VIEW).alias("view_item_count"),
        count_actions(CART).alias("add_to_cart_count"),
        count_actions(CHECKOUT).alias("begin_checkout_count"),
    )


@cache
def _key_columns() -> dict[str, Column]:
    return {"session_key": session_key(*VISIT_KEYS), "user_pseudo_id": col(VISITOR_KEY)}


@cache
def _channel_columns() -> dict[str, Column]:
    return {
        "channel": source_medium("traffic_source_source", "traffic_source_medium"),
        "channel_group": session_channel_group("channel_grouping"),
    }
