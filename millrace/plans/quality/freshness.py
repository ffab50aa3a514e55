"""Source freshness checks for the raw sessions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, unix_date, when

from millrace.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR, parse_date
from millrace.plans.layers.raw import RAW_SESSIONS, REPORTED_SHARDS
from millrace.sources.exports import WEB_SESSIONS
from millrace.sources.store import TableStore

# Age thresholds above which the source is reported as stale, measured from the start of the latest event date.
WARN_AFTER_HOURS = 30
ERROR_AFTER_HOURS = 48

# Check times at and just past both thresholds, for a table that ends with the reporting year.
_POST_REPORTING_CHECK_TIMES = (
    datetime(2017, 8, 2, 6, tzinfo=UTC),
    datetime(2017, 8, 2, 7, tzinfo=UTC),
    datetime(2017, 8, 3, 0, tzinfo=UTC),
    datetime(2017, 8, 3, 1, tzinfo=UTC),
)


def freshness(
    raw: DataFrame,
    as_of: Sequence[datetime],
    warn_after_hours: float = WARN_AFTER_HOURS,
    error_after_hours: float = ERROR_AFTER_HOURS,
) -> DataFrame:
    """Return the age and status of the latest `event_date` at each `as_of` time. With no dates, the status is error."""
    latest = raw.agg(F.max("event_date").alias("latest_event_date"))
    checks = latest.select(
        explode(lit(list(as_of))).alias("as_of"), "latest_event_date"
    )
    day_start_seconds = unix_date("latest_event_date").cast("bigint") * SECONDS_PER_DAY
    age = (col("as_of").cast("double") - day_start_seconds) / SECONDS_PER_HOUR
    status = (
        when(age <= warn_after_hours, "pass")
        .when(age <= error_after_hours, "warn")
        .otherwise("error")
    )
    return checks.withColumns({"age_hours": age, "status": status})


def check_stored_freshness(store: TableStore, as_of: Sequence[datetime]) -> DataFrame:
    """Check the `freshness` of the stored raw sessions, reading only the latest partition."""
    latest_partition = sorted(store.partitions(RAW_SESSIONS) - {None})[-1:]
    return freshness(store.read(RAW_SESSIONS, latest_partition), as_of)


def source_freshness(
    spark: SparkSession,
    source_dir: str,
    as_of: Sequence[datetime] = _POST_REPORTING_CHECK_TIMES,
) -> DataFrame:
    """Check the freshness of the reporting year's shards at each `as_of` time."""
    shards = WEB_SESSIONS.read(spark, source_dir).filter(REPORTED_SHARDS.holds())
    return freshness(shards.select(parse_date("date_text").alias("event_date")), as_of)
