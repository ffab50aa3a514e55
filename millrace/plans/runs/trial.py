"""Trial builds, isolated from the published tables, for testing changes on the full input or a visitor sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit, struct

from millrace.errors import InvalidInputError
from millrace.functions.keys import draw
from millrace.functions.measures import sum_usd
from millrace.plans.campaigns.current_list import load_campaigns
from millrace.plans.layers.sessions import (
    STAGED_SESSIONS,
    VISIT_KEYS,
    VISITOR_KEY,
    flatten,
    write_staged,
)
from millrace.plans.quality.data_tests import run_data_tests
from millrace.plans.runs.warehouse import build_silver_models, write_facts
from millrace.sources.exports import AD_SPEND, CAMPAIGN_CSV_LINES, WEB_SESSIONS
from millrace.sources.scratch import create_scratch_folder
from millrace.sources.store import TableStore

SAMPLE_FRACTION = 0.1
SAMPLE_SALT = "visitor-sample"


def build_and_test(store: TableStore, source_dir: str) -> DataFrame:
    """Build every model into `store` without quality gates and return all data test results."""
    spark = store.spark
    if store.table_names and not store.notes.get("is_trial"):
        raise InvalidInputError(
            "a trial needs a location of its own, but this one holds published tables"
        )
    store.commit(is_trial=True)
    load_campaigns(store, CAMPAIGN_CSV_LINES.read(spark, source_dir))
    write_staged(store, WEB_SESSIONS.read(spark, source_dir))
    silver = build_silver_models(
        store.read(STAGED_SESSIONS), AD_SPEND.read(spark, source_dir)
    )
    gold = write_facts(store, silver, keys_are_unique=False)
    store.commit()
    return run_data_tests(silver | gold)


def sample_visitors(
    export_df: DataFrame, fraction: float = SAMPLE_FRACTION, salt: str = SAMPLE_SALT
) -> DataFrame:
    """Sample visitors deterministically by a salted hash of their ID and return all their rows."""
    return export_df.filter(
        isnotnull(VISITOR_KEY) & (draw(lit(salt), VISITOR_KEY) < fraction)
    )


def write_sample(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    fraction: float = SAMPLE_FRACTION,
) -> None:
    """Write a sample of the session export into a new source folder."""
    sample_visitors(WEB_SESSIONS.read(spark, source_dir), fraction).write.parquet(
        WEB_SESSIONS.path(target_dir)
    )


def write_trial_source(
    spark: SparkSession, source_dir: str, target_dir: str, fraction: float
) -> None:
    """Create a source folder for a trial build, with sampled sessions and all spend and campaign lines."""
    write_sample(spark, source_dir, target_dir, fraction)
    for export in (AD_SPEND, CAMPAIGN_CSV_LINES):
        export.read(spark, source_dir).write.parquet(export.path(target_dir))


def compute_visitor_totals(export_df: DataFrame) -> DataFrame:
    """Return the raw row count, session count and session revenue for each visitor."""
    earliest = F.min(struct("session_start", "session_revenue_usd"))
    visits_df = (
        flatten(export_df)
        .groupBy(*VISIT_KEYS)
        .agg(count("*").alias("raw_rows"), earliest.alias("session"))
    )
    return visits_df.groupBy(VISITOR_KEY).agg(
        F.sum("raw_rows").alias("raw_rows"),
        count("*").alias("sessions"),
        sum_usd("session.session_revenue_usd").alias("revenue_usd"),
    )


def isolated_build_and_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build every model in a temporary store and return all data test results."""
    return build_and_test(TableStore.temporary(spark), source_dir)


def visitor_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all rows for a deterministic 10% sample of visitors and return per-visitor totals."""
    target_dir = create_scratch_folder(spark, "sample")
    write_sample(spark, source_dir, target_dir)
    return compute_visitor_totals(WEB_SESSIONS.read(spark, target_dir))
