"""Failure drills: run the daily pipeline on real input in a temporary warehouse to check what consumers would see."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from millrace.functions.measures import zero_if_null, sum_usd
from millrace.operators.frames import create_small_dataframe
from millrace.plans.campaigns.history import CAMPAIGN_HISTORY
from millrace.plans.layers.facts import CHANNEL_PERFORMANCE, CONVERSION_FUNNEL
from millrace.plans.layers.raw import RAW_SESSIONS, RAW_SPEND
from millrace.plans.layers.sessions import STAGED_SESSIONS
from millrace.plans.runs.daily import (
    SESSION_AND_SPEND_STEPS,
    STEPS,
    DailyRun,
    run_and_get_failed_tests,
)
from millrace.plans.runs.warehouse import Warehouse

_MONITORED_TABLES = (
    RAW_SESSIONS,
    RAW_SPEND,
    CAMPAIGN_HISTORY,
    STAGED_SESSIONS,
    CHANNEL_PERFORMANCE,
    CONVERSION_FUNNEL,
)


def daily_run_gate_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run on the reporting year, then on all input, to show that a failed quality gate leaves the fact tables unchanged."""
    warehouse = Warehouse.temporary(spark)
    configs = (
        DailyRun("reporting year", source_dir, warehouse),
        DailyRun("everything", source_dir, warehouse, shards=None, spend_days=None),
    )
    outcomes = []
    for run_no, config in enumerate(configs, 1):
        failed_tests = run_and_get_failed_tests(spark, config, SESSION_AND_SPEND_STEPS)
        status = "stopped" if failed_tests else "published"
        outcomes.append(
            (
                run_no,
                status,
                len(failed_tests),
                *_read_published_totals(spark, warehouse),
            )
        )
    schema = (
        "run_no bigint, status string, failed_tests bigint,"
        " published_rows bigint, published_sessions bigint, published_revenue_usd double"
    )
    return create_small_dataframe(spark, outcomes, schema)


def daily_run_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interrupt a run before the `facts` step, restart it, and report which tables the restart wrote."""
    warehouse = Warehouse.temporary(spark)
    config = DailyRun("interrupted", source_dir, warehouse)
    run_and_get_failed_tests(spark, config, STEPS[: STEPS.index("facts")])
    loads_before_restart = {
        table: warehouse.store_of(spark, table).last_load(table)
        for table in _MONITORED_TABLES
    }
    run_and_get_failed_tests(spark, config)

    table_stats = []
    for table in _MONITORED_TABLES:
        store = warehouse.store_of(spark, table)
        row_count = store.read(table).count() if store.has(table) else 0
        table_stats.append(
            (
                table.name,
                row_count,
                store.last_load(table) != loads_before_restart[table],
            )
        )
    return create_small_dataframe(
        spark,
        table_stats,
        "table_name string, row_count bigint, written_after_restart boolean",
    )


def _read_published_totals(
    spark: SparkSession, warehouse: Warehouse
) -> tuple[int, int, float]:
    store = warehouse.store_of(spark, CHANNEL_PERFORMANCE)
    if not store.has(CHANNEL_PERFORMANCE):
        return 0, 0, 0.0
    return (
        store.read(CHANNEL_PERFORMANCE)
        .agg(count("*"), zero_if_null(F.sum("sessions")), sum_usd("revenue_usd"))
        .first()
    )
