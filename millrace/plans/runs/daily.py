"""The daily pipeline run: ingest the source exports and publish validated fact tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from millrace.errors import DataQualityError, StepFailedError
from millrace.operators.frames import union_by_name
from millrace.plans.campaigns.current_list import (
    CAMPAIGNS,
    to_undated_extract,
    load_campaigns,
)
from millrace.plans.campaigns.history import merge_extracts
from millrace.plans.layers.facts import (
    CHANNEL_PERFORMANCE,
    CONVERSION_FUNNEL,
    FACT_KEYS,
    funnel_fact,
    read_performance,
)
from millrace.plans.layers.raw import (
    DEFAULT_SCAN_BUDGET_BYTES,
    RAW_SESSIONS,
    RAW_SPEND,
    REPORTED_SHARDS,
    REPORTED_SPEND_DAYS,
    DayRange,
    ShardRange,
    load_sessions,
    load_spend,
    read_shards,
)
from millrace.plans.layers.sessions import STAGED_SESSIONS, read_sessions, write_staged
from millrace.plans.quality.data_tests import enforce_quality_gate
from millrace.plans.runs.steps import NO_DELAY_POLICY, Policy, Steps, run_steps
from millrace.plans.runs.warehouse import (
    Models,
    Warehouse,
    register_temp_views,
    build_silver_models,
    write_facts,
)
from millrace.sources.campaign_files import read_csv_lines
from millrace.sources.exports import (
    AD_SPEND,
    CAMPAIGN_CSV_LINES,
    CAMPAIGN_EXTRACTS,
    WEB_SESSIONS,
)
from millrace.sources.folders import Folder
from millrace.sources.store import TableStore

STEPS = (
    "raw_sessions",
    "raw_spend",
    "campaigns",
    "campaign_history",
    "staged_sessions",
    "silver_gate",
    "facts",
)
SESSION_AND_SPEND_STEPS = tuple(
    step for step in STEPS if not step.startswith("campaign")
)


@dataclass(frozen=True)
class DailyRun:
    """Input and output settings for one run. A range of None loads everything.

    A restart resumes the run if neither these settings nor the input files have changed. A new
    `run_id` (such as the date) or modified input reruns every step. The campaign CSV files are
    read from `campaign_dir` if given, otherwise from the `CAMPAIGN_CSV_LINES` export.
    """

    run_id: str
    source_dir: str
    warehouse: Warehouse
    shards: ShardRange | None = REPORTED_SHARDS
    spend_days: DayRange | None = REPORTED_SPEND_DAYS
    scan_budget_bytes: int = DEFAULT_SCAN_BUDGET_BYTES
    campaign_dir: str | None = None

    def key(self, spark: SparkSession) -> str:
        """Return a fingerprint of the config and input files, which must match for a run to resume."""
        export_paths = (
            export.path(self.source_dir)
            for export in (WEB_SESSIONS, AD_SPEND, CAMPAIGN_EXTRACTS)
        )
        input_paths = (
            *export_paths,
            self.campaign_dir or CAMPAIGN_CSV_LINES.path(self.source_dir),
        )
        return f"{self} on {[Folder(spark, path).stamp() for path in input_paths]}"


def run_daily(
    spark: SparkSession,
    config: DailyRun,
    policy: Policy = Policy(),
    steps: tuple[str, ...] = STEPS,
) -> list[str]:
    """Run the requested steps that are still pending and return their names. Raise `StepFailedError` if one fails.

    The fact tables are published together, and only after both the silver and the gold tests have passed.
    """
    if "facts" in steps and "silver_gate" not in steps:
        raise ValueError("the facts cannot be built without the silver gate")
    selected_steps = {
        name: step
        for name, step in _DailyRunSteps(spark, config).steps().items()
        if name in steps
    }
    return run_steps(
        spark, config.warehouse.run_state, config.key(spark), selected_steps, policy
    )


def run_and_get_failed_tests(
    spark: SparkSession, config: DailyRun, steps: tuple[str, ...] = STEPS
) -> tuple[str, ...]:
    """Call `run_daily`, returning the failed tests instead of raising when a quality gate fails."""
    try:
        run_daily(spark, config, NO_DELAY_POLICY, steps)
    except StepFailedError as error:
        if not isinstance(error.cause, DataQualityError):
            raise
        return error.cause.failed_tests
    return ()


def daily_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the full daily pipeline in a temporary warehouse and return the join of both published fact tables."""
    warehouse = Warehouse.temporary(spark)
    failed_tests = run_and_get_failed_tests(
        spark, DailyRun("first", source_dir, warehouse)
    )
    if failed_tests:
        performance = read_performance(spark, source_dir).limit(0)
        funnel = funnel_fact(read_sessions(spark, source_dir)).limit(0)
    else:
        performance = warehouse.read(spark, CHANNEL_PERFORMANCE)
        funnel = warehouse.read(spark, CONVERSION_FUNNEL)
    joined = performance.join(funnel.drop("channel_date_key"), FACT_KEYS, "left")
    return joined.select(
        *performance.columns, *funnel.drop(*performance.columns).columns
    )


class _DailyRunSteps:
    """The steps of a daily run. Each reads the committed output of earlier steps, so a run can resume at any step."""

    def __init__(self, spark: SparkSession, config: DailyRun):
        self._spark = spark
        self._run = config
        self._warehouse = config.warehouse

    def steps(self) -> Steps:
        return {name: getattr(self, name) for name in STEPS}

    def raw_sessions(self) -> None:
        selected_shards = read_shards(
            self._spark, self._run.source_dir, self._run.shards
        )
        load_sessions(
            TableStore(self._spark, self._warehouse.raw),
            selected_shards,
            self._run.scan_budget_bytes,
        )

    def raw_spend(self) -> None:
        spend = AD_SPEND.read_verified(self._spark, self._run.source_dir)
        load_spend(
            TableStore(self._spark, self._warehouse.raw), spend, self._run.spend_days
        )

    def campaigns(self) -> None:
        if self._run.campaign_dir is None:
            lines = CAMPAIGN_CSV_LINES.read(self._spark, self._run.source_dir)
        else:
            lines = read_csv_lines(self._spark, self._run.campaign_dir)
        load_campaigns(TableStore(self._spark, self._warehouse.raw), lines)

    def campaign_history(self) -> None:
        store = TableStore(self._spark, self._warehouse.silver)
        extracts = CAMPAIGN_EXTRACTS.read(self._spark, self._run.source_dir)
        merge_extracts(
            store,
            union_by_name(
                extracts,
                to_undated_extract(self._warehouse.read(self._spark, CAMPAIGNS)),
            ),
        )
        store.commit()

    def staged_sessions(self) -> None:
        store = TableStore(self._spark, self._warehouse.silver)
        write_staged(store, self._warehouse.read(self._spark, RAW_SESSIONS))
        store.commit()

    def silver_gate(self) -> None:
        register_temp_views(self._silver)
        enforce_quality_gate(self._silver)

    def facts(self) -> None:
        store = TableStore(self._spark, self._warehouse.gold)
        enforce_quality_gate(write_facts(store, self._silver, keys_are_unique=True))
        store.commit()

    @cached_property
    def _silver(self) -> Models:
        staged = self._warehouse.read(self._spark, STAGED_SESSIONS)
        return build_silver_models(staged, self._warehouse.read(self._spark, RAW_SPEND))
