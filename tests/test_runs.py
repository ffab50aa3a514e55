"""Tests for the daily run: data quality gates, retries, resumption and concurrency control."""

from __future__ import annotations

import time
from dataclasses import replace
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from millrace.errors import (
    FieldMismatchError,
    DataQualityError,
    MalformedValueError,
    RunInProgressError,
    ScanBudgetExceededError,
    StepFailedError,
)
from millrace.plans.layers.facts import CHANNEL_PERFORMANCE, funnel_fact
from millrace.plans.layers.sessions import STAGED_SESSIONS
from millrace.plans.runs.daily import (
    SESSION_AND_SPEND_STEPS,
    STEPS,
    DailyRun,
    run_daily,
)
from millrace.plans.runs.documentation import model_catalog, source_catalog
from millrace.plans.runs.steps import NO_DELAY_POLICY, release_lease, run_steps
from millrace.plans.runs.warehouse import FACT_TABLES, Warehouse
from millrace.sources.exports import WEB_SESSIONS
from millrace.sources.journal import Journal
from tests.support import (
    make_web_sessions_df,
    make_hit,
    run_reference_query,
    collect_sorted_tuples,
    parse_utc,
    make_visit,
    write_exports,
)

EXPORTS = {
    "web_sessions": [
        make_visit("1", usd=10),
        make_visit("1", usd=10),
        make_visit("2", group="Display", actions="23"),
    ],
    "ad_spend": [(date(2017, 1, 2), "banner / cpm", 4.0)],
    "campaign_extracts": [
        ("spring", "a", "b", "c", parse_utc("2017-01-01"), date(2017, 1, 1))
    ],
    "campaign_csv_lines": [("list.csv", 2, "spring,a,b,d,2017-02-01 00:00:00")],
}


@pytest.fixture
def policy():
    return replace(NO_DELAY_POLICY, alert=Mock())


@pytest.fixture
def run(spark, tmp_path):
    return DailyRun(
        "monday",
        write_exports(tmp_path / "source", **EXPORTS),
        Warehouse.under(str(tmp_path / "layers")),
    )


def read_table_contents(spark, run_config, tables):
    return {
        table.name: sorted(map(repr, run_config.warehouse.read(spark, table).collect()))
        for table in tables
    }


def test_step_is_retried_until_success(spark, tmp_path, policy):
    step = Mock(side_effect=[OSError(), OSError(), OSError(), None])
    assert run_steps(spark, str(tmp_path), "run", {"load": step}, policy) == ["load"]
    policy.alert.assert_not_called()


def test_run_alerts_after_max_retries_and_resumes_at_failed_step(
    spark, tmp_path, policy
):
    steps = {
        "first": Mock(),
        "second": Mock(side_effect=[OSError("disk")] * 4 + [None, None]),
        "third": Mock(),
    }
    with pytest.raises(StepFailedError, match="second"):
        run_steps(spark, str(tmp_path), "run", steps, policy)
    assert [step.call_count for step in steps.values()] == [1, 4, 0]
    policy.alert.assert_called_once_with("step second failed: disk")
    assert run_steps(spark, str(tmp_path), "run", steps, policy) == ["second", "third"]
    assert run_steps(spark, str(tmp_path), "run", steps, policy) == []
    assert run_steps(spark, str(tmp_path), "next run", steps, policy) == list(steps)


def test_slow_step_alerts_but_succeeds(spark, tmp_path, policy):
    assert run_steps(
        spark,
        str(tmp_path),
        "run",
        {"load": Mock()},
        replace(policy, slow_step_seconds=-1),
    ) == ["load"]
    policy.alert.assert_called_once()


def test_rejects_concurrent_run(spark, tmp_path, policy):
    def start_concurrent_run():
        with pytest.raises(RunInProgressError):
            run_steps(spark, str(tmp_path), "other run", {}, policy)

    assert run_steps(
        spark, str(tmp_path), "run", {"load": start_concurrent_run}, policy
    ) == ["load"]


def test_step_exceeding_lease_duration_still_blocks_concurrent_runs(
    spark, tmp_path, policy
):
    def start_concurrent_run_after_delay():
        time.sleep(3)
        with pytest.raises(RunInProgressError):
            run_steps(spark, str(tmp_path), "other run", {}, policy)

    short_lease_policy = replace(policy, lease_seconds=2)
    assert run_steps(
        spark,
        str(tmp_path),
        "run",
        {"load": start_concurrent_run_after_delay},
        short_lease_policy,
    ) == ["load"]


def test_killed_run_blocks_new_runs_until_lease_is_released(spark, tmp_path, policy):
    Journal(spark, str(tmp_path)).record(
        run_key="run", finished=["first"], held_until=float("inf")
    )
    steps = {"first": Mock(), "second": Mock()}
    with pytest.raises(RunInProgressError):
        run_steps(spark, str(tmp_path), "run", steps, policy)
    release_lease(spark, str(tmp_path))
    assert run_steps(spark, str(tmp_path), "run", steps, policy) == ["second"]


def test_daily_run_is_idempotent(spark, run, policy):
    assert run_daily(spark, run, policy) == list(STEPS)
    initial_contents = read_table_contents(spark, run, run.warehouse.homes)
    assert [
        len(initial_contents[name])
        for name in ("raw_sessions", "staged_sessions", "campaign_history")
    ] == [3, 2, 2]
    assert run_daily(spark, replace(run, run_id="tuesday"), policy) == list(STEPS)
    assert read_table_contents(spark, run, run.warehouse.homes) == initial_contents


def test_silver_gate_failure_reports_failed_checks_and_preserves_fact_tables(
    spark, run, policy, tmp_path
):
    run_daily(spark, run, policy, SESSION_AND_SPEND_STEPS)
    published_facts = read_table_contents(spark, run, FACT_TABLES)
    key_collision_dir = write_exports(
        tmp_path / "colliding",
        web_sessions=[make_visit("12", 345), make_visit("123", 45), make_visit("9")],
    )
    with pytest.raises(
        StepFailedError, match="staged_sessions.session_key unique"
    ) as exc_info:
        run_daily(
            spark,
            replace(run, source_dir=key_collision_dir),
            policy,
            SESSION_AND_SPEND_STEPS,
        )
    assert exc_info.value.step == "silver_gate"
    assert run.warehouse.read(spark, STAGED_SESSIONS).count() == 3
    assert read_table_contents(spark, run, FACT_TABLES) == published_facts


def test_rerun_after_gate_failure_loads_corrected_input(spark, run, policy, tmp_path):
    write_exports(tmp_path / "source", web_sessions=[make_visit(None)])
    with pytest.raises(StepFailedError):
        run_daily(spark, run, policy, SESSION_AND_SPEND_STEPS)
    write_exports(tmp_path / "source", web_sessions=[make_visit("1")])
    run_daily(spark, run, policy, SESSION_AND_SPEND_STEPS)
    assert collect_sorted_tuples(
        run.warehouse.read(spark, CHANNEL_PERFORMANCE), "users"
    ) == [(1,)]


def test_gold_gate_failure_publishes_no_fact_tables(spark, run, policy, monkeypatch):
    monkeypatch.setattr(
        "millrace.plans.runs.warehouse.funnel_fact",
        lambda df: funnel_fact(df).union(funnel_fact(df)),
    )
    with pytest.raises(
        StepFailedError, match="conversion_funnel.channel_date_key unique"
    ) as exc_info:
        run_daily(spark, run, policy, SESSION_AND_SPEND_STEPS)
    assert isinstance(exc_info.value.cause, DataQualityError)
    assert not any(
        run.warehouse.store_of(spark, table).has(table) for table in FACT_TABLES
    )


def test_run_interrupted_between_fact_tables_reruns_only_facts_step(
    spark, run, policy, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(
            "millrace.plans.runs.warehouse.funnel_fact",
            Mock(side_effect=KeyboardInterrupt),
        )
        run_daily(spark, run, policy)
    assert not any(
        run.warehouse.store_of(spark, table).has(table) for table in FACT_TABLES
    )
    assert run_daily(spark, run, policy) == ["facts"]
    fact_df = run.warehouse.read(spark, CHANNEL_PERFORMANCE)
    assert collect_sorted_tuples(fact_df, "channel_group", "sessions", "spend_usd") == [
        ("Direct", 1, 0.0),
        ("Display", 1, 4.0),
    ]


def test_scan_budget_error_is_not_retried(spark, run, policy, monkeypatch):
    monkeypatch.setattr("millrace.plans.runs.steps.time.sleep", mock_sleep := Mock())
    with pytest.raises(StepFailedError) as exc_info:
        run_daily(
            spark,
            replace(run, scan_budget_bytes=1),
            replace(policy, retry_delays_seconds=(123,)),
        )
    assert isinstance(exc_info.value.cause, ScanBudgetExceededError)
    assert ((123,),) not in mock_sleep.call_args_list


@pytest.mark.parametrize("refusal", [MalformedValueError, FieldMismatchError])
def test_session_validation_errors_are_not_retried(
    spark, run, policy, monkeypatch, tmp_path, refusal
):
    export_df = make_web_sessions_df(
        spark,
        make_visit(
            usd=5,
            date_text="20170230" if refusal is MalformedValueError else "20170102",
        ),
    )
    if refusal is FieldMismatchError:
        export_df = export_df.withColumn(
            "totals", col("totals").dropFields("transaction_revenue")
        )
    export_df.write.parquet(WEB_SESSIONS.path(str(tmp_path / "unfit")))
    monkeypatch.setattr("millrace.plans.runs.steps.time.sleep", mock_sleep := Mock())
    with pytest.raises(StepFailedError) as exc_info:
        run_daily(
            spark,
            replace(run, source_dir=str(tmp_path / "unfit")),
            replace(policy, retry_delays_seconds=(123,)),
        )
    assert isinstance(exc_info.value.cause, refusal)
    assert ((123,),) not in mock_sleep.call_args_list


def test_source_catalog_profiles_and_describes_nested_fields(spark, tmp_path):
    rows = [
        make_visit("1", usd=1, hits=[make_hit(), None, make_hit(None, path="")]),
        make_visit("2", hits=None),
        make_visit("", hits=[]),
    ]
    source_dir = write_exports(
        tmp_path, web_sessions=rows, ad_spend=[(date(2017, 1, 2), None, 1.0)] * 2
    )
    catalog_pdf = source_catalog(spark, source_dir).toPandas().set_index("field_path")
    assert list(catalog_pdf) == [
        "table_name",
        "data_type",
        "value_count",
        "null_count",
        "description",
    ]
    field_stats = catalog_pdf[["data_type", "value_count", "null_count"]].apply(
        tuple, axis=1
    )
    assert field_stats["event_date"] == ("date", 3, 0) and field_stats[
        "full_visitor_id"
    ] == ("string", 3, 0)
    assert field_stats["totals.transactions"] == ("bigint", 3, 2) and field_stats[
        "channel"
    ] == ("string", 2, 2)
    assert field_stats["hits.page.page_path"] == ("string", 3, 1)
    assert field_stats["hits.ecommerce_action.action_type"] == ("string", 3, 2)
    assert catalog_pdf.description.is_unique and catalog_pdf.description.str.len().all()


def test_model_catalog_counts_rows_and_nulls(spark, rough_dir):
    catalog_pdf = (
        model_catalog(spark, rough_dir).toPandas().set_index(["model", "column_name"])
    )
    tables = {
        "staged_spend": "spend_lines",
        "channel_performance": "fact",
        "conversion_funnel": "funnel",
    }
    for model, column_stats in catalog_pdf.groupby("model"):
        reference_pdf = run_reference_query(
            rough_dir, f"FROM {tables.get(model, 'all_sessions')}"
        )
        common_columns = reference_pdf.columns.intersection(
            column_stats.loc[model].index
        )
        assert len(common_columns) >= len(column_stats) - 1 and set(
            column_stats.row_count
        ) == {len(reference_pdf)}
        assert (
            column_stats.loc[model].null_count[common_columns].tolist()
            == reference_pdf[common_columns].isna().sum().tolist()
        )
    assert (
        len(catalog_pdf.groupby("model")),
        catalog_pdf.tested_unique.sum(),
        catalog_pdf.tested_not_null.sum(),
    ) == (5, 4, 11)
    assert catalog_pdf.data_type["channel_performance", "revenue_usd"] == "double"
    assert (
        catalog_pdf.description.str.len().all()
        and catalog_pdf.model_description.nunique() == 5
    )


def test_quality_gate_cannot_be_skipped(spark, run):
    with pytest.raises(ValueError, match="gate"):
        run_daily(spark, run, steps=("facts",))
