"""Tests for physical plan structure and the executor-side dependencies of Python tasks."""

from __future__ import annotations

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from millrace.catalog import QUERIES
from millrace.operators import bootstrap, components
from millrace.operators.skew import get_shuffle_parallelism
from millrace.plans.layers.raw import REPORTED_SHARDS, read_shards
from millrace.plans.layers.sessions import STAGED_SESSIONS, to_staged, read_sessions
from millrace.plans.models import marketing_mix
from millrace.plans.quality.data_tests import run_data_tests
from millrace.plans.reports import breakdowns
from millrace.sources import schemas
from millrace.specs import get_query_spec
from tests.support import (
    assert_same_rows,
    find_plan_nodes,
    run_sql,
    make_visit,
    write_exports,
)


def test_partial_deduplication_and_hit_counts_precede_single_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(read_sessions(spark, small_dir))
    (exchange,) = find_plan_nodes(plan, "Exchange")
    assert "hits" not in exchange
    assert any(
        "Partial" in limit for limit in find_plan_nodes(plan, "WindowGroupLimit")
    )


def test_session_scan_prunes_nested_hit_fields(spark, small_dir, plan_of):
    (scan,) = find_plan_nodes(plan_of(read_sessions(spark, small_dir)), "Scan parquet")
    assert "hits:array<struct<ecommerce_action:struct<action_type:string>>>" in scan


def test_shard_range_filter_is_pushed_down(spark, small_dir, plan_of):
    (scan,) = find_plan_nodes(
        plan_of(read_shards(spark, small_dir, REPORTED_SHARDS)), "Scan parquet"
    )
    assert (
        "GreaterThanOrEqual(shard_suffix,20160801), LessThanOrEqual(shard_suffix,20170801)"
        in scan
    )


def test_not_null_checks_are_pushed_down(spark, store, rough_dir, plan_of):
    store.publish(STAGED_SESSIONS, to_staged(read_sessions(spark, rough_dir)))
    plan = plan_of(run_data_tests({STAGED_SESSIONS.name: store.read(STAGED_SESSIONS)}))
    assert "PushedFilters: [IsNull(session_key)]" in plan
    assert "PartitionFilters: [isnull(session_date" in plan


@pytest.mark.parametrize("name", ["channel_performance", "dashboard_filtered"])
def test_fact_write_plan_has_no_expand_node(spark, small_dir, plan_of, written, name):
    QUERIES[name](spark, small_dir)
    (fact_df,) = written
    assert not find_plan_nodes(plan_of(fact_df), "Expand")


@pytest.mark.parametrize(
    ("name", "writes"),
    [
        ("daily_run_gate_stop", 2),
        ("visitor_erasure", 1),
        ("restated_shard_backfill", 1),
    ],
)
def test_job_ingests_fragmented_shards_without_shuffling_hits(
    spark, pieced_dir, plan_of, written, name, writes
):
    assert_same_rows(
        QUERIES[name](spark, pieced_dir),
        run_sql(pieced_dir, get_query_spec(QUERIES[name])),
    )
    ingest_plans = [
        plan
        for plan in map(plan_of, written)
        if any(
            "web_sessions" in scan and "page_path" in scan
            for scan in find_plan_nodes(plan, "Scan parquet")
        )
    ]
    assert len(ingest_plans) == writes and not any(
        find_plan_nodes(plan, "Exchange") for plan in ingest_plans
    )


@pytest.mark.parametrize("name", ["daily_run_gate_stop", "restated_shard_backfill"])
def test_job_ingests_large_row_groups_without_sorting_hits(
    spark, pieced_dir, landings, monkeypatch, name
):
    monkeypatch.setattr("millrace.sources.store.MOST_SORTED_ROWS", 5_000)
    assert_same_rows(
        QUERIES[name](spark, pieced_dir),
        run_sql(pieced_dir, get_query_spec(QUERIES[name])),
    )
    assert landings and not any(
        find_plan_nodes(plan, "Sort") or find_plan_nodes(plan, "Exchange")
        for plan in landings
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_reconciliation_scans_export_once(spark, small_dir, plan_of):
    reconciliation_df = QUERIES["raw_to_staged_reconciliation"](spark, small_dir)
    reconciliation_df.collect()
    assert find_plan_nodes(plan_of(reconciliation_df), "ReusedExchange")


def test_rollup_uses_three_per_visitor_windows(spark, small_dir, plan_of):
    windows = find_plan_nodes(
        plan_of(QUERIES["channel_rollup"](spark, small_dir)), "Window"
    )
    assert sum("bought" in window for window in windows) == 3


@pytest.mark.parametrize("growth", [2, 4])
def test_rollup_partition_count_scales_with_session_count(
    spark, tmp_path, plan_of, monkeypatch, growth
):
    monkeypatch.setattr(breakdowns, "SESSIONS_PER_TASK", 5)
    num_partitions = growth * get_shuffle_parallelism(spark)
    groups = ("Direct", "Social")
    visits = [
        make_visit(
            str(i % 7), i, f"20170{1 + i % 3}02", groups[i % 2], usd=i % 5 or None
        )
        for i in range(5 * num_partitions)
    ]
    source_dir = write_exports(tmp_path, web_sessions=visits)
    rollup_df = breakdowns.channel_rollup(spark, source_dir)
    assert re.search(
        rf"hashpartitioning\(full_visitor_id#\d+, {num_partitions}\), REPARTITION_BY_NUM",
        plan_of(rollup_df),
    )
    assert_same_rows(
        rollup_df, run_sql(source_dir, get_query_spec(breakdowns.channel_rollup))
    )


def test_channel_view_reads_staged_table_without_shuffle(spark, small_dir, plan_of):
    view_df = QUERIES["sessions_with_channel"](spark, small_dir)
    assert all(STAGED_SESSIONS.name in file for file in view_df.inputFiles())
    assert not find_plan_nodes(plan_of(view_df), "Exchange")


@pytest.mark.parametrize(
    "name",
    [
        "headline_results",
        "channel_scorecard",
        "monthly_sessions",
        "underperforming_days",
        "seasonal_index",
        "channel_rollup",
        "device_spend_allocation",
        "campaign_performance",
        "revenue_by_campaign_owner",
        "rolling_active_users",
        "cohort_retention",
        "new_buyer_cost",
        "touch_attribution",
        "assisted_conversions",
        "conversion_paths",
        "shapley_attribution",
        "approx_audience_overlap",
        "unique_key_violations",
    ],
)
def test_report_scans_sessions_once_and_prunes_hits(spark, small_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, small_dir))
    (scan,) = (
        scan for scan in find_plan_nodes(plan, "Scan parquet") if "web_sessions" in scan
    )
    assert "hits" not in scan
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Pandas", plan)


@pytest.mark.parametrize(
    "task",
    [
        components._propose_component_labels,
        bootstrap._resample_bucket_totals,
        marketing_mix._decompose_group_revenue,
        schemas._read_file_schemas,
    ],
)
def test_python_tasks_unpickle_without_package_installed(task):
    executor_script = "import pickle, sys; sys.modules['millrace'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", executor_script],
        input=cloudpickle.dumps(task),
        check=True,
    )
