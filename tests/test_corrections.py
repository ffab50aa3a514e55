"""Test that late-row merges, shard restatements and erasures are idempotent and rewrite only affected partitions."""

from __future__ import annotations

from datetime import date

import pytest

from millrace.operators.frames import create_small_dataframe
from millrace.plans.corrections.erasure import erase_visitors
from millrace.plans.corrections.late_rows import (
    MERGED_SESSIONS,
    build_sessions,
    merge_late_rows,
)
from millrace.plans.corrections.restatements import (
    RAW_SHARDS,
    apply_restatement,
    build_restatable_tables,
    compute_restatement_impact,
)
from millrace.plans.layers.facts import CHANNEL_PERFORMANCE
from millrace.plans.layers.raw import RAW_SESSIONS
from millrace.plans.layers.sessions import STAGED_SESSIONS
from millrace.plans.runs.daily import SESSION_AND_SPEND_STEPS, DailyRun, run_daily
from millrace.plans.runs.warehouse import FACT_TABLES, Warehouse
from millrace.sources.exports import AD_SPEND
from tests.support import (
    assert_same_rows,
    make_web_sessions_df,
    make_export_df,
    find_plan_nodes,
    collect_sorted_tuples,
    make_visit,
    write_exports,
)

MONDAY = date(2017, 1, 2)
TUESDAY = date(2017, 1, 3)
FRIDAY = date(2017, 1, 6)

BEFORE_MIDNIGHT = make_visit("1", at="2017-01-02 23:50", group="Social")
AFTER_MIDNIGHT = make_visit("1", at="2017-01-03 00:00", group="Referral", usd=25)
UNRELATED_VISIT = make_visit("2", at="2017-01-06 09:00")


def test_late_row_with_earlier_start_moves_session_to_another_partition(spark, store):
    build_sessions(store, make_web_sessions_df(spark, AFTER_MIDNIGHT, UNRELATED_VISIT))
    friday_files = store.read(MERGED_SESSIONS, {str(FRIDAY)}).inputFiles()
    late_df = make_web_sessions_df(
        spark,
        BEFORE_MIDNIGHT,
        make_visit("3", date_text=None),
        make_visit("2", at="2017-01-07"),
    )
    merge_late_rows(store, late_df)
    assert collect_sorted_tuples(
        store.read(MERGED_SESSIONS), "full_visitor_id", "session_date", "outcome"
    ) == [
        ("1", MONDAY, "updated"),
        ("2", FRIDAY, "unchanged"),
        ("3", None, "inserted"),
    ]
    assert store.read(MERGED_SESSIONS, {str(FRIDAY)}).inputFiles() == friday_files

    load_before_rerun = store.last_load(MERGED_SESSIONS)
    merge_late_rows(store, late_df)
    assert store.last_load(MERGED_SESSIONS) == load_before_rerun


def test_restatement_rewrites_only_affected_partitions_across_shards(spark, store):
    export_df = make_web_sessions_df(
        spark, BEFORE_MIDNIGHT, AFTER_MIDNIGHT, UNRELATED_VISIT
    )
    restated_df = make_web_sessions_df(spark, make_visit("3", at="2017-01-02 08:00"))
    build_restatable_tables(
        store,
        export_df,
        make_export_df(spark, AD_SPEND, [(MONDAY, "banner / cpm", 4.0)]),
    )

    def list_friday_files():
        partitions = {
            RAW_SHARDS: "20170106",
            STAGED_SESSIONS: str(FRIDAY),
            CHANNEL_PERFORMANCE: str(FRIDAY),
        }
        return [
            store.read(table, {partition}).inputFiles()
            for table, partition in partitions.items()
        ]

    friday_files = list_friday_files()
    apply_restatement(store, restated_df)
    assert collect_sorted_tuples(
        store.read(CHANNEL_PERFORMANCE),
        "activity_date",
        "channel_group",
        "sessions",
        "revenue_usd",
    ) == [
        (MONDAY, "Direct", 1, 0.0),
        (MONDAY, "Display", 0, 0.0),
        (TUESDAY, "Referral", 1, 25.0),
        (FRIDAY, "Direct", 1, 0.0),
    ]
    assert all(friday_files) and list_friday_files() == friday_files
    assert collect_sorted_tuples(
        compute_restatement_impact(export_df, restated_df), "full_visitor_id", "change"
    ) == [("1", "changed"), ("3", "added")]

    loads_before_rerun = [
        store.last_load(table) for table in (STAGED_SESSIONS, CHANNEL_PERFORMANCE)
    ]
    apply_restatement(store, restated_df)
    assert [
        store.last_load(table) for table in (STAGED_SESSIONS, CHANNEL_PERFORMANCE)
    ] == loads_before_rerun
    assert store.read(RAW_SHARDS).count() == 3


def test_restated_row_takes_precedence_over_duplicate_in_another_shard(spark):
    duplicate = {
        **UNRELATED_VISIT,
        "shard_suffix": "20170107",
        "channel_grouping": "Social",
    }
    impact_df = compute_restatement_impact(
        make_web_sessions_df(spark, UNRELATED_VISIT),
        make_web_sessions_df(spark, duplicate),
    )
    assert collect_sorted_tuples(impact_df, "change", "old_group", "new_group") == [
        ("changed", "Direct", "Social")
    ]


@pytest.mark.usefixtures("as_if_large")
def test_merge_reads_full_rows_only_from_partitions_with_replaced_rows(
    spark, store, written, plan_of
):
    build_sessions(store, make_web_sessions_df(spark, AFTER_MIDNIGHT, UNRELATED_VISIT))
    written.clear()
    merge_late_rows(store, make_web_sessions_df(spark, BEFORE_MIDNIGHT))
    match_df, _, rewrite_df, _ = written
    (scan,) = find_plan_nodes(plan_of(match_df), "Scan parquet")
    assert (
        "ReadSchema: struct<full_visitor_id:string,visit_id:bigint,session_start:timestamp>"
        in scan
    )
    assert [
        str(TUESDAY) in file
        for file in rewrite_df.inputFiles()
        if MERGED_SESSIONS.name in file
    ] == [True]


@pytest.mark.usefixtures("as_if_large")
def test_restatement_reads_full_rows_only_from_affected_shards(
    spark, store, written, plan_of
):
    build_restatable_tables(
        store,
        make_web_sessions_df(spark, BEFORE_MIDNIGHT, AFTER_MIDNIGHT, UNRELATED_VISIT),
        make_export_df(spark, AD_SPEND, []),
    )
    written.clear()
    apply_restatement(
        store, make_web_sessions_df(spark, make_visit("3", at="2017-01-02 08:00"))
    )
    scans = [
        scan
        for df in written
        for scan in find_plan_nodes(plan_of(df), "Scan parquet")
        if RAW_SHARDS.name in scan
    ]
    full_row_filters = [
        scan.partition("PartitionFilters:")[2].partition("\n")[0]
        for scan in scans
        if "totals" in scan
    ]
    assert len(scans) > len(full_row_filters) == 2
    assert "= 20170102" in full_row_filters[0] and "= 20170103" in full_row_filters[1]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "table", [MERGED_SESSIONS, STAGED_SESSIONS], ids=["merge", "restatement"]
)
def test_full_rows_of_unaffected_visits_are_not_shuffled(
    spark, store, written, plan_of, table
):
    export_df = make_web_sessions_df(
        spark, AFTER_MIDNIGHT, make_visit("4", at="2017-01-03 10:00"), UNRELATED_VISIT
    )
    if table is MERGED_SESSIONS:
        build_sessions(store, export_df)
    else:
        build_restatable_tables(store, export_df, make_export_df(spark, AD_SPEND, []))
    written.clear()
    (merge_late_rows if table is MERGED_SESSIONS else apply_restatement)(
        store, make_web_sessions_df(spark, BEFORE_MIDNIGHT)
    )
    (full_row_plan,) = (
        plan
        for plan in map(plan_of, written)
        if any(
            f"/{table.name}/" in scan and "device_category" in scan
            for scan in find_plan_nodes(plan, "Scan parquet")
        )
    )
    assert not find_plan_nodes(full_row_plan, "Exchange")
    assert collect_sorted_tuples(store.read(table), "session_date") == [
        (MONDAY,),
        (TUESDAY,),
        (FRIDAY,),
    ]


def test_erasure_matches_rebuild_and_skips_unaffected_partitions(spark, tmp_path):
    def build_warehouse(name, *visits):
        source_dir = write_exports(
            tmp_path / name,
            web_sessions=visits,
            ad_spend=[(TUESDAY, "banner / cpm", 4.0)],
        )
        config = DailyRun(name, source_dir, Warehouse.under(f"{source_dir}/layers"))
        run_daily(spark, config, steps=SESSION_AND_SPEND_STEPS)
        return config.warehouse

    def list_files(partitions):
        return [
            warehouse.store_of(spark, table).read(table, partitions).inputFiles()
            for table in tables
        ]

    tables = (RAW_SESSIONS, STAGED_SESSIONS, *FACT_TABLES)
    retained_visits = (UNRELATED_VISIT, make_visit("01", actions="2"))
    warehouse = build_warehouse(
        "all", BEFORE_MIDNIGHT, AFTER_MIDNIGHT, AFTER_MIDNIGHT, *retained_visits
    )
    rebuilt = build_warehouse("rest", *retained_visits)
    visitors_df = create_small_dataframe(
        spark, [("1",), ("1",), (None,)], "full_visitor_id string"
    )
    friday_files = list_files({str(FRIDAY)})
    replaced_dirs = erase_visitors(warehouse, visitors_df)
    for table in tables:
        assert_same_rows(
            *(wh.read(spark, table).drop("hits") for wh in (warehouse, rebuilt))
        )
    assert list_files({str(FRIDAY)}) == friday_files
    assert sorted(path[-10:] for path in replaced_dirs) == [str(MONDAY)] * 4 + [
        str(TUESDAY)
    ]

    files_before_rerun = list_files(None)
    assert (
        erase_visitors(warehouse, visitors_df) == replaced_dirs
        and list_files(None) == files_before_rerun
    )
