"""Tests for loading sessions and ad spend into the raw layer."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql.functions import expr, lit, struct, to_json

from millrace.errors import (
    FieldMismatchError,
    MalformedValueError,
    ScanBudgetExceededError,
    SchemaMismatchError,
)
from millrace.plans.layers.raw import (
    RAW_SESSIONS,
    RAW_SPEND,
    DayRange,
    ShardRange,
    get_file_sizes,
    is_clustered_by_shard,
    load_sessions,
    load_spend,
    raw_load_scan_budget,
    raw_rows,
    read_shards,
)
from millrace.plans.quality.freshness import check_stored_freshness
from millrace.sources.exports import AD_SPEND, WEB_SESSIONS
from tests.support import (
    make_web_sessions_df,
    make_export_df,
    find_plan_nodes,
    run_reference_query,
    collect_sorted_tuples,
    parse_utc,
    make_visit,
    write_exports,
    write_parquet_file,
)


def collect_as_json(df):
    return collect_sorted_tuples(df.select(to_json(struct("*"))))


@pytest.fixture
def sharded_dir(spark, tmp_path):
    """Write one file per shard and task, each with an on-time, a late-arriving and a null-date row."""
    for i in range(2 * spark.sparkContext.defaultParallelism):
        shard = f"201701{10 + i % 4}"
        rows = [
            make_visit(str(i), at=day, actions="23", shard_suffix=shard)
            for day in (shard, "20170101")
        ]
        write_parquet_file(
            tmp_path / "web_sessions.parquet" / f"{i}",
            WEB_SESSIONS,
            [*rows, {"shard_suffix": shard}],
        )
    return str(tmp_path)


def test_load_preserves_nested_fields(spark, store, rough_dir):
    export_df = read_shards(spark, rough_dir, None)
    assert not is_clustered_by_shard(export_df.repartition(50))
    load_sessions(store, export_df)
    stored_df = store.read(RAW_SESSIONS).drop("event_date")
    assert collect_as_json(stored_df) == collect_as_json(
        export_df.select(*stored_df.columns)
    )
    assert not {"account_id", "geo_network"} & set(stored_df.columns)


def test_input_clustered_by_shard_loads_all_rows(spark, store, sharded_dir):
    export_df = read_shards(spark, sharded_dir, None)
    assert is_clustered_by_shard(export_df)
    load_sessions(store, export_df)
    assert collect_as_json(store.read(RAW_SESSIONS)) == collect_as_json(
        raw_rows(export_df)
    )
    assert len(store.read(RAW_SESSIONS, {"2017-01-01"}).inputFiles()) == 1


def test_load_scans_hits_once_without_shuffle(
    spark, store, sharded_dir, written, plan_of
):
    load_sessions(store, read_shards(spark, sharded_dir, None))
    (plan,) = (plan for plan in map(plan_of, written) if "web_sessions" in plan)
    assert len(find_plan_nodes(plan, "Scan parquet")) == 1 and not find_plan_nodes(
        plan, "Exchange"
    )


def test_large_multipart_shards_load_all_rows_without_shuffle(
    spark, store, pieced_dir, written, plan_of
):
    export_df = read_shards(spark, pieced_dir, None)
    load_sessions(store, export_df)
    (plan,) = (plan for plan in map(plan_of, written) if "web_sessions" in plan)
    assert not find_plan_nodes(plan, "Exchange")
    assert collect_as_json(store.read(RAW_SESSIONS)) == collect_as_json(
        raw_rows(export_df)
    )


def test_scan_budget_counts_only_selected_shard_files(spark, sharded_dir):
    export_dir = WEB_SESSIONS.path(sharded_dir)
    expected_bytes = sum(
        os.path.getsize(f"{export_dir}/{name}")
        for name in os.listdir(export_dir)
        if int(name) % 4 == 0
    )
    assert (
        sum(
            get_file_sizes(
                read_shards(spark, sharded_dir, ShardRange("20170110", "20170110"))
            ).values()
        )
        == expected_bytes
    )


def test_shard_suffix_partition_column_is_read_as_string(spark, store, tmp_path):
    export_df = make_web_sessions_df(
        spark, make_visit("1", at="20170101"), make_visit("2", at="20170102")
    )
    export_df.write.partitionBy("shard_suffix").parquet(
        WEB_SESSIONS.path(str(tmp_path))
    )
    load_sessions(
        store, read_shards(spark, str(tmp_path), ShardRange("20170102", "20170131"))
    )
    assert collect_sorted_tuples(store.read(RAW_SESSIONS), "full_visitor_id") == [
        ("2",)
    ]


def test_load_one_byte_over_scan_budget_writes_nothing(
    spark, store, rough_dir, tmp_path
):
    size_bytes = os.path.getsize(WEB_SESSIONS.path(rough_dir))
    shard_df = read_shards(spark, rough_dir, ShardRange("20161101", "20161101"))
    with pytest.raises(ScanBudgetExceededError, match=f"{size_bytes:,}"):
        load_sessions(store, shard_df, size_bytes - 1)
    assert not (tmp_path / "store").exists()
    assert load_sessions(store, shard_df, size_bytes) == size_bytes


def test_scan_budget_report_lists_both_attempts(spark, rough_dir):
    size_bytes = os.path.getsize(WEB_SESSIONS.path(rough_dir))
    row_count = len(
        run_reference_query(
            rough_dir,
            "SELECT 1 FROM web_sessions WHERE shard_suffix BETWEEN '20160801' AND '20170801'",
        )
    )
    attempts = collect_sorted_tuples(raw_load_scan_budget(spark, rough_dir))
    assert attempts == [
        (1, row_count, size_bytes, False, 0),
        (8_000_000_000, row_count, size_bytes, True, row_count),
    ]


@pytest.mark.parametrize("text", ["20170230", "2017-01-02", "2017012", ""])
def test_malformed_date_fails_load_and_preserves_existing_table(
    spark, store, tmp_path, text
):
    load_sessions(
        store,
        read_shards(
            spark,
            write_exports(tmp_path / "good", web_sessions=[make_visit("1")]),
            None,
        ),
    )
    malformed_dir = write_exports(
        tmp_path / "bad",
        web_sessions=[make_visit("2"), make_visit("3", date_text=text)],
    )
    with pytest.raises(MalformedValueError, match="malformed day"):
        load_sessions(store, read_shards(spark, malformed_dir, None))
    assert collect_sorted_tuples(store.read(RAW_SESSIONS), "full_visitor_id") == [
        ("1",)
    ]


def test_rejects_export_with_non_array_hits(spark, store, tmp_path):
    export_df = make_web_sessions_df(spark, make_visit(actions="2")).withColumn(
        "hits", expr("hits[0]")
    )
    export_df.write.parquet(WEB_SESSIONS.path(str(tmp_path)))
    with pytest.raises(SchemaMismatchError, match="hits has another type"):
        load_sessions(store, read_shards(spark, str(tmp_path), None))


def test_rejects_export_with_missing_column(spark, store, tmp_path):
    make_web_sessions_df(spark, make_visit()).drop("totals").write.parquet(
        WEB_SESSIONS.path(str(tmp_path))
    )
    with pytest.raises(SchemaMismatchError, match="totals"):
        load_sessions(store, read_shards(spark, str(tmp_path), None))
    with pytest.raises(SchemaMismatchError, match="totals"):
        WEB_SESSIONS.read_verified(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("column", "drifted", "refusal"),
    [
        (
            "totals",
            "struct(1L AS pageviews, 1L AS time_on_site, 1L AS transactions)",
            "totals.transaction_revenue missing",
        ),
        (
            "device",
            "struct('a' AS device_category, 7 AS operating_system)",
            "device.operating_system type",
        ),
        (
            "hits",
            "array(struct(1L AS hit_number, 1L AS time_ms, '' AS hit_type, struct(1) AS page))",
            "hits.page.page_path missing",
        ),
    ],
)
def test_rejects_file_with_schema_drift_only_when_selected(
    spark, store, sharded_dir, column, drifted, refusal
):
    drifted_df = make_web_sessions_df(
        spark, make_visit(at="20170120", actions="2")
    ).withColumn(column, expr(drifted))
    drifted_df.write.parquet(WEB_SESSIONS.path(sharded_dir), mode="append")
    load_sessions(
        store, read_shards(spark, sharded_dir, ShardRange("20170101", "20170119"))
    )
    previous_load = store.last_load(RAW_SESSIONS)
    with pytest.raises(FieldMismatchError) as exc_info:
        load_sessions(store, read_shards(spark, sharded_dir, None))
    assert f"{exc_info.value.field_path} {exc_info.value.fault}" == refusal
    assert store.last_load(RAW_SESSIONS) == previous_load


def test_reordered_and_extra_fields_load_with_declared_schema(spark, store, tmp_path):
    totals_expr = "struct(4L AS transaction_revenue, 3L AS transactions, 'x' AS extra, 2L AS time_on_site, 1L AS pageviews)"
    source_dir = str(tmp_path / "shop data")
    make_web_sessions_df(spark, make_visit()).withColumn(
        "totals", expr(totals_expr)
    ).write.parquet(WEB_SESSIONS.path(source_dir))
    load_sessions(store, read_shards(spark, source_dir, None))
    assert collect_sorted_tuples(store.read(RAW_SESSIONS), "totals.*") == [(1, 2, 3, 4)]


def test_load_spend_counts_rows_in_lookback_window(spark, store):
    days = (
        None,
        date(2017, 1, 1),
        date(2017, 1, 2),
        date(2017, 1, 3),
        date(2017, 1, 3),
        date(2017, 1, 4),
    )
    spend_df = make_export_df(spark, AD_SPEND, [(day, " A ", 1.0) for day in days])
    assert load_spend(store, spend_df, DayRange.looking_back(date(2017, 1, 3), 2)) == 3
    assert collect_sorted_tuples(store.read(RAW_SPEND)) == [
        (day, " A ", 1.0) for day in days[2:5]
    ]


def test_load_spend_rejects_wrong_column_type(spark, store):
    with pytest.raises(SchemaMismatchError, match="daily_spend_usd must be double"):
        load_spend(
            store,
            make_export_df(spark, AD_SPEND, []).withColumn("daily_spend_usd", lit("1")),
        )


def test_freshness_status_changes_just_after_each_threshold(spark, store):
    export_df = make_web_sessions_df(
        spark,
        make_visit(at="20170102"),
        make_visit(at="20161231"),
        make_visit(date_text=None),
    )
    store.publish(RAW_SESSIONS, raw_rows(export_df))
    check_times = [
        "2017-01-03 06:00",
        "2017-01-03 06:00:01",
        "2017-01-04 00:00",
        "2017-01-04 00:00:01",
    ]
    results = collect_sorted_tuples(
        check_stored_freshness(
            store, [parse_utc(check_time) for check_time in check_times]
        )
    )
    assert [status for *_, status in results] == ["pass", "warn", "warn", "error"]
