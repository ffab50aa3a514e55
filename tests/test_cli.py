"""Test the CLI end to end against a warehouse built by its `run` command."""

from __future__ import annotations

from datetime import date

import pytest

from millrace.catalog import QUERIES, REPORTS
from millrace.cli import main
from millrace.plans.corrections.late_rows import MERGED_SESSIONS
from millrace.plans.layers.facts import CHANNEL_PERFORMANCE
from millrace.plans.layers.raw import RAW_SPEND
from millrace.plans.runs.warehouse import Published, Warehouse
from millrace.sources.exports import WEB_SESSIONS
from millrace.sources.store import TableStore
from millrace.specs import get_query_spec
from millrace.streaming.sessions import LIVE_SESSIONS
from tests.support import (
    assert_same_rows,
    run_sql,
    collect_sorted_tuples,
    parse_utc,
    make_visit,
    write_exports,
    write_parquet_file,
)

SEARCH_AD = {"source": "search", "medium": "cpc", "campaign": "spring"}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write_exports(
        tmp_path_factory.mktemp("source"),
        web_sessions=[
            make_visit(
                "1", 1, "2017-01-02", "Paid Search", "23", traffic_source=SEARCH_AD
            ),
            make_visit("1", 2, "2017-01-03", "Direct", "2356", usd=30),
            make_visit("2", 1, "2017-01-03", "social"),
            make_visit("2", 1, "2017-01-03", "social"),
        ],
        restated_sessions=[make_visit("1", 1, "2017-01-02", "Paid Search", usd=5)],
        ad_spend=[(date(2017, 1, 2), "search / cpc", 12.0)],
        campaign_extracts=[
            ("spring", "a", "b", "c", parse_utc("2017-01-01"), date(2017, 1, 1))
        ],
    )


@pytest.fixture(scope="module")
def warehouse(source, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    assert main(["run", "--source", source, "--warehouse", root, "--retry-delays"]) == 0
    return root


@pytest.mark.parametrize("name", REPORTS)
def test_warehouse_report_matches_source_query(spark, source, warehouse, name):
    spec = get_query_spec(QUERIES[name])
    expected = run_sql(source, spec) if spec else QUERIES[name](spark, source)
    assert_same_rows(
        REPORTS[name](Published(spark, Warehouse.under(warehouse))).drop(
            "table_description"
        ),
        expected,
    )


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    entries = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _ in entries] == list(QUERIES)


def test_results_are_written_to_parquet_or_stdout(
    spark, source, warehouse, tmp_path, capsys
):
    assert (
        main(
            [
                "query",
                "staged_spend",
                "--source",
                source,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out")), "channel_group"
    ) == [("Paid Search",)]
    assert main(["report", "paid_vs_unpaid", "--warehouse", warehouse]) == 0
    assert "|-12.0" in capsys.readouterr().out


def test_dashboard_filters_by_date_range_and_channel_group(spark, warehouse, tmp_path):
    options = [
        "--days",
        "2017-01-03",
        "2017-01-31",
        "--groups",
        "Direct",
        "Paid Search",
    ]
    assert (
        main(
            [
                "dashboard",
                "--warehouse",
                warehouse,
                *options,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out")), "activity_date", "sessions"
    ) == [(date(2017, 1, 3), 1)]


def test_dashboard_returns_stored_funnel(spark, warehouse, tmp_path):
    options = [
        "--funnel",
        "--days",
        "2017-01-01",
        "2017-01-31",
        "--groups",
        "Direct",
        "Paid Search",
    ]
    assert (
        main(
            [
                "dashboard",
                "--warehouse",
                warehouse,
                *options,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    funnel = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out")),
        "activity_date",
        "cart_to_checkout_rate",
    )
    assert funnel == [(None, 0.5), (date(2017, 1, 2), 0.0), (date(2017, 1, 3), 1.0)]


def test_erase_deletes_listed_visitors(spark, source, tmp_path, capsys):
    root = str(tmp_path / "warehouse")
    visitors_file = tmp_path / "visitors.txt"
    visitors_file.write_text("2\nunknown\n")
    assert main(["run", "--source", source, "--warehouse", root]) == 0
    assert main(["erase", "--warehouse", root, "--visitors", str(visitors_file)]) == 0
    assert collect_sorted_tuples(
        Published(spark, Warehouse.under(root)).raw, "full_visitor_id"
    ) == [("1",), ("1",)]
    assert [
        line.endswith("=2017-01-03") for line in capsys.readouterr().out.splitlines()
    ] == [True] * 4


def test_sql_resolves_tables_and_views_by_name(warehouse, capsys):
    statement = "SELECT max(channel) FROM sessions_with_channel JOIN conversion_funnel USING (channel_group)"
    assert main(["sql", "--warehouse", warehouse, statement]) == 0
    assert "search / cpc" in capsys.readouterr().out


def test_failures_return_nonzero_exit_code(source, rough_dir, warehouse, tmp_path):
    assert (
        main(["freshness", "--warehouse", warehouse, "--as-of", "2017-01-04T12:00"])
        == 0
    )
    assert main(["freshness", "--warehouse", warehouse]) == 1
    assert (
        main(
            [
                "run",
                "--source",
                source,
                "--warehouse",
                str(tmp_path / "new"),
                "--scan-budget-bytes",
                "1",
            ]
        )
        == 1
    )
    assert main(["report", "paid_vs_unpaid", "--warehouse", str(tmp_path / "new")]) == 1
    assert (
        main(["trial", "--source", rough_dir, "--tables", str(tmp_path / "trial")]) == 1
    )


def test_trial_rejects_published_location(spark, source, warehouse):
    gold_dir = Warehouse.under(warehouse).gold
    published_load = TableStore(spark, gold_dir).last_load(CHANNEL_PERFORMANCE)
    assert main(["trial", "--source", source, "--tables", gold_dir]) == 1
    assert TableStore(spark, gold_dir).last_load(CHANNEL_PERFORMANCE) == published_load


def test_saved_model_scores_later_sessions(spark, warehouse, tmp_path):
    path_options = ["--warehouse", warehouse, "--model", str(tmp_path / "model")]
    assert main(["train", *path_options]) == 0
    assert (
        main(
            [
                "score",
                *path_options,
                "--first-day",
                "2017-01-03",
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out")), "full_visitor_id", "visit_id"
    ) == [("1", 2), ("2", 1)]


def test_load_spend_overwrites_previous_load(spark, source, tmp_path, capsys):
    load_args = ["load-spend", "--source", source, "--warehouse", str(tmp_path)]
    assert main(load_args) == main([*load_args, "--lookback-days", "3"]) == 0
    assert Warehouse.under(str(tmp_path)).read(spark, RAW_SPEND).isEmpty()
    assert main(["unused", "--warehouse", str(tmp_path)]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 1


def test_merge_restate_and_stream_commands_update_tables(spark, source, tmp_path):
    late_source = write_exports(tmp_path / "later", web_sessions=[make_visit("3")])
    for source_dir in (source, late_source):
        assert (
            main(
                ["merge", "--source", source_dir, "--tables", str(tmp_path / "merged")]
            )
            == 0
        )
    assert (
        TableStore(spark, str(tmp_path / "merged")).read(MERGED_SESSIONS).count() == 4
    )

    assert (
        main(["restate", "--source", source, "--tables", str(tmp_path / "restated")])
        == 0
    )
    fact_df = TableStore(spark, str(tmp_path / "restated")).read(CHANNEL_PERFORMANCE)
    assert collect_sorted_tuples(fact_df, "revenue_usd") == [(0.0,), (5.0,), (30.0,)]

    write_parquet_file(
        tmp_path / "inbox" / "web_sessions.parquet" / "shard.parquet",
        WEB_SESSIONS,
        [make_visit(), make_visit()],
    )
    assert (
        main(
            [
                "stream",
                "sessions",
                "--inbox",
                str(tmp_path / "inbox"),
                "--tables",
                str(tmp_path / "live"),
            ]
        )
        == 0
    )
    assert TableStore(spark, str(tmp_path / "live")).read(LIVE_SESSIONS).count() == 1


def test_sample_output_is_valid_trial_source(source, tmp_path):
    assert (
        main(
            [
                "sample",
                "--source",
                source,
                "--target",
                str(tmp_path / "sample"),
                "--fraction",
                "1",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "trial",
                "--source",
                str(tmp_path / "sample"),
                "--tables",
                str(tmp_path / "trial"),
            ]
        )
        == 0
    )
