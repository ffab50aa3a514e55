"""Test campaign CSV ingestion, SCD Type 2 history and budget reallocation."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from millrace.operators.frames import create_small_dataframe
from millrace.plans.campaigns.budget import budget_reallocation, reallocate_budget
from millrace.plans.campaigns.current_list import (
    CAMPAIGNS,
    REJECTED_LINES,
    load_campaigns,
)
from millrace.plans.campaigns.history import (
    CAMPAIGN_HISTORY,
    merge_extracts,
    find_untracked_changes,
    build_scd2_versions,
)
from millrace.plans.campaigns.performance import attribute_to_owners
from millrace.session import setting
from millrace.sources.campaign_files import FIELDS, parse_campaign_lines, read_csv_lines
from millrace.sources.exports import CAMPAIGN_CSV_LINES, CAMPAIGN_EXTRACTS
from tests.support import (
    assert_same_rows,
    complete_sessions,
    make_export_df,
    run_reference_query,
    collect_sorted_tuples,
    parse_utc,
    make_visit,
)

# Synthetic CSV lines that are intentionally malformed.
MALFORMED_LINES = (
    "a,b,c,d",
    "a,b,c,d,,",
    '"a,b,c,d,',
    'a"b,b,c,d,',
    '"a" ,b,c,d,',
    "a,b,c,d,2017-02-30 00:00:00",
    "a,b,c,d,2017-01-01 24:00:00",
    "a,b,c,d,2017-01-01 23:59:60",
    "a,b,c,d,2017-01-01T00:00:00",
    "a,b,c,d,2017-01-01 00:00:00 ",
    " ",
)


def parse_lines(spark, *lines):
    rows = [
        ("list.csv", line_no, line)
        for line_no, line in enumerate([",".join(FIELDS), *lines], 1)
    ]
    return parse_campaign_lines(make_export_df(spark, CAMPAIGN_CSV_LINES, rows))


@pytest.fixture
def extracts(spark):
    """Six monthly extracts of one campaign: new, edited without a new timestamp, updated, stale, removed, restored."""
    owners_by_month = {
        1: ("north", 1),
        2: ("east", 1),
        3: ("south", 3),
        4: ("west", 2),
        6: ("south", 3),
    }
    rows = [
        (
            "spring",
            None,
            owner,
            None,
            parse_utc(f"2017-0{updated_month}-01"),
            date(2017, month, 1),
        )
        for month, (owner, updated_month) in owners_by_month.items()
    ]
    return make_export_df(
        spark,
        CAMPAIGN_EXTRACTS,
        [*rows, (None, None, None, None, None, date(2017, 5, 1))],
    )


def test_parses_quotes_commas_and_empty_fields(spark):
    parsed_df = parse_lines(
        spark, '"a, ""b""", c ,"",,"2017-01-02 03:04:05"', "", ",,,,"
    )
    assert collect_sorted_tuples(parsed_df, "line_no", "valid", *FIELDS) == [
        (2, True, 'a, "b"', " c ", None, None, parse_utc("2017-01-02 03:04:05")),
        (4, True, None, None, None, None, None),
    ]


def test_malformed_lines_are_invalid_with_null_fields(spark):
    assert collect_sorted_tuples(
        parse_lines(spark, *MALFORMED_LINES), "valid", *FIELDS
    ) == [(False, *[None] * 5)] * len(MALFORMED_LINES)


def test_long_field_is_not_truncated(spark):
    name = 'x",' * 100_000
    line = '"' + name.replace('"', '""') + '",b,c,d,'
    assert collect_sorted_tuples(
        parse_lines(spark, line, line[:-8]), "campaign_name"
    ) == [(None,), (name,)]


def test_load_writes_valid_records_and_rejected_lines(spark, store, tmp_path):
    csv_dir = tmp_path / "campaigns"
    csv_dir.mkdir()
    (csv_dir / "one.csv").write_bytes(b"header\r\nspring,b,c,d,\r\n\r\nbroken\r\n")
    (csv_dir / "two.csv").write_bytes("header\nété,b,c,d,".encode())
    load_campaigns(store, read_csv_lines(spark, str(csv_dir)))
    records = collect_sorted_tuples(
        store.read(CAMPAIGNS), "file_name", "line_no", "campaign_name"
    )
    assert records == [("one.csv", 2, "spring"), ("two.csv", 2, "été")]
    assert collect_sorted_tuples(store.read(REJECTED_LINES)) == [
        ("one.csv", 4, "broken")
    ]


def test_line_numbers_are_preserved_across_input_partitions(spark, tmp_path):
    lines = [str(i) * (i % 5) for i in range(1, 500)]
    (tmp_path / "long.csv").write_text("\n".join(lines))
    with setting(spark, "spark.sql.files.maxPartitionBytes", 200):
        assert collect_sorted_tuples(
            read_csv_lines(spark, str(tmp_path)), "line_no", "line"
        ) == list(enumerate(lines, 1))


def test_new_scd2_version_requires_later_update_timestamp(extracts):
    assert collect_sorted_tuples(
        build_scd2_versions(extracts), "version_no", "owner", "valid_from", "valid_to"
    ) == [
        (1, "north", parse_utc("2017-01-01"), parse_utc("2017-03-01")),
        (2, "south", parse_utc("2017-03-01"), None),
    ]


def test_reports_untracked_changes(extracts):
    findings = collect_sorted_tuples(
        find_untracked_changes(extracts).select(F.month("extract_date"), "finding")
    )
    assert findings == [(2, "silent_edit"), (4, "stale"), (5, "removed")]


def test_incremental_merge_is_idempotent_and_matches_full_build(
    spark, store, rough_dir
):
    extracts_df = CAMPAIGN_EXTRACTS.read(spark, rough_dir)
    for (extract_date,) in collect_sorted_tuples(
        extracts_df.select("extract_date").distinct()
    ):
        merge_extracts(store, extracts_df.where(col("extract_date") == extract_date))
    merge_extracts(store, extracts_df)
    history_df = store.read(CAMPAIGN_HISTORY)
    assert_same_rows(history_df, build_scd2_versions(extracts_df))
    assert history_df.select("version_id").distinct().count() == history_df.count()


def test_visit_joins_to_version_valid_at_start_time(spark, extracts):
    start_times = (
        "2016-12-31 23:59:59",
        "2017-01-01",
        "2017-02-28 23:59:59",
        "2017-03-01",
    )
    visits = (
        make_visit(start, at=start, traffic_source={"campaign": "spring"})
        for start in start_times
    )
    attributed_df = attribute_to_owners(
        complete_sessions(spark, *visits), build_scd2_versions(extracts)
    )
    assert collect_sorted_tuples(attributed_df, "owner", "sessions") == [
        (None, 1),
        ("north", 2),
        ("south", 1),
    ]


def optimize_budgets_by_bisection(spend, revenue):
    """Compute the optimal budgets by bisecting on marginal revenue per dollar."""
    low, high = 1e-30, 1e30
    for _ in range(300):
        marginal_return = (low * high) ** 0.5
        budgets = np.clip(
            revenue**2 / spend / (2 * marginal_return) ** 2, spend / 2, spend * 2
        )
        low, high = (
            (marginal_return, high)
            if budgets.sum() > spend.sum()
            else (low, marginal_return)
        )
    return budgets


@pytest.mark.parametrize(
    "campaigns",
    [
        [(10.0, 3.0)],
        [(10.0, 5.0), (30.0, 15.0)],
        [(10.0, 1000.0), (20.0, 1.0)],
        [(0.01, 1e7), (1e7, 0.000001), (5.0, 5.0)],
        np.random.default_rng(0).lognormal(3, 1, (500, 2)).tolist(),
    ],
    ids=["alone", "equal returns", "all at a limit", "extremes", "many"],
)
def test_budget_reallocation_is_optimal(spark, campaigns):
    actual = reallocate_budget(
        create_small_dataframe(spark, campaigns, "spend_usd double, revenue_usd double")
    ).toPandas()
    np.testing.assert_allclose(
        actual.proposed_spend_usd,
        optimize_budgets_by_bisection(actual.spend_usd, actual.revenue_usd),
        rtol=1e-10,
    )


@pytest.mark.parametrize("source", ["medium_dir", "rough_dir"])
def test_budget_reallocation_matches_reference_on_exports(spark, request, source):
    source_dir = request.getfixturevalue(source)
    expected = run_reference_query(
        source_dir,
        """
        FROM (SELECT campaign_name, sum(spend_micros) / 1e6 AS spend FROM current_reports GROUP BY ALL)
        JOIN (
            SELECT traffic_source_campaign AS campaign_name, sum(revenue_micros) / 1e6 AS revenue
            FROM complete_sessions GROUP BY ALL
        ) USING (campaign_name)
        WHERE spend > 0 AND revenue > 0 AND campaign_name != '(not set)' ORDER BY campaign_name
        """,
    )
    actual = budget_reallocation(spark, source_dir).orderBy("campaign_name").toPandas()
    budgets = optimize_budgets_by_bisection(expected.spend, expected.revenue)
    assert list(actual.campaign_name) == list(expected.campaign_name)
    np.testing.assert_allclose(actual.proposed_spend_usd, budgets, rtol=1e-10)
    np.testing.assert_allclose(
        actual.expected_revenue_usd,
        expected.revenue * (budgets / expected.spend) ** 0.5,
    )
    assert actual.expected_revenue_usd.sum() >= expected.revenue.sum()
