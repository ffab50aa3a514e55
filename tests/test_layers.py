"""Tests for the session, spend and fact table definitions, using small hand-checkable inputs."""

from __future__ import annotations

from datetime import date
from hashlib import md5
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from millrace.plans.layers.facts import (
    channel_performance,
    conversion_funnel,
    funnel_fact,
    no_key_collision_condition,
    build_performance_fact,
)
from millrace.plans.layers.sessions import (
    FUNNEL_COUNTS,
    to_staged,
    channel_view,
    read_sessions,
    build_sessions,
    staged_sessions,
)
from millrace.plans.layers.spend import read_spend, build_spend_view
from millrace.plans.layers.visits import sessionise_events, stitch_visits
from millrace.sources.exports import AD_SPEND, EVENTS, WEB_SESSIONS
from tests.support import (
    assert_same_rows,
    make_web_sessions_df,
    make_export_df,
    make_hit,
    collect_sorted_tuples,
    parse_utc,
    make_visit,
)

DAY = date(2017, 1, 2)


def fact_of(spark, visits, spend_rows):
    return build_performance_fact(
        build_sessions(make_web_sessions_df(spark, *visits)),
        build_spend_view(make_export_df(spark, AD_SPEND, spend_rows)),
    )


def test_funnel_counts_ignore_missing_hits_and_actions(spark):
    export_df = make_web_sessions_df(
        spark,
        make_visit(visit_id=1, hits=None),
        make_visit(visit_id=2, hits=[]),
        make_visit(
            visit_id=3,
            hits=[None, {"ecommerce_action": None}, make_hit(None), make_hit("2 ")],
        ),
        make_visit(visit_id=4, actions="2235864"),
    )
    counts = collect_sorted_tuples(
        build_sessions(export_df), "visit_id", *FUNNEL_COUNTS
    )
    assert counts == [(1, 0, 0, 0), (2, 0, 0, 0), (3, 0, 0, 0), (4, 2, 1, 2)]


def test_visit_split_at_midnight_keeps_only_first_part_unless_stitched(spark):
    before_midnight = make_visit(at="2017-01-02 23:50", actions="2")
    after_midnight = make_visit(at="2017-01-03 00:00", actions="36", usd=40)
    export_df = make_web_sessions_df(
        spark, after_midnight, before_midnight, after_midnight
    )
    assert collect_sorted_tuples(
        build_sessions(export_df), "session_date", "session_revenue_usd"
    ) == [(DAY, 0.0)]
    assert collect_sorted_tuples(
        stitch_visits(export_df),
        "session_date",
        "pieces",
        "hit_count",
        "session_revenue_usd",
    ) == [(DAY, 2, 3, 40.0)]


def test_session_deduplication_prefers_null_start_time(spark):
    export_df = make_web_sessions_df(
        spark,
        make_visit(group="Social"),
        make_visit(group="Display", visit_start_time=None),
    )
    assert collect_sorted_tuples(build_sessions(export_df), "channel_group") == [
        ("Display",)
    ]


def test_derives_session_key_channel_and_channel_group(spark):
    export_df = make_web_sessions_df(
        spark,
        make_visit(
            "007",
            42,
            group="social",
            traffic_source={"source": " Search", "medium": ""},
        ),
        make_visit(None, 42, group="Social"),
    )
    assert collect_sorted_tuples(
        build_sessions(export_df), "session_key", "channel", "channel_group"
    ) == [
        (None, "direct / none", "Social"),
        (md5(b"00742").hexdigest(), " search / ", "Other"),
    ]


@pytest.mark.parametrize(
    ("written", "channel", "group"),
    [
        ("\tDisplay / CPC\n", "display / cpc", "Paid Search"),
        ("\xa0Banner  / CPM\u3000", "banner  / cpm", "Display"),
        ("DISPLAY", "display", "Display"),
        ("  ", "", "Other"),
        (None, None, "Other"),
    ],
)
def test_spend_channels_are_normalised_and_grouped(spark, written, channel, group):
    assert collect_sorted_tuples(
        build_spend_view(make_export_df(spark, AD_SPEND, [(DAY, written, None)]))
    ) == [(DAY, channel, group, None)]


def test_metrics_default_to_zero_for_unmatched_rows_and_zero_divisors(spark):
    fact_df = fact_of(
        spark,
        [
            make_visit("1", group="Direct", usd=30),
            make_visit("2", group="Paid Search", usd=30),
        ],
        [(DAY, "a / cpc", 10.0), (DAY, "b / cpc", 5.0), (DAY, "a / cpm", 7.0)],
    )
    assert collect_sorted_tuples(fact_df.drop("channel_date_key", "activity_date")) == [
        ("Direct", 1, 1, 1, 30.0, 0.0, 0.0, 0.0),
        ("Display", 0, 0, 0, 0.0, 7.0, 0.0, 0.0),
        ("Paid Search", 1, 1, 1, 30.0, 15.0, 15.0, 2.0),
    ]
    assert (md5(b"2017-01-02Display").hexdigest(),) in collect_sorted_tuples(
        fact_df, "channel_date_key"
    )


def test_sessions_and_spend_do_not_join_on_null_dates(spark):
    fact_df = fact_of(
        spark, [make_visit(group="Display", date_text=None)], [(None, "display", 3.0)]
    )
    assert collect_sorted_tuples(
        fact_df, "channel_date_key", "sessions", "spend_usd"
    ) == [(None, 0, 3.0), (None, 1, 0.0)]


def test_credit_offsets_charges_without_rounding_error(spark):
    spend_rows = [(DAY, "a / cpc", amount) for amount in (0.1, 0.2, -0.3)]
    fact_df = fact_of(spark, [make_visit(group="Paid Search", usd=5)], spend_rows)
    assert collect_sorted_tuples(fact_df, "spend_usd", "return_on_ad_spend") == [
        (0.0, 0.0)
    ]


def test_colliding_keys_count_as_one_session_but_keep_their_revenue(spark):
    fact_df = fact_of(
        spark, [make_visit("12", 345, usd=1), make_visit("123", 45, usd=2)], []
    )
    assert collect_sorted_tuples(fact_df, "sessions", "users", "revenue_usd") == [
        (1, 2, 3.0)
    ]


def test_key_collisions_are_checked_only_on_days_with_mixed_id_lengths(spark):
    export_df = make_web_sessions_df(
        spark,
        make_visit("12", 345),
        make_visit("123", 45),
        make_visit("1", 7, "2017-01-03"),
        make_visit(date_text=None),
    )
    sessions_df = build_sessions(export_df)
    is_unique = no_key_collision_condition(build_sessions(export_df))
    assert collect_sorted_tuples(sessions_df.filter(~is_unique), "visit_id") == [
        (45,),
        (345,),
    ]
    fact_df = build_performance_fact(
        sessions_df, build_spend_view(make_export_df(spark, AD_SPEND, [])), is_unique
    )
    assert collect_sorted_tuples(fact_df, "activity_date", "sessions", "users") == [
        (None, 1, 1),
        (DAY, 1, 2),
        (date(2017, 1, 3), 1, 1),
    ]


def test_unique_keys_need_no_distinct_count(spark, small_dir):
    sessions_df = channel_view(
        to_staged(read_sessions(spark, small_dir).filter("visit_id >= 1000000000"))
    )
    spend_df = read_spend(spark, small_dir)
    assert_same_rows(
        build_performance_fact(sessions_df, spend_df, keys_are_unique=True),
        build_performance_fact(sessions_df, spend_df),
    )


def test_funnel_rates_are_ratios_of_event_counts(spark):
    export_df = make_web_sessions_df(
        spark,
        make_visit("1", actions="22333"),
        make_visit("2", group="Social", actions="333"),
    )
    rates = collect_sorted_tuples(
        funnel_fact(build_sessions(export_df)), "channel_group", "view_to_cart_rate"
    )
    assert rates == [("Direct", 1.5), ("Social", 0.0)]


def test_performance_fact_is_identical_for_duplicated_and_repartitioned_input(
    spark, rough_dir
):
    export_df = WEB_SESSIONS.read(spark, rough_dir)
    spend_df = read_spend(spark, rough_dir)
    actual_df = build_performance_fact(
        build_sessions(export_df.union(export_df).repartition(16)),
        spend_df.repartition(7),
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        build_performance_fact(build_sessions(export_df), spend_df)
    )


@pytest.mark.parametrize(
    ("query", "day", "cluster"),
    [
        (staged_sessions, "session_date", "device_category"),
        (channel_performance, "activity_date", "channel_group"),
        (conversion_funnel, "activity_date", "channel_group"),
    ],
)
def test_each_date_partition_has_one_clustered_file(
    spark, rough_dir, query, day, cluster
):
    files = [
        Path(file.removeprefix("file://"))
        for file in query(spark, rough_dir).inputFiles()
    ]
    assert len(files) == len({file.parent for file in files}) > 1
    for file in files:
        values = pq.ParquetFile(file).read()[cluster].drop_null().to_pylist()
        assert file.parent.name.startswith(f"{day}=") and values == sorted(values)


def test_sessionisation_starts_new_visit_after_gap_over_six_hours(spark):
    times = ("2024-01-01 20:00", "2024-01-02 02:00", "2024-01-02 08:00:00.000001")
    events_df = make_export_df(
        spark, EVENTS, [(1, parse_utc(time), 5, "view", None) for time in times]
    )
    assert collect_sorted_tuples(
        sessionise_events(events_df), "visit_number", "event_date", "visit_id"
    ) == [
        (1, date(2024, 1, 1), parse_utc(times[0]).timestamp()),
        (1, date(2024, 1, 2), parse_utc(times[0]).timestamp()),
        (2, date(2024, 1, 2), parse_utc("2024-01-02 08:00").timestamp()),
    ]
