"""Tests for streaming jobs across micro-batches, including retractions and crash recovery."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from millrace.plans.campaigns.history import CAMPAIGN_HISTORY
from millrace.plans.layers.facts import CHANNEL_PERFORMANCE
from millrace.sources.exports import (
    AD_SPEND,
    CAMPAIGN_EXTRACTS,
    CAMPAIGN_SPEND,
    WEB_SESSIONS,
)
from millrace.sources.store import TableStore
from millrace.streaming.campaigns import HISTORY_JOB, SPEND_ALERTS, build_alerts_job
from millrace.streaming.funnel_windows import FUNNEL_WINDOWS, WINDOW_COUNTS
from millrace.streaming.landing import LANDED_SESSIONS, LANDING
from millrace.streaming.performance import PERFORMANCE
from millrace.streaming.profiles import (
    PARTIAL_PROFILES,
    VISITOR_PROFILES,
    read_profiles,
)
from millrace.streaming.sessions import LIVE_SESSIONS, SESSIONS
from tests.support import (
    make_web_sessions_df,
    collect_sorted_tuples,
    parse_utc,
    make_visit,
    write_parquet_file,
)

MONDAY = date(2017, 1, 2)
TUESDAY = date(2017, 1, 3)
BEFORE_MIDNIGHT = make_visit("1", at="2017-01-02 23:50", group="Social")
AFTER_MIDNIGHT = make_visit("1", at="2017-01-03 00:00", group="Referral", usd=25)


def make_visit_with_timestamp_id(visitor_id, start_time):
    """Build a visit whose ID is its start time in epoch seconds, as in most exports."""
    return make_visit(visitor_id, int(parse_utc(start_time).timestamp()), start_time)


class StreamJobHarness:
    """Manage the input directory and output tables of a streaming job under test."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.inbox = str(base_dir / "inbox")
        self.root = str(base_dir / "tables")
        self._numbers = count()

    def deliver(self, export, *rows):
        path = Path(export.path(self.inbox), f"{next(self._numbers)}.parquet")
        write_parquet_file(path, export, rows)
        return path

    def catch_up(self, job, **options):
        job.start(self.spark, self.inbox, self.root, **options).awaitTermination()
        return TableStore(self.spark, self.root)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamJobHarness(spark, tmp_path)


def test_backlog_is_processed_in_multiple_batches(feed):
    for visitor_id in "123":
        feed.deliver(WEB_SESSIONS, make_visit(visitor_id), make_visit(visitor_id))
    store = feed.catch_up(LANDING, batch_bytes=1)
    assert store.notes["last_batch"] == 2
    assert store.read(LANDED_SESSIONS).count() == 6


def test_file_is_ingested_regardless_of_modification_time(feed):
    feed.deliver(WEB_SESSIONS, make_visit("1"))
    feed.catch_up(LANDING)
    os.utime(feed.deliver(WEB_SESSIONS, make_visit("2")), (1, 1))
    assert feed.catch_up(LANDING).read(LANDED_SESSIONS).count() == 2


def test_ingests_input_partitioned_by_shard(spark, feed):
    make_web_sessions_df(spark, make_visit()).write.partitionBy("shard_suffix").parquet(
        WEB_SESSIONS.path(feed.inbox)
    )
    assert collect_sorted_tuples(
        feed.catch_up(LANDING).read(LANDED_SESSIONS), "shard_suffix"
    ) == [("20170102",)]


def test_batch_cleans_up_scratch_tables(spark, feed):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    feed.deliver(WEB_SESSIONS, make_visit())
    assert read_profiles(feed.catch_up(VISITOR_PROFILES)).count() == 1
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_crash_before_commit_publishes_nothing_and_loses_no_data(spark, feed):
    def write_and_crash(store, batch):
        LANDING.apply(store, batch)
        raise OSError("crash")

    feed.deliver(WEB_SESSIONS, make_visit())
    with pytest.raises(StreamingQueryException):
        feed.catch_up(replace(LANDING, apply=write_and_crash))
    assert not TableStore(spark, feed.root).has(LANDED_SESSIONS)
    assert feed.catch_up(LANDING).read(LANDED_SESSIONS).count() == 1


def test_crash_after_commit_does_not_duplicate_rows(feed, monkeypatch):
    original_commit = TableStore.commit

    def commit_and_crash(store, **metadata):
        original_commit(store, **metadata)
        raise OSError("crash")

    feed.deliver(WEB_SESSIONS, make_visit())
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "commit", commit_and_crash)
        feed.catch_up(LANDING)
    feed.deliver(WEB_SESSIONS, make_visit("2"))
    assert collect_sorted_tuples(
        feed.catch_up(LANDING).read(LANDED_SESSIONS), "full_visitor_id"
    ) == [("1",), ("2",)]


def test_superseded_session_is_retracted_from_fact_table(feed):
    columns = ("activity_date", "channel_group", "sessions", "revenue_usd", "spend_usd")
    feed.deliver(WEB_SESSIONS, AFTER_MIDNIGHT)
    fact_df = feed.catch_up(PERFORMANCE).read(CHANNEL_PERFORMANCE)
    assert collect_sorted_tuples(fact_df, *columns) == [
        (TUESDAY, "Referral", 1, 25.0, 0.0)
    ]

    feed.deliver(WEB_SESSIONS, BEFORE_MIDNIGHT, AFTER_MIDNIGHT)
    feed.deliver(AD_SPEND, (MONDAY, "banner / cpm", 4.0), (MONDAY, "banner / cpm", 4.0))
    fact_df = feed.catch_up(PERFORMANCE).read(CHANNEL_PERFORMANCE)
    assert collect_sorted_tuples(fact_df, *columns) == [
        (MONDAY, "Display", 0, 0.0, 8.0),
        (MONDAY, "Social", 1, 0.0, 0.0),
    ]


def test_superseded_session_is_retracted_from_profile(feed):
    feed.deliver(WEB_SESSIONS, AFTER_MIDNIGHT, make_visit("2"), make_visit("3"))
    feed.catch_up(VISITOR_PROFILES)
    incomplete_visit = make_visit("2", visit_start_time=None)
    feed.deliver(
        WEB_SESSIONS,
        BEFORE_MIDNIGHT,
        incomplete_visit,
        make_visit("3", 2, "2016-12-01", "Display"),
    )
    profiles_df = read_profiles(feed.catch_up(VISITOR_PROFILES))
    assert collect_sorted_tuples(
        profiles_df,
        "full_visitor_id",
        "sessions",
        "first_group",
        "first_purchase_start",
    ) == [
        ("1", 1, "Social", None),
        ("3", 2, "Display", None),
    ]


def test_daily_shard_writes_profiles_only_for_affected_visitors(feed):
    feed.deliver(
        WEB_SESSIONS,
        *(
            make_visit_with_timestamp_id(str(i), day)
            for i in range(20)
            for day in ("2016-09-01", "2017-01-02")
        ),
    )
    initial_files = set(
        feed.catch_up(VISITOR_PROFILES).read(PARTIAL_PROFILES).inputFiles()
    )
    feed.deliver(
        WEB_SESSIONS,
        make_visit_with_timestamp_id("7", "2017-01-03"),
        make_visit_with_timestamp_id("new", "2017-01-03"),
    )
    store = feed.catch_up(VISITOR_PROFILES)
    current_files = set(store.read(PARTIAL_PROFILES).inputFiles())
    assert initial_files < current_files
    assert collect_sorted_tuples(
        feed.spark.read.parquet(*current_files - initial_files), "full_visitor_id"
    ) == [("7",), ("new",)]
    assert collect_sorted_tuples(
        read_profiles(store).filter("sessions != 2"), "full_visitor_id", "sessions"
    ) == [("7", 3), ("new", 1)]


@pytest.mark.parametrize("job", [PERFORMANCE, VISITOR_PROFILES])
def test_daily_shard_does_not_scan_buckets_of_other_months(feed, job):
    feed.deliver(WEB_SESSIONS, make_visit_with_timestamp_id("1", "2016-09-01"))
    (september_file,) = feed.catch_up(job).read(LIVE_SESSIONS).inputFiles()
    # Deliberately corrupt the file so the batch fails if it reads it.
    Path(september_file.removeprefix("file://")).write_text("not Parquet")
    feed.deliver(WEB_SESSIONS, make_visit_with_timestamp_id("1", "2017-01-03"))
    assert feed.catch_up(job).notes["last_batch"] == 1


def test_visits_with_sequential_ids_are_distributed_across_buckets(feed):
    feed.deliver(WEB_SESSIONS, *(make_visit(str(i), 1 + i % 3) for i in range(60)))
    assert len(feed.catch_up(SESSIONS).partitions(LIVE_SESSIONS)) > 10


def test_small_files_and_old_profile_versions_are_compacted(feed, monkeypatch):
    monkeypatch.setattr("millrace.sources.store._MOST_FOLDERS", 2)
    for hour in range(4):
        feed.deliver(
            WEB_SESSIONS, make_visit_with_timestamp_id("1", f"2017-01-03 0{hour}:00")
        )
    store = feed.catch_up(VISITOR_PROFILES, batch_bytes=1)
    assert len(store.folders(LIVE_SESSIONS)) <= 2
    assert collect_sorted_tuples(store.read(PARTIAL_PROFILES), "sessions") == [(4,)]


def test_hit_counts_in_four_sliding_windows_and_late_duplicate_is_ignored(feed):
    for _ in range(2):
        feed.deliver(WEB_SESSIONS, make_visit(at="2017-02-01 00:15", actions="2"))
        windows_df = feed.catch_up(FUNNEL_WINDOWS).read(WINDOW_COUNTS)
        window_starts = (
            "2017-01-31 23:30",
            "2017-01-31 23:45",
            "2017-02-01 00:00",
            "2017-02-01 00:15",
        )
        assert collect_sorted_tuples(windows_df, "window_start", "view_events") == [
            (parse_utc(start), 1) for start in window_starts
        ]


def test_spend_alert_ignores_stale_report_and_is_retracted_after_correction(feed):
    alert = ("spring", date(2017, 1, 1), 60.0, TUESDAY, 60.0)
    feed.deliver(
        CAMPAIGN_SPEND, (1, MONDAY, "spring", None, 30.0, parse_utc("2017-01-03"))
    )
    for amount, report_day, expected in (
        (30.0, "05", [alert]),
        (1.0, "04", [alert]),
        (20.0, "06", []),
    ):
        feed.deliver(
            CAMPAIGN_SPEND,
            (1, TUESDAY, "spring", None, amount, parse_utc(f"2017-01-{report_day}")),
        )
        assert (
            collect_sorted_tuples(
                feed.catch_up(build_alerts_job(limit_usd=50)).read(SPEND_ALERTS)
            )
            == expected
        )


def test_extract_redelivery_is_idempotent(feed):
    extracts = [
        (
            "spring",
            None,
            None,
            None,
            parse_utc(f"2017-0{month}-01"),
            date(2017, month, 1),
        )
        for month in (1, 2)
    ]
    for _ in range(2):
        feed.deliver(CAMPAIGN_EXTRACTS, *extracts)
        history_df = feed.catch_up(HISTORY_JOB).read(CAMPAIGN_HISTORY)
        assert collect_sorted_tuples(history_df, "version_no", "valid_to") == [
            (1, parse_utc("2017-02-01")),
            (2, None),
        ]


def test_multi_file_extract_is_treated_as_one_regardless_of_batch_size(feed):
    for day in ("01", "02"):
        feed.deliver(
            CAMPAIGN_EXTRACTS,
            ("spring", None, None, None, parse_utc(f"2017-01-{day}"), date(2017, 2, 1)),
        )
    history_df = feed.catch_up(HISTORY_JOB, batch_bytes=1).read(CAMPAIGN_HISTORY)
    assert collect_sorted_tuples(history_df, "valid_from") == [
        (parse_utc("2017-01-02"),)
    ]
