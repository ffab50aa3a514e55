"""Test sketch estimates, sampling and confidence intervals against exact results."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from millrace.plans.audiences.reach import (
    approx_audience_overlap,
    approx_users_by_period,
)
from millrace.plans.models.intervals import return_on_spend_intervals
from millrace.plans.reports.distributions import (
    approx_revenue_quantiles,
    approx_top_sources,
    find_top_sources,
)
from millrace.plans.runs.trial import sample_visitors, visitor_sample
from millrace.sources.exports import WEB_SESSIONS
from tests.support import run_reference_query, collect_sorted_tuples


@pytest.fixture(params=["large_dir", "rough_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def test_users_by_period_are_within_five_percent(spark, source_dir):
    exact = run_reference_query(
        source_dir,
        """
        SELECT
            grain,
            CASE grain WHEN 'month' THEN month WHEN 'week' THEN date_trunc('week', session_date)::DATE END
                AS period_start,
            covered AS channel_group,
            count(*) AS sessions,
            count(DISTINCT full_visitor_id) AS users
        FROM complete_sessions,
            unnest(['week', 'month', 'total']) AS grains (grain),
            unnest([channel_group, 'All']) AS covering (covered)
        GROUP BY ALL
        """,
    )
    actual = approx_users_by_period(spark, source_dir).toPandas()
    joined = actual.merge(exact)
    assert len(joined) == len(actual) == len(exact)
    assert (
        abs(joined.approx_users - joined.users) <= np.maximum(0.05 * joined.users, 3)
    ).all()


def test_audience_overlap_is_within_five_percent(spark, source_dir):
    sessions = run_reference_query(
        source_dir, "SELECT channel_group, full_visitor_id FROM complete_sessions"
    )
    audiences = sessions.groupby("channel_group").full_visitor_id.agg(set)
    pairs = collect_sorted_tuples(approx_audience_overlap(spark, source_dir))
    assert [pair[:2] for pair in pairs] == list(
        combinations(sorted(audiences.index), 2)
    )
    for left, right, union, overlap, jaccard in pairs:
        exact_union = len(audiences[left] | audiences[right])
        exact_overlap = len(audiences[left] & audiences[right])
        assert (union, overlap) == pytest.approx(
            (exact_union, exact_overlap), abs=max(0.05 * exact_union, 3)
        )
        assert 0 <= overlap <= union and jaccard == overlap / union


def test_revenue_quantiles_are_observed_values_within_rank_tolerance(spark, source_dir):
    sales = run_reference_query(
        source_dir,
        "SELECT month, channel_group, session_revenue_usd FROM complete_sessions WHERE converts",
    )
    revenues = sales.groupby(["month", "channel_group"]).session_revenue_usd
    actual = collect_sorted_tuples(approx_revenue_quantiles(spark, source_dir))
    assert len(actual) == len(revenues)
    for month, group, size, *quantiles, max_revenue in actual:
        values = np.sort(revenues.get_group((month, group)))
        assert (size, max_revenue) == (len(values), values[-1]) and quantiles == sorted(
            quantiles
        )
        for level, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = np.flatnonzero(values == quantile) + 1
            assert (abs(ranks - level * size) <= 0.005 * size + 1).any()


def assert_top_sources_found(actual_df, exact_counts):
    exact_counts["total"] = exact_counts.groupby("month")["count"].transform("sum")
    joined = exact_counts.merge(
        actual_df.toPandas(), how="outer", on=["month", "channel"], validate="1:1"
    )
    reported = joined[joined.approx_sessions.notna()]
    assert joined[joined["count"] >= 0.01 * joined.total].approx_sessions.notna().all()
    assert (reported["count"] >= 0.005 * reported.total).all() and (
        reported.month_sessions == reported.total
    ).all()
    assert (
        abs(reported.approx_sessions - reported["count"]) <= 0.005 * reported.total
    ).all()


def test_top_sources_are_within_tolerance_on_exports(spark, source_dir):
    exact_counts = run_reference_query(
        source_dir,
        "SELECT month, channel, count(*) AS count FROM complete_sessions GROUP BY ALL",
    )
    assert_top_sources_found(approx_top_sources(spark, source_dir), exact_counts)


def test_finds_top_sources_when_cardinality_exceeds_sketch_capacity(spark):
    sessions_df = spark.range(0, 200_000, numPartitions=7).selectExpr(
        "DATE '2017-01-01' AS session_date",
        "CASE WHEN id % 100 < 40 THEN concat('at 1%: ', id % 100) WHEN id % 250 = 99 THEN 'rare' ELSE string(id) END"
        " AS channel",
    )
    exact_counts = (
        sessions_df.groupBy(col("session_date").alias("month"), "channel")
        .count()
        .toPandas()
    )
    assert_top_sources_found(find_top_sources(sessions_df), exact_counts)


def test_sample_keeps_all_rows_for_ten_percent_of_visitors(spark, source_dir):
    visitors = run_reference_query(
        source_dir,
        """
        FROM (SELECT full_visitor_id, count(*) FROM web_sessions GROUP BY ALL)
        JOIN (SELECT full_visitor_id, count(*) AS sessions, sum(revenue_micros) / 1e6 FROM all_sessions GROUP BY ALL)
            USING (full_visitor_id)
        """,
    )
    sampled = collect_sorted_tuples(visitor_sample(spark, source_dir))
    assert set(sampled) <= set(visitors.itertuples(index=False))
    assert abs(len(sampled) - 0.1 * len(visitors)) <= 1.5 * len(visitors) ** 0.5 + 1


def test_visitor_sampling_is_independent_of_other_rows(spark, small_dir):
    export_df = WEB_SESSIONS.read(spark, small_dir)
    visitors_df = export_df.select("full_visitor_id").distinct()
    sampled_ids = set(
        collect_sorted_tuples(sample_visitors(export_df), "full_visitor_id")
    )
    assert sampled_ids == set(
        collect_sorted_tuples(sample_visitors(visitors_df.repartition(5)))
    )
    assert sampled_ids < set(
        collect_sorted_tuples(sample_visitors(visitors_df, fraction=0.2))
    )


def test_return_on_spend_intervals_match_reference_bootstrap(spark, source_dir):
    visitors = run_reference_query(
        source_dir,
        """
        SELECT channel_group, spend_usd, sum(complete_sessions.revenue_micros)::DOUBLE AS micros
        FROM complete_sessions JOIN group_totals USING (channel_group)
        WHERE spend_usd > 0
        GROUP BY channel_group, spend_usd, full_visitor_id
        """,
    ).groupby("channel_group")
    actual = collect_sorted_tuples(return_on_spend_intervals(spark, source_dir))
    assert [row[0] for row in actual] == list(visitors.groups)
    assert actual == collect_sorted_tuples(return_on_spend_intervals(spark, source_dir))
    rng = np.random.default_rng(7)
    for group, visitor_count, spend, observed, low, high in actual:
        revenue_micros = np.sort(visitors.get_group(group).micros)
        assert (visitor_count, spend) == (
            len(revenue_micros),
            visitors.spend_usd.first()[group],
        )
        assert observed == pytest.approx(revenue_micros.sum() / 1e6 / spend)
        bootstrap_returns = [
            rng.choice(revenue_micros, visitor_count).sum() / 1e6 / spend
            for _ in range(5_000)
        ]
        bounds = np.quantile(bootstrap_returns, [0.01, 0.05, 0.95, 0.99])
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]
