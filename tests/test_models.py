"""Tests for model accuracy on holdout dates and for leakage of future data."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from millrace.operators.frames import create_small_dataframe
from millrace.plans.audiences.segments import (
    SEGMENT_SUMMARY,
    FEATURE_COLUMNS,
    assign_segments,
    build_visitor_features,
    visitor_segments,
)
from millrace.plans.layers.sessions import read_complete_sessions
from millrace.plans.models import evaluation
from millrace.plans.models.marketing_mix import (
    MIX_EFFECTS,
    aggregate_daily_mix,
    summarise_fitted_effects,
    marketing_mix_model,
    decompose_revenue_by_group,
)
from millrace.plans.models.propensity import (
    FEATURES,
    PROPENSITY_QUALITY,
    build_session_features,
    purchase_propensity,
    score,
)
from millrace.plans.models.response_curves import (
    fit_response_curves,
    spend_response_curves,
)
from millrace.plans.models.traffic import (
    FORECAST_ERRORS,
    forecast_sessions,
    session_forecast,
)
from millrace.plans.models.visitor_value import (
    VALUE_FORECAST_QUALITY,
    forecast_value,
    visitor_value_forecast,
)
from millrace.sources.store import TableStore
from tests.support import (
    assert_close,
    assert_same_rows,
    complete_sessions,
    make_web_sessions_df,
    run_sql,
    run_reference_query,
    collect_sorted_tuples,
    make_visit,
)

FACT_SCHEMA = "activity_date date, channel_group string, sessions bigint, purchases bigint, revenue_usd double, spend_usd double"


def area_under_roc(scores: pd.Series, happened: pd.Series) -> float:
    positives = happened.sum()
    return (scores.rank()[happened].mean() - (positives + 1) / 2) / (
        len(scores) - positives
    )


def log_loss(probability, happened: pd.Series) -> float:
    return -np.log(np.where(happened, probability, 1 - probability)).mean()


@pytest.mark.parametrize("source", ["medium_dir", "large_dir"])
def test_propensity_outperforms_conversion_rate_baselines(spark, request, source):
    source_dir = request.getfixturevalue(source)
    sessions = run_reference_query(
        source_dir,
        "SELECT full_visitor_id, visit_id, channel_group, converts AS converted,"
        " session_date >= '2017-05-01' AS held_out FROM complete_sessions",
    )
    training = sessions[~sessions.held_out]
    predictions = purchase_propensity(spark, source_dir).toPandas()
    scored = predictions.merge(sessions[sessions.held_out])
    assert len(scored) == len(predictions) == sessions.held_out.sum()
    group_baseline = scored.channel_group.map(
        training.groupby("channel_group").converted.mean()
    )
    assert area_under_roc(scored.probability, scored.converted) > area_under_roc(
        group_baseline, scored.converted
    )
    assert log_loss(scored.probability, scored.converted) < log_loss(
        training.converted.mean(), scored.converted
    )


def test_saved_propensity_model_scores_unseen_values(spark, rough_dir, tmp_path):
    scored = purchase_propensity(
        spark, rough_dir, model_dir=str(tmp_path / "model")
    ).toPandas()
    assert scored.probability.between(0, 1, inclusive="neither").all()
    unseen_df = make_web_sessions_df(
        spark,
        make_visit(
            group=None, device={"device_category": "fridge"}, visit_number=2**63 - 1
        ),
    )
    assert (
        0
        < score(
            PipelineModel.load(str(tmp_path / "model")),
            build_session_features(unseen_df),
        )
        .first()
        .probability
        < 1
    )


def test_session_features_do_not_leak_outcome_or_later_visits(spark):
    prior_visit = make_visit(visit_id=1, at="2017-01-01", actions="3")
    baseline_df = make_web_sessions_df(spark, prior_visit, make_visit(visit_id=2))
    converted_df = make_web_sessions_df(
        spark,
        prior_visit,
        make_visit(visit_id=2, actions="2356", usd=9),
        make_visit(visit_id=3, usd=9),
    )
    features = [
        collect_sorted_tuples(
            build_session_features(export_df).where("visit_id = 2"), *FEATURES
        )
        for export_df in (baseline_df, converted_df)
    ]
    assert features[0] == features[1]


@pytest.mark.parametrize("source", ["rough_dir", "medium_dir", "large_dir"])
def test_value_forecast_ranks_buyers_better_than_past_revenue(spark, request, source):
    source_dir = request.getfixturevalue(source)
    forecast_df = visitor_value_forecast(spark, source_dir)
    expected_sql = """
        WITH $terms
        SELECT
            full_visitor_id,
            sum(if(session_date < '2017-05-01', revenue_micros, 0)) / 1e6 AS past_revenue_usd,
            sum(if(session_date BETWEEN '2017-05-01' AND '2017-07-29', revenue_micros, 0)) / 1e6 AS actual_revenue_usd
        FROM complete_sessions GROUP BY ALL HAVING min(session_date) < '2017-05-01'
    """
    assert_same_rows(
        forecast_df.drop("predicted_revenue_usd"), run_sql(source_dir, expected_sql)
    )
    forecast = forecast_df.toPandas()
    predicted = forecast.predicted_revenue_usd
    has_revenue = forecast.actual_revenue_usd > 0
    assert predicted.between(0, np.inf, inclusive="left").all()
    if source != "rough_dir":
        assert area_under_roc(predicted, has_revenue) > area_under_roc(
            forecast.past_revenue_usd, has_revenue
        )
    if source == "large_dir":
        assert 0.5 <= predicted.sum() / forecast.actual_revenue_usd.sum() <= 2


def test_value_forecast_is_robust_to_skewed_visitor_id(spark, large_dir):
    skewed_id = expr("if(pmod(hash(visit_id), 3) = 0, 'shared', full_visitor_id)")
    forecast = forecast_value(
        read_complete_sessions(spark, large_dir).withColumn(
            "full_visitor_id", skewed_id
        )
    ).toPandas()
    predicted = forecast.predicted_revenue_usd
    has_revenue = forecast.actual_revenue_usd > 0
    assert area_under_roc(predicted, has_revenue) > area_under_roc(
        forecast.past_revenue_usd, has_revenue
    )
    assert 0.5 <= predicted.sum() / forecast.actual_revenue_usd.sum() <= 2


def test_value_forecast_does_not_leak_holdout_data(spark, small_dir):
    sessions_df = read_complete_sessions(spark, small_dir)
    forecasts = (
        forecast_value(df)
        for df in (sessions_df, sessions_df.where("session_date < '2017-05-01'"))
    )
    assert_same_rows(
        *(forecast_df.drop("actual_revenue_usd") for forecast_df in forecasts)
    )


@pytest.mark.parametrize("source", ["small_dir", "medium_dir", "large_dir"])
def test_segment_clusters_are_compact_and_converged(spark, request, source):
    source_dir = request.getfixturevalue(source)
    segments_df = visitor_segments(spark, source_dir)
    expected_sql = """
        WITH $terms
        SELECT full_visitor_id, count(*) AS sessions, sum(view_item_count) AS views, sum(add_to_cart_count) AS carts,
            sum(purchase_count) AS purchases, sum(revenue_micros) / 1e6 AS revenue_usd
        FROM complete_sessions GROUP BY ALL
    """
    assert_same_rows(segments_df.drop("segment"), run_sql(source_dir, expected_sql))
    visitors = segments_df.toPandas()
    log_features = np.log1p(visitors[list(FEATURE_COLUMNS)].clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(visitors.segment).mean()
    squared_distances = np.square(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy()
    ).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (squared_distances.argmin(axis=1) == visitors.segment).mean() >= 0.98
    assert (
        squared_distances[visitors.index, visitors.segment].sum()
        <= 0.3 * np.square(scaled_features.to_numpy()).sum()
    )


def test_identical_visitors_share_one_segment_at_origin(spark):
    features_df = build_visitor_features(
        complete_sessions(
            spark, *(make_visit(str(i), actions="2", usd=0.1) for i in range(7))
        )
    )
    assert collect_sorted_tuples(
        assign_segments(features_df).select("segment", "point").distinct()
    ) == [(0, [0.0] * 5)]


@pytest.mark.parametrize("source", ["rough_dir", "medium_dir", "large_dir"])
def test_session_forecast_outperforms_seasonal_naive_baseline(spark, request, source):
    source_dir = request.getfixturevalue(source)
    sessions = run_reference_query(
        source_dir, "SELECT channel_group, session_date FROM complete_sessions"
    )
    counts = sessions.value_counts().to_dict()
    forecast = session_forecast(spark, source_dir).toPandas()
    assert sorted(
        forecast.drop(columns="forecast_sessions").itertuples(index=False)
    ) == [
        (
            group,
            day,
            counts.get((group, day), 0),
            counts.get((group, date(2017, 6, 27) + timedelta(offset % 7)), 0),
        )
        for group in sorted(
            set(sessions[sessions.session_date <= date(2017, 7, 3)].channel_group)
        )
        for offset, day in enumerate(pd.date_range("2017-07-04", "2017-07-31").date)
    ]
    assert forecast.forecast_sessions.between(0, np.inf, inclusive="left").all()
    if source != "rough_dir":
        errors = (
            forecast[["forecast_sessions", "naive_sessions"]]
            .sub(forecast.actual_sessions, axis=0)
            .abs()
            .sum()
        )
        assert errors.forecast_sessions < errors.naive_sessions


def test_session_forecast_tracks_level_shift_and_ignores_outliers(spark):
    counts = {days_ago: 150 if days_ago < 21 else 100 for days_ago in range(180)} | {
        3: 0,
        40: 5_000,
    }
    sessions_df = create_small_dataframe(
        spark, counts.items(), "days_ago int, count int"
    ).selectExpr(
        "'Direct' AS channel_group",
        "DATE '2017-07-03' - days_ago AS session_date",
        "explode(array_repeat(0, count))",
    )
    assert (
        forecast_sessions(sessions_df)
        .toPandas()
        .forecast_sessions.between(140, 165)
        .all()
    )


@pytest.mark.parametrize("since", ["2017-05-23", "2017-06-24"])
@pytest.mark.parametrize(("before", "after"), [(1, 5), (5, 1)])
def test_session_forecast_tracks_level_shifts_in_both_directions(
    spark, large_dir, since, before, after
):
    copy_index = expr(
        f"explode(sequence(1, if(session_date < '{since}', {before}, {after})))"
    )
    forecast = forecast_sessions(
        read_complete_sessions(spark, large_dir).withColumn("copy", copy_index)
    ).toPandas()
    errors = (
        forecast[["forecast_sessions", "naive_sessions"]]
        .sub(forecast.actual_sessions, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_sessions < 1.1 * errors.naive_sessions


def test_session_forecast_uses_full_history(spark, medium_dir):
    sessions_df = read_complete_sessions(spark, medium_dir)
    full_forecast_df, recent_forecast_df = (
        forecast_sessions(df)
        for df in (sessions_df, sessions_df.where("session_date >= '2016-10-01'"))
    )
    assert collect_sorted_tuples(
        full_forecast_df, F.round("forecast_sessions", 4)
    ) != collect_sorted_tuples(recent_forecast_df, F.round("forecast_sessions", 4))


def test_session_forecast_does_not_leak_holdout_data(spark, small_dir):
    sessions_df = read_complete_sessions(spark, small_dir)
    forecasts = (
        forecast_sessions(df)
        for df in (sessions_df, sessions_df.where("session_date <= '2017-07-03'"))
    )
    assert_same_rows(
        *(forecast_df.drop("actual_sessions") for forecast_df in forecasts)
    )


@pytest.mark.parametrize("source", ["rough_dir", "medium_dir"])
def test_response_curves_match_least_squares_fit(spark, request, source):
    source_dir = request.getfixturevalue(source)
    fact = run_reference_query(
        source_dir,
        "FROM fact WHERE activity_date IS NOT NULL AND sessions > 0 AND spend_usd > 0",
    )
    expected = []
    for group, daily in fact.groupby("channel_group"):
        x = np.log(daily.spend_usd)
        y = np.log(daily.sessions)
        mean_spend = daily.spend_usd.mean()
        slope, intercept = np.polyfit(x, y, 1)
        marginal_cost = (
            mean_spend / (slope * np.exp(intercept) * mean_spend**slope)
            if slope > 1e-6
            else None
        )
        expected.append(
            (group, len(daily), slope, intercept, x.corr(y) ** 2, marginal_cost)
        )
    assert_close(
        collect_sorted_tuples(spend_response_curves(spark, source_dir)), expected
    )


def test_response_curve_fit_requires_enough_data_and_variance(spark):
    observations = {
        "few": [(1, 1), (2, 2)],
        "same sessions": [(3, 1), (3, 2), (3, 5)],
        "same spend": [(1, 7), (2, 7)] * 2,
    }
    rows = [
        (date(2017, 1, 1), group, n, 0, 0.0, usd)
        for group, daily in observations.items()
        for n, usd in daily
    ]
    assert collect_sorted_tuples(
        fit_response_curves(create_small_dataframe(spark, rows, FACT_SCHEMA))
    ) == [
        ("few", 2, None, None, None, None),
        pytest.approx(("same sessions", 3, 0.0, np.log(3), None, None)),
        ("same spend", 4, None, None, None, None),
    ]


def test_mix_model_recovers_simulated_effect_without_false_positives(spark):
    rng = np.random.default_rng(0)
    days = pd.date_range("2017-01-01", periods=364)
    search_spend, display_spend = rng.exponential(100, (2, len(days))).round(2)
    adstock = np.convolve(search_spend, 0.4 * 0.6 ** np.arange(len(days)))[: len(days)]
    effect = 800 * adstock / (adstock + search_spend.mean())
    seasonal_baseline = (
        1_000 + 200 * np.sin(days.dayofyear / 58) - 150 * (days.weekday > 4)
    )
    rows = []
    for group, mean_orders in (
        ("Direct", seasonal_baseline + effect),
        ("Social", seasonal_baseline),
    ):
        orders = np.rint(rng.normal(mean_orders, 20))
        rows += [
            (day, group, 1, int(count), count, 0)
            for day, count in zip(days.date, orders, strict=True)
        ]
    for group, spend in (("Paid Search", search_spend), ("Display", display_spend)):
        rows += [
            (day, group, 0, 0, 0, usd)
            for day, usd in zip(days.date, spend, strict=True)
        ]

    fitted_effects = (
        summarise_fitted_effects(
            decompose_revenue_by_group(create_small_dataframe(spark, rows, FACT_SCHEMA))
        )
        .toPandas()
        .set_index("channel_group")
    )
    assert fitted_effects.paid_search_effect_usd["Direct"] == pytest.approx(
        effect.sum(), rel=0.1
    )
    assert fitted_effects.paid_search_carry_over.dropna().to_dict() == {"Direct": 0.6}
    assert not fitted_effects.display_effect_usd.any()


@pytest.mark.parametrize("noise", [0, 0.1])
def test_mix_model_recovers_effect_on_order_value(spark, noise):
    rng = np.random.default_rng(0)
    days = pd.date_range("2017-01-01", periods=364).date
    spend = rng.exponential(100, len(days)).round(2)
    effect = 800 * spend / (spend + spend.mean())
    revenue = ((1_000 + effect) * rng.lognormal(0, noise, len(days))).round(2)
    rows = [
        (day, "Direct", 1, 10, usd, 0) for day, usd in zip(days, revenue, strict=True)
    ]
    rows += [
        (day, "Display", 0, 0, 0, usd) for day, usd in zip(days, spend, strict=True)
    ]

    fitted_effects = (
        summarise_fitted_effects(
            decompose_revenue_by_group(create_small_dataframe(spark, rows, FACT_SCHEMA))
        )
        .toPandas()
        .set_index("channel_group")
    )
    assert fitted_effects.display_effect_usd["Direct"] == pytest.approx(
        effect.sum(), rel=0.02 + noise
    )
    assert (
        fitted_effects.held_out_error_usd["Direct"]
        < 0.7 * fitted_effects.flat_error_usd["Direct"]
    )
    assert not fitted_effects.paid_search_effect_usd.any()


def test_mix_model_handles_extreme_dates(spark):
    days = (date(1, 1, 1), date(2017, 1, 1), date(9999, 12, 31))
    mix_df = aggregate_daily_mix(
        decompose_revenue_by_group(
            create_small_dataframe(
                spark, [(day, "Display", 1, 1, 5.0, 2.0) for day in days], FACT_SCHEMA
            )
        )
    )
    assert collect_sorted_tuples(
        mix_df, "activity_date", "baseline_usd", "display_effect_usd"
    ) == [(day, 5.0, 0.0) for day in days]


@pytest.mark.parametrize("source", ["rough_dir", "large_dir"])
def test_mix_components_sum_to_daily_revenue(spark, request, source):
    source_dir = request.getfixturevalue(source)
    mix_df = marketing_mix_model(spark, source_dir)
    expected_sql = """
        WITH $terms
        SELECT session_date AS activity_date, sum(revenue_micros) / 1e6 AS total
        FROM all_sessions WHERE session_date IS NOT NULL GROUP BY ALL
    """
    total_expr = "baseline_usd + paid_search_effect_usd + display_effect_usd + unexplained_usd AS total"
    assert_same_rows(
        mix_df.selectExpr("activity_date", total_expr),
        run_sql(source_dir, expected_sql),
    )
    assert mix_df.where(
        "least(baseline_usd, paid_search_effect_usd, display_effect_usd) < 0"
    ).isEmpty()


def test_roc_auc_matches_exact_rank_statistic(spark):
    scores_df = spark.range(50_000).selectExpr(
        "double(id div 2) AS score", "pmod(hash(id), 50000) < id AS happened"
    )
    scores = scores_df.toPandas()
    expected_auc = area_under_roc(scores.score, scores.happened)
    assert evaluation.area_under_roc(scores_df, "score", "happened") == pytest.approx(
        expected_auc, abs=1e-12
    )


def test_propensity_report_contains_holdout_metrics(spark, small_dir, tmp_path):
    scored = purchase_propensity(spark, small_dir, str(tmp_path / "model")).toPandas()
    metrics = (
        metric_fn(scored.probability, scored.converted)
        for metric_fn in (log_loss, area_under_roc)
    )
    report_df = TableStore(spark, str(tmp_path / "model" / "reports")).read(
        PROPENSITY_QUALITY
    )
    assert_close(
        collect_sorted_tuples(report_df),
        [(len(scored), scored.converted.sum(), *metrics)],
    )


def test_value_report_contains_totals_mae_and_auc(spark, medium_dir, tmp_path):
    forecast = visitor_value_forecast(
        spark, medium_dir, report_dir=str(tmp_path)
    ).toPandas()
    predicted = forecast.predicted_revenue_usd
    actual = forecast.actual_revenue_usd
    metrics = (
        actual.sum(),
        predicted.sum(),
        (predicted - actual).abs().mean(),
        area_under_roc(predicted, actual > 0),
    )
    report_df = TableStore(spark, str(tmp_path)).read(VALUE_FORECAST_QUALITY)
    assert_close(collect_sorted_tuples(report_df), [((actual > 0).sum(), *metrics)])


def test_session_report_contains_mae_per_channel_group(spark, small_dir, tmp_path):
    forecast = (
        session_forecast(spark, small_dir, report_dir=str(tmp_path))
        .toPandas()
        .set_index("channel_group")
    )
    errors = (
        forecast[["forecast_sessions", "naive_sessions"]]
        .sub(forecast.actual_sessions, axis=0)
        .abs()
    )
    report_df = TableStore(spark, str(tmp_path)).read(FORECAST_ERRORS)
    assert_close(
        collect_sorted_tuples(report_df),
        list(errors.groupby("channel_group").mean().itertuples()),
    )


def test_segment_report_contains_sizes_and_means(spark, small_dir, tmp_path):
    segments = (
        visitor_segments(spark, small_dir, str(tmp_path)).toPandas().groupby("segment")
    )
    expected = segments.agg(
        visitors=("segment", "size"),
        **{name: (name, "mean") for name in FEATURE_COLUMNS},
    )
    report_df = TableStore(spark, str(tmp_path)).read(SEGMENT_SUMMARY)
    assert_close(
        collect_sorted_tuples(report_df.drop("centre")), list(expected.itertuples())
    )
    assert sum(
        row.visitors * np.array(row.centre) for row in report_df.collect()
    ) == pytest.approx(0, abs=1e-6)


def test_mix_report_contains_effects_and_holdout_error(spark, medium_dir, tmp_path):
    mix = marketing_mix_model(spark, medium_dir, str(tmp_path)).toPandas()
    report = TableStore(spark, str(tmp_path)).read(MIX_EFFECTS).toPandas()
    for component in ("baseline_usd", "paid_search_effect_usd", "display_effect_usd"):
        assert report[component].sum() == pytest.approx(mix[component].sum())
    assert len(report) == 8 and report.held_out_error_usd.notna().all()
