"""Registry of the queries, reports and streaming jobs that the CLI can run by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.attribution import assists, markov, paths, rules, shapley
from millrace.plans.audiences import (
    acquisition,
    active_users,
    first_purchase,
    identity,
    reach,
    segments,
)
from millrace.plans.behaviour import carts, funnels, landing_pages, robots
from millrace.plans.campaigns import (
    budget,
    current_list,
    history,
    performance,
    spend_reports,
)
from millrace.plans.corrections import erasure, late_rows, restatements
from millrace.plans.layers import facts, raw, sessions, spend, visits
from millrace.plans.models import (
    holdout,
    intervals,
    marketing_mix,
    propensity,
    response_curves,
    traffic,
    visitor_value,
)
from millrace.plans.quality import (
    billing,
    deliveries,
    freshness,
    reconciliation,
    violations,
)
from millrace.plans.reports import breakdowns, distributions, overview, trends
from millrace.plans.runs import daily, documentation, drills, trial
from millrace.plans.runs.warehouse import Published
from millrace.sources.store import TableStore
from millrace.streaming import campaigns as campaign_streams
from millrace.streaming import funnel_windows, landing, profiles
from millrace.streaming import performance as performance_stream
from millrace.streaming import sessions as session_stream
from millrace.streaming.jobs import StreamJob

Query = Callable[[SparkSession, str], DataFrame]

# Queries read directly from an export directory and do not require a warehouse.
QUERIES_BY_AREA: dict[str, tuple[Query, ...]] = {
    "Runs": (
        daily.daily_run,
        drills.daily_run_gate_stop,
        drills.daily_run_restart,
        trial.isolated_build_and_test,
        trial.visitor_sample,
        documentation.source_catalog,
        documentation.model_catalog,
    ),
    "Layers": (
        raw.raw_sessions_load,
        raw.raw_sessions_reload,
        raw.raw_load_scan_budget,
        raw.spend_load,
        sessions.staged_sessions,
        sessions.sessions_with_channel,
        spend.staged_spend,
        facts.channel_performance,
        facts.conversion_funnel,
        visits.stitched_sessions,
        visits.event_session_rollup,
    ),
    "Quality": (
        violations.unique_key_violations,
        violations.not_null_violations,
        freshness.source_freshness,
        deliveries.shard_delivery_audit,
        deliveries.arrival_completeness,
        deliveries.spend_calendar,
        billing.runaway_spend_days,
        billing.billing_reconciliation,
        reconciliation.raw_to_staged_reconciliation,
        reconciliation.purchase_reconciliation,
        reconciliation.unmapped_channel_values,
    ),
    "Corrections": (
        late_rows.incremental_session_merge,
        restatements.restatement_impact,
        restatements.restated_shard_backfill,
        erasure.visitor_erasure,
    ),
    "Reports": (
        overview.headline_results,
        overview.channel_scorecard,
        overview.paid_vs_unpaid,
        trends.monthly_sessions,
        trends.dashboard_filtered,
        trends.funnel_dashboard,
        trends.trailing_return_on_spend,
        trends.underperforming_days,
        trends.seasonal_index,
        breakdowns.channel_rollup,
        breakdowns.source_medium_performance,
        breakdowns.device_spend_allocation,
        distributions.approx_revenue_quantiles,
        distributions.approx_top_sources,
    ),
    "Campaigns": (
        current_list.campaign_csv_load,
        current_list.campaign_csv_snapshot,
        history.campaign_history,
        history.campaign_untracked_changes,
        spend_reports.campaign_spend_upsert,
        performance.campaign_performance,
        performance.revenue_by_campaign_owner,
        budget.budget_reallocation,
    ),
    "Behaviour": (
        funnels.funnel_overview,
        funnels.ordered_funnel,
        carts.cart_abandonment,
        landing_pages.landing_page_performance,
        robots.heavy_visitor_days,
    ),
    "Attribution": (
        rules.touch_attribution,
        assists.assisted_conversions,
        paths.conversion_paths,
        shapley.shapley_attribution,
        markov.markov_attribution,
    ),
    "Audiences": (
        active_users.rolling_active_users,
        acquisition.cohort_retention,
        acquisition.new_buyer_cost,
        first_purchase.time_to_first_purchase,
        identity.cross_device_users,
        reach.approx_users_by_period,
        reach.approx_audience_overlap,
        segments.visitor_segments,
    ),
    "Models": (
        intervals.return_on_spend_intervals,
        propensity.purchase_propensity,
        visitor_value.visitor_value_forecast,
        traffic.session_forecast,
        response_curves.spend_response_curves,
        marketing_mix.marketing_mix_model,
        holdout.holdout_lift,
    ),
    "Streams": (
        landing.stream_raw_landing,
        session_stream.stream_staged_sessions,
        performance_stream.stream_channel_performance,
        funnel_windows.stream_funnel_windows,
        campaign_streams.stream_campaign_history,
        campaign_streams.stream_spend_alerts,
        profiles.stream_visitor_profiles,
    ),
}
QUERIES = {
    query.__name__: query for queries in QUERIES_BY_AREA.values() for query in queries
}

# The same analyses, run against a warehouse. Each reads the smallest table that has the data it needs,
# which makes these cheaper to run at scale.
REPORTS: dict[str, Callable[[Published], DataFrame]] = {
    "channel_performance": lambda tables: tables.fact,
    "conversion_funnel": lambda tables: tables.funnel,
    "headline_results": lambda tables: overview.compute_headline_metrics(tables.fact),
    "channel_scorecard": lambda tables: overview.build_scorecard(tables.fact),
    "paid_vs_unpaid": lambda tables: overview.summarise_paid_and_unpaid(tables.fact),
    "monthly_sessions": lambda tables: trends.summarise_by_month(tables.fact),
    "trailing_return_on_spend": lambda tables: trends.compute_trailing_roas(
        tables.fact
    ),
    "underperforming_days": lambda tables: trends.flag_roas_drops(tables.fact),
    "spend_response_curves": lambda tables: response_curves.fit_response_curves(
        tables.fact
    ),
    "marketing_mix_model": lambda tables: marketing_mix.aggregate_daily_mix(
        marketing_mix.decompose_revenue_by_group(tables.fact)
    ),
    "source_catalog": lambda tables: documentation.describe_sources(
        TableStore(tables.spark, tables.warehouse.raw)
    ),
    "model_catalog": lambda tables: documentation.describe_models(tables.models),
    "spend_calendar": lambda tables: deliveries.build_spend_calendar(tables.spend),
    "runaway_spend_days": lambda tables: billing.detect_spend_spikes(tables.spend),
    "funnel_overview": lambda tables: funnels.compute_stage_totals(tables.sessions),
    "not_null_violations": lambda tables: violations.find_null_violations(
        tables.sessions, tables.spend
    ),
    "unmapped_channel_values": lambda tables: reconciliation.find_unmapped_channels(
        tables.sessions, tables.spend
    ),
    "source_medium_performance": lambda tables: breakdowns.summarise_by_source_and_medium(
        tables.sessions, tables.spend
    ),
    "device_spend_allocation": lambda tables: breakdowns.allocate_spend_to_devices(
        tables.complete, tables.spend
    ),
    "new_buyer_cost": lambda tables: acquisition.summarise_new_and_repeat_buyers(
        tables.complete, tables.spend
    ),
    "return_on_spend_intervals": lambda tables: intervals.bootstrap_roas_intervals(
        tables.complete, tables.spend
    ),
    "revenue_by_campaign_owner": lambda tables: performance.attribute_to_owners(
        tables.complete, tables.history
    ),
    "seasonal_index": lambda tables: trends.compute_seasonality(tables.complete),
    "channel_rollup": lambda tables: breakdowns.build_session_cube(tables.complete),
    "approx_revenue_quantiles": lambda tables: distributions.estimate_revenue_quantiles(
        tables.complete
    ),
    "approx_top_sources": lambda tables: distributions.find_top_sources(
        tables.complete
    ),
    "cart_abandonment": lambda tables: carts.find_abandoned_carts(tables.complete),
    "touch_attribution": lambda tables: rules.attribute_by_rules(tables.complete),
    "assisted_conversions": lambda tables: assists.count_assists(tables.complete),
    "conversion_paths": lambda tables: paths.count_paths(tables.complete),
    "shapley_attribution": lambda tables: shapley.compute_shapley_values(
        tables.complete
    ),
    "markov_attribution": lambda tables: markov.compute_removal_effects(
        tables.complete
    ),
    "rolling_active_users": lambda tables: active_users.count_active_users(
        tables.complete
    ),
    "cohort_retention": lambda tables: acquisition.retention(tables.complete),
    "time_to_first_purchase": lambda tables: first_purchase.compute_time_to_first_purchase(
        tables.complete
    ),
    "approx_audience_overlap": lambda tables: reach.estimate_audience_overlap(
        tables.complete
    ),
    "visitor_value_forecast": lambda tables: visitor_value.forecast_value(
        tables.complete
    ),
    "session_forecast": lambda tables: traffic.forecast_sessions(tables.complete),
    "unique_key_violations": lambda tables: violations.find_duplicate_session_keys(
        tables.raw
    ),
    "raw_to_staged_reconciliation": lambda tables: reconciliation.reconcile_raw_rows(
        tables.raw
    ),
    "purchase_reconciliation": lambda tables: reconciliation.find_purchase_mismatches(
        tables.raw
    ),
    "stitched_sessions": lambda tables: visits.stitch_visits(tables.raw),
    "ordered_funnel": lambda tables: funnels.compute_strict_funnel(tables.raw),
    "landing_page_performance": lambda tables: landing_pages.summarise_by_landing_page(
        tables.raw
    ),
    "heavy_visitor_days": lambda tables: robots.find_high_activity_days(tables.raw),
}

STREAMS: dict[str, StreamJob] = {
    "landing": landing.LANDING,
    "sessions": session_stream.SESSIONS,
    "performance": performance_stream.PERFORMANCE,
    "funnel-windows": funnel_windows.FUNNEL_WINDOWS,
    "profiles": profiles.VISITOR_PROFILES,
    "campaign-history": campaign_streams.HISTORY_JOB,
    "spend-alerts": campaign_streams.build_alerts_job(),
}
