"""Reallocate a fixed total budget across campaigns to maximise expected revenue.

With a budget x, a campaign's expected revenue is revenue * sqrt(x / spend). At the optimum, marginal
revenue is equal across all campaigns that are not at a budget bound, which makes each such budget
`level * revenue^2 / spend` for one common level. The total is monotonic in the level, allowing a bracketing search.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, greatest, least, lit

from millrace.functions.measures import sum_usd
from millrace.plans.campaigns.performance import filter_campaign_sessions
from millrace.plans.campaigns.spend_reports import read_current_reports
from millrace.plans.layers.sessions import read_complete_sessions
from millrace.sources.scratch import materialise

# Bounds on a campaign's proposed budget, as multiples of its current spend.
MIN_BUDGET_FACTOR = 0.5
MAX_BUDGET_FACTOR = 2.0

_LEVELS_PER_PASS = 65
_LEVEL_PRECISION = 1e-13


def compute_campaign_returns(sessions: DataFrame, reports: DataFrame) -> DataFrame:
    """Return total spend and revenue for each campaign where both are positive."""
    spend = reports.groupBy("campaign_name").agg(
        sum_usd("spend_usd").alias("spend_usd")
    )
    revenue = (
        filter_campaign_sessions(sessions)
        .groupBy("campaign_name")
        .agg(sum_usd("session_revenue_usd").alias("revenue_usd"))
    )
    return spend.join(revenue, "campaign_name").filter(
        "spend_usd > 0 AND revenue_usd > 0"
    )


def reallocate_budget(campaigns: DataFrame) -> DataFrame:
    """Add the optimal budget and its expected revenue to the result of `compute_campaign_returns`."""
    campaigns = materialise(campaigns, "campaigns")
    proposed = campaigns.withColumn(
        "proposed_spend_usd", _budget_at_level(lit(_find_balancing_level(campaigns)))
    )
    return proposed.withColumn(
        "expected_revenue_usd",
        expr("revenue_usd * sqrt(proposed_spend_usd / spend_usd)"),
    )


def budget_reallocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate the current total budget across campaigns to maximise expected revenue."""
    sessions = read_complete_sessions(spark, source_dir)
    return reallocate_budget(
        compute_campaign_returns(sessions, read_current_reports(spark, source_dir))
    )


def _unclamped_budget_factor(level: Column) -> Column:
    return level * expr("pow(revenue_usd / spend_usd, 2)")


def _budget_at_level(level: Column) -> Column:
    return col("spend_usd") * least(
        greatest(_unclamped_budget_factor(level), lit(MIN_BUDGET_FACTOR)),
        lit(MAX_BUDGET_FACTOR),
    )


def _find_balancing_level(campaigns: DataFrame) -> float:
    """Find the level at which the budgets sum to the total spend.

    Each pass evaluates many levels in one aggregation and keeps the two that bracket the solution. Once no
    campaign crosses a budget bound within the bracket, the total is linear there and interpolation is exact.
    """
    no_change_level = 1 / _unclamped_budget_factor(lit(1.0))
    low, high = campaigns.agg(
        F.min(no_change_level) / 2, F.max(no_change_level) * 2
    ).first()
    if low is None:
        return 1.0
    while True:
        trials = _evaluate_levels(campaigns, np.geomspace(low, high, _LEVELS_PER_PASS))
        crossing_index = bisect_left(
            [trial.excess for trial in trials], 0.0, 1, len(trials) - 1
        )
        lower_trial = trials[crossing_index - 1]
        upper_trial = trials[crossing_index]
        low, high = lower_trial.level, upper_trial.level
        if upper_trial.excess <= lower_trial.excess:
            return low
        if (
            lower_trial.limits_passed == upper_trial.limits_passed
            or high - low <= _LEVEL_PRECISION * high
        ):
            return float(
                np.interp(0.0, [lower_trial.excess, upper_trial.excess], [low, high])
            )


def _evaluate_levels(campaigns: DataFrame, levels: np.ndarray) -> list[Row]:
    level = col("level")
    factor = _unclamped_budget_factor(level)
    trials = campaigns.withColumn("level", explode(lit(np.unique(levels)))).groupBy(
        level
    )
    return sorted(
        trials.agg(
            F.sum(_budget_at_level(level) - col("spend_usd")).alias("excess"),
            (
                count_if(factor > MIN_BUDGET_FACTOR)
                + count_if(factor > MAX_BUDGET_FACTOR)
            ).alias("limits_passed"),
        ).collect()
    )
