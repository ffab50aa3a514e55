"""Log-log regression of daily sessions on daily spend: ln(sessions) = intercept + elasticity * ln(spend)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    ln,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from millrace.plans.layers.facts import read_additive_fact

MIN_DAYS = 3

# At or below this elasticity, extra spend yields no extra sessions, so marginal cost is undefined.
MIN_ELASTICITY = 1e-6


def fit_response_curves(fact: DataFrame) -> DataFrame:
    """Fit least squares per group on days with sessions and spend, and derive the marginal cost per session."""
    y, x = ln("sessions"), ln("spend_usd")
    can_fit = (count("*") >= MIN_DAYS) & expr("min(spend_usd) < max(spend_usd)")
    curves = (
        fact.filter("activity_date IS NOT NULL AND sessions > 0 AND spend_usd > 0")
        .groupBy("channel_group")
        .agg(
            count("*").alias("days"),
            when(can_fit, regr_slope(y, x)).alias("elasticity"),
            when(can_fit, regr_intercept(y, x)).alias("intercept"),
            when(can_fit & expr("min(sessions) < max(sessions)"), regr_r2(y, x)).alias(
                "r_squared"
            ),
            avg("spend_usd").alias("mean_spend"),
        )
    )
    marginal_cost = expr(
        "mean_spend / (elasticity * exp(intercept + elasticity * ln(mean_spend)))"
    )
    has_spend_effect = col("elasticity") > MIN_ELASTICITY
    return curves.withColumn(
        "marginal_cost_per_session", when(has_spend_effect, marginal_cost)
    ).drop("mean_spend")


def spend_response_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each channel group's elasticity of sessions to spend, which measures diminishing returns."""
    return fit_response_curves(read_additive_fact(spark, source_dir))
