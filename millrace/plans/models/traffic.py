"""Daily session forecast: (linear trend + persistent residual) * weekly seasonality.

The model is a weighted fit over all observed days. Weights decay with age, and local outliers, such as those caused
by a missing shard or bot traffic, are downweighted. The trend fit also downweights days whose local level differs
from the current level, so it adapts immediately to a level shift.

After the first aggregation there is one row per day and group, so the date range bounds every window's size.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    datediff,
    expr,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    percentile,
    sqrt,
    try_divide,
    weekday,
    when,
)

from millrace.functions.measures import zero_if_null, safe_divide
from millrace.operators.calendar import fill_missing_days
from millrace.plans.layers.sessions import read_complete_sessions
from millrace.plans.models.evaluation import publish_report
from millrace.plans.reports.trends import count_daily_sessions
from millrace.sources.scratch import materialise
from millrace.sources.store import Table

FORECAST_ERRORS = Table("session_forecast_errors")

LAST_KNOWN_DAY = date(2017, 7, 3)
HORIZON_DAYS = 28
HALF_LIFE_DAYS = 70

# The local level is a centred rolling median with this many days on either side.
_NEARBY_DAYS = 7

# Sessions per weekday at which a group's own seasonality and the pooled seasonality are weighted equally.
_PATTERN_SHRINKAGE_SESSIONS = 2_000


def forecast_sessions(
    sessions: DataFrame,
    cutoff_date: date = LAST_KNOWN_DAY,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return actual, seasonal naive and forecast sessions per group and day after `cutoff_date`."""
    end_date = cutoff_date + timedelta(days=horizon_days)
    group_window = Window.partitionBy("channel_group")
    weekday_window = Window.partitionBy("channel_group", "weekday")
    daily_counts = count_daily_sessions(
        sessions.filter(col("session_date") <= end_date)
    )
    daily = fill_missing_days(
        daily_counts, ["channel_group"], "activity_date", last=lit(end_date)
    ).withColumns(
        {
            "ahead": datediff("activity_date", lit(cutoff_date)),
            "weekday": weekday("activity_date"),
        }
    )
    forecast = _with_deviation(
        _with_trend(_with_weekly_pattern(_with_weights(daily)))
    ).withColumns(
        {
            "has_history": bool_or(expr("ahead <= 0 AND sessions > 0")).over(
                group_window
            ),
            "naive_sessions": F.sum(
                expr("if(ahead BETWEEN -6 AND 0, sessions, 0)")
            ).over(weekday_window),
        }
    )
    return forecast.filter("ahead > 0 AND has_history").selectExpr(
        "channel_group",
        "activity_date",
        "sessions AS actual_sessions",
        "naive_sessions",
        "greatest((trend + deviation) * pattern, 0) AS forecast_sessions",
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute the mean absolute error per group of the forecast and of repeating the last observed week."""
    return forecast.groupBy("channel_group").agg(
        expr("avg(abs(forecast_sessions - actual_sessions)) AS forecast_error"),
        expr("avg(abs(naive_sessions - actual_sessions)) AS naive_error"),
    )


def session_forecast(
    spark: SparkSession,
    source_dir: str,
    cutoff_date: date = LAST_KNOWN_DAY,
    report_dir: str | None = None,
) -> DataFrame:
    """Forecast four weeks of daily sessions per channel group from trend and weekly seasonality."""
    forecast = materialise(
        forecast_sessions(read_complete_sessions(spark, source_dir), cutoff_date),
        "forecast",
    )
    publish_report(FORECAST_ERRORS, compute_forecast_errors(forecast), report_dir)
    return forecast


def _with_weights(daily: DataFrame) -> DataFrame:
    """Add the observed sessions (`known`), their local `level`, `pattern_weight` and `trend_weight`.

    Weights use both the group's series and the overall total, which reveals anomalies hidden by a small group's noise.
    """
    group_window = Window.partitionBy("channel_group")
    centred_window = group_window.orderBy("ahead").rowsBetween(
        -_NEARBY_DAYS, _NEARBY_DAYS
    )
    daily = daily.withColumn("known", expr("if(ahead <= 0, sessions, NULL)"))
    daily = daily.withColumn(
        "all_known", F.sum("known").over(Window.partitionBy("activity_date"))
    )
    pattern_weight = F.pow(0.5, -col("ahead") / HALF_LIFE_DAYS)
    level_weight = lit(1.0)
    for observed, level in (("known", "level"), ("all_known", "all_level")):
        daily = daily.withColumn(level, percentile(observed, 0.5).over(centred_window))
        daily = daily.withColumn(
            f"{level}_now",
            F.max(expr(f"if(ahead = 0, {level}, NULL)")).over(group_window),
        )
        pattern_weight *= _similarity_weight(observed, level, share=0.35, noise=1.5)
        level_weight *= _similarity_weight(level, f"{level}_now", share=0.06, noise=0.8)
    return daily.withColumns(
        {
            "pattern_weight": pattern_weight,
            "trend_weight": pattern_weight * level_weight,
        }
    )


def _similarity_weight(
    observed: str, expected: str, share: float, noise: float
) -> Column:
    """Return a weight near 1 when two counts are within tolerance on the variance-stabilising square root scale."""
    return 1 / (
        1
        + F.pow((sqrt(observed) - sqrt(expected)) / (share * sqrt(expected) + noise), 8)
    )


def _weighted_mean(value: Column, weight: Column, window: WindowSpec) -> Column:
    return try_divide(
        F.sum(weight * value).over(window),
        F.sum(when(value.isNotNull(), weight)).over(window),
    )


def _with_weekly_pattern(daily: DataFrame) -> DataFrame:
    """Add `pattern`, the weekday's seasonal index relative to the level. Small groups shrink to the pooled index."""
    weight = col("pattern_weight")

    def seasonal_index(*keys: str) -> Column:
        weekday_ratio, overall_ratio = (
            try_divide(
                F.sum(weight * col("known")).over(window),
                F.sum(weight * (col("level") + 1)).over(window),
            )
            for window in (
                Window.partitionBy(*keys, "weekday"),
                Window.partitionBy(*keys),
            )
        )
        return coalesce(try_divide(weekday_ratio, overall_ratio), lit(1.0))

    sessions_per_weekday = (
        F.sum(weight * col("known")).over(Window.partitionBy("channel_group")) / 7
    )
    group_weight = safe_divide(
        sessions_per_weekday, sessions_per_weekday + _PATTERN_SHRINKAGE_SESSIONS
    )
    return daily.withColumn(
        "pattern",
        group_weight * seasonal_index("channel_group")
        + (1 - group_weight) * seasonal_index(),
    )


def _with_trend(daily: DataFrame) -> DataFrame:
    """Add `trend`, a linear fit to deseasonalised sessions whose slope shrinks towards zero when the fit is noisy."""
    group_window = Window.partitionBy("channel_group")
    weight = col("trend_weight")
    daily = daily.withColumn("plain", try_divide("known", "pattern"))
    mean_x = _weighted_mean(
        when(isnotnull("plain"), col("ahead")), weight, group_window
    )
    daily = daily.withColumns(
        {
            "mean": _weighted_mean(col("plain"), weight, group_window),
            "since": col("ahead") - mean_x,
        }
    )
    dx = when(isnotnull("plain"), col("since"))
    dy = col("plain") - col("mean")
    cov_xy, var_x, var_y = (
        _weighted_mean(term, weight, group_window) for term in (dx * dy, dx**2, dy**2)
    )
    daily = daily.withColumns(
        {
            "slope": safe_divide(cov_xy, var_x),
            "explained": safe_divide(cov_xy**2, var_x * var_y),
        }
    )
    # Daily values are autocorrelated, so count one observation per week. The fit uses two degrees of freedom.
    signal = col("explained") * greatest(
        F.sum(weight).over(group_window) / 7 - 2, lit(0)
    )
    slope_weight = safe_divide(signal, signal + 1 - col("explained"))
    return daily.withColumn(
        "trend", col("mean") + slope_weight * col("slope") * col("since")
    )


def _with_deviation(daily: DataFrame) -> DataFrame:
    """Add `deviation`, the last observed week's mean trend residual times its weekly autoregressive coefficient."""
    group_window = Window.partitionBy("channel_group")
    weight = col("trend_weight")
    ordered_window = group_window.orderBy("ahead")
    weekly_residual = _weighted_mean(
        col("plain") - col("trend"), weight, ordered_window.rowsBetween(-6, 0)
    )
    residuals = daily.withColumn(
        "off_trend", when(expr("ahead <= 0"), weekly_residual)
    ).withColumns(
        {
            "week_before": lag("off_trend", 7).over(ordered_window),
            "both_weights": weight * lag(weight, 7).over(ordered_window),
        }
    )
    products = (col(name) * col("week_before") for name in ("off_trend", "week_before"))
    slope = safe_divide(
        *(_weighted_mean(term, col("both_weights"), group_window) for term in products)
    )
    latest_residual = F.max(expr("if(ahead = 0, off_trend, NULL)")).over(group_window)
    return residuals.withColumn(
        "deviation",
        zero_if_null(least(greatest(slope, lit(0.0)), lit(1.0)) * latest_residual),
    )
