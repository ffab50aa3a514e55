"""Revenue forecast for each existing visitor.

The forecast is purchase probability * expected conversions given a purchase * mean revenue per conversion.
The first two are trained on a snapshot from one horizon earlier, whose outcomes are already known. A bounded
probability and a linear model keep predictions proportionate even for a shared browser id with a million visits.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    exp,
    expr,
    greatest,
    lit,
    log1p,
    struct,
    when,
)

from millrace.functions.measures import safe_divide, sum_usd
from millrace.plans.layers.sessions import VISITOR_KEY, read_complete_sessions
from millrace.plans.models.evaluation import (
    HOLD_OUT_FROM,
    area_under_roc,
    publish_report,
)
from millrace.sources.scratch import materialise
from millrace.sources.store import Table

VALUE_FORECAST_QUALITY = Table("value_forecast_quality")

HORIZON_DAYS = 90
RECENT_DAYS = 30

_COEFFICIENT_PRIOR_VARIANCE = 0.5


def forecast_value(
    sessions: DataFrame,
    first_day: date = HOLD_OUT_FROM,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return past revenue, and actual and predicted revenue over the horizon, per visitor seen before `first_day`."""
    horizon = timedelta(days=horizon_days)
    visitors = sessions.groupBy(VISITOR_KEY).agg(
        _visitor_snapshot_as_of(first_day - horizon, horizon).alias("then"),
        _visitor_snapshot_as_of(first_day, horizon).alias("now"),
    )
    visitors = materialise(visitors.filter("now.traits.sessions > 0"), "visitors")
    training_set = visitors.filter("then.traits.sessions > 0").select("then.*")
    scoring_set = visitors.select(VISITOR_KEY, "now.*")

    revenue_per_conversion = scoring_set.agg(
        safe_divide(sum_usd("past_revenue_usd"), F.sum("past_conversions"))
    ).first()[0]
    predicted = _fit_expected_conversions(training_set) * max(
        revenue_per_conversion, 0.0
    )
    return scoring_set.select(
        VISITOR_KEY,
        "past_revenue_usd",
        "actual_revenue_usd",
        predicted.alias("predicted_revenue_usd"),
    )


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Compute total actual and predicted revenue, mean absolute error, and ROC AUC for ranking spenders."""
    metrics = forecast.selectExpr(
        "count_if(actual_revenue_usd > 0) AS spenders",
        "sum(actual_revenue_usd) AS actual_usd",
        "sum(predicted_revenue_usd) AS predicted_usd",
        "avg(abs(predicted_revenue_usd - actual_revenue_usd)) AS mean_absolute_error_usd",
    )
    auc = area_under_roc(
        forecast, "predicted_revenue_usd", expr("actual_revenue_usd > 0")
    )
    return metrics.withColumn("area_under_roc", lit(auc))


def visitor_value_forecast(
    spark: SparkSession,
    source_dir: str,
    first_day: date = HOLD_OUT_FROM,
    report_dir: str | None = None,
) -> DataFrame:
    """Forecast each existing visitor's revenue over the next 90 days, for targeting win-back campaigns."""
    forecast = forecast_value(read_complete_sessions(spark, source_dir), first_day)
    publish_report(VALUE_FORECAST_QUALITY, evaluate_forecast(forecast), report_dir)
    return forecast


def _visitor_snapshot_as_of(as_of: date, horizon: timedelta) -> Column:
    """Aggregate a visitor's features (`traits`) and history before `as_of`, and their outcomes over the horizon."""
    days_ago = datediff(lit(as_of), "session_date")
    in_history = days_ago > 0
    in_horizon = days_ago.between(1 - horizon.days, 0)
    converts = col("converts")
    revenue = col("session_revenue_usd")
    features = {
        "sessions": count_if(in_history),
        "recent_sessions": count_if(days_ago.between(1, RECENT_DAYS)),
        "days_away": F.min(when(in_history, days_ago)),
        "carts": count_if(in_history & expr("add_to_cart_count > 0")),
        "conversions": count_if(in_history & converts),
    }
    return struct(
        struct(*(log1p(value).alias(name) for name, value in features.items())).alias(
            "traits"
        ),
        features["conversions"].alias("past_conversions"),
        count_if(days_ago.between(1, horizon.days) & converts).alias(
            "last_conversions"
        ),
        sum_usd(when(in_history, revenue)).alias("past_revenue_usd"),
        count_if(in_horizon & converts).alias("actual_conversions"),
        sum_usd(when(in_horizon, revenue)).alias("actual_revenue_usd"),
    )


def _fit_expected_conversions(training_set: DataFrame) -> Column:
    """Fit expected conversions as an expression over a visitor snapshot; 0 if the training set has no buyers."""
    buyers = training_set.filter("actual_conversions > 0")
    mean_actual, mean_previous, slope = buyers.selectExpr(
        "avg(actual_conversions)",
        "avg(last_conversions)",
        "regr_slope(actual_conversions, last_conversions)",
    ).first()
    if mean_actual is None:
        return lit(0.0)
    conversions_given_purchase = mean_actual + min(max(slope or 0.0, 0.0), 1.0) * (
        col("last_conversions") - mean_previous
    )
    return _fit_purchase_probability(training_set) * greatest(
        conversions_given_purchase, lit(1.0)
    )


def _fit_purchase_probability(training_set: DataFrame) -> Column:
    """Fit a logistic regression on the `traits` features, aggregating identical examples into weighted rows."""
    example_counts = training_set.groupBy(
        "traits", expr("double(actual_conversions > 0) AS label")
    ).count()
    examples = materialise(
        example_counts.select("traits.*", "label", "count"), "examples"
    )
    feature_names = examples.drop("label", "count").columns
    reg_param = 1 / (
        _COEFFICIENT_PRIOR_VARIANCE * examples.agg(F.sum("count")).first()[0]
    )
    regression = LogisticRegression(weightCol="count", regParam=reg_param, tol=1e-4)
    model = regression.fit(
        VectorAssembler(inputCols=feature_names, outputCol="features").transform(
            examples
        )
    )
    terms = (
        col(f"traits.{name}") * float(weight)
        for name, weight in zip(feature_names, model.coefficients, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
