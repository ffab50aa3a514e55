"""Purchase propensity model: a logistic regression on features available at session start."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, greatest, least, lit, log2

from millrace.functions import ColumnOrName, as_column
from millrace.functions.dates import SECONDS_PER_HOUR, seconds_between
from millrace.operators.frames import create_small_dataframe, union_by_name
from millrace.operators.running import running_count_if, highest, look_back
from millrace.plans.layers.sessions import (
    SESSION_ORDER,
    VISIT_KEYS,
    VISITOR_KEY,
    complete,
    build_sessions,
)
from millrace.plans.models.evaluation import (
    HOLD_OUT_FROM,
    area_under_roc,
    publish_report,
)
from millrace.sources.exports import WEB_SESSIONS
from millrace.sources.scratch import materialise, create_scratch_folder
from millrace.sources.store import Table

PROPENSITY_QUALITY = Table("propensity_quality")

# All features are categorical and hashed, so null and unseen values need no special handling.
_SESSION_FEATURES = (
    "channel_group",
    "traffic_source_medium",
    "device_category",
    "operating_system",
)
_HISTORY_FEATURES = (
    "visit_number",
    "earlier_sessions",
    "earlier_carts",
    "earlier_purchases",
    "hours_away",
)
FEATURES = (*_SESSION_FEATURES, *_HISTORY_FEATURES)

_NUM_HASHED_FEATURES = 4_096
_COEFFICIENT_PRIOR_VARIANCE = 0.2
_MIN_PROBABILITY = 1e-6


def build_session_features(raw: DataFrame) -> DataFrame:
    """Return each complete session with its date, the `converted` label and the `FEATURES`."""
    sessions = complete(build_sessions(raw, "visit_number")).withColumn(
        "carted", expr("add_to_cart_count > 0")
    )
    required_columns = (
        VISITOR_KEY,
        *SESSION_ORDER,
        "session_date",
        "converts",
        "carted",
        "visit_number",
        *_SESSION_FEATURES,
    )
    with_history = look_back(
        sessions.select(*required_columns),
        VISITOR_KEY,
        SESSION_ORDER,
        earlier_sessions=running_count_if(lit(True)),
        earlier_carts=running_count_if("carted"),
        earlier_purchases=running_count_if("converts"),
        last_seen=highest("session_start"),
    ).withColumn(
        "hours_away", seconds_between("last_seen", "session_start") / SECONDS_PER_HOUR
    )
    return with_history.select(
        *VISIT_KEYS,
        "session_date",
        col("converts").alias("converted"),
        *_SESSION_FEATURES,
        *(_log2_bucket(name).alias(name) for name in _HISTORY_FEATURES),
    )


def train(features: DataFrame) -> PipelineModel:
    """Fit the model, aggregating identical examples into weighted rows to reduce the data read per iteration.

    One positive and one negative pseudo-observation keep the log odds finite when the input has only one class.
    """
    example_counts = features.groupBy(
        *FEATURES, col("converted").cast("double").alias("label")
    ).count()
    pseudo_counts = create_small_dataframe(
        features.sparkSession, [(0.0, 1), (1.0, 1)], "label double, count bigint"
    )
    examples = materialise(union_by_name(example_counts, pseudo_counts), "examples")
    reg_param = 1 / (
        _COEFFICIENT_PRIOR_VARIANCE * examples.agg(F.sum("count")).first()[0]
    )
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count", regParam=reg_param, standardization=False, tol=1e-4
    )
    return Pipeline(stages=[hasher, regression]).fit(examples)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predict each session's purchase `probability`, clipped to lie strictly between 0 and 1."""
    probability = vector_to_array("probability")[1]
    clipped = least(
        greatest(probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )
    return model.transform(features).select(
        *VISIT_KEYS, "converted", clipped.alias("probability")
    )


def evaluate_scores(scored: DataFrame) -> DataFrame:
    """Compute session and conversion counts, log loss and ROC AUC."""
    metrics = scored.selectExpr(
        "count(*) AS sessions",
        "count_if(converted) AS conversions",
        "-avg(ln(if(converted, probability, 1 - probability))) AS log_loss",
    )
    return metrics.withColumn(
        "area_under_roc", lit(area_under_roc(scored, "probability", "converted"))
    )


def train_and_evaluate(
    raw: DataFrame, model_dir: str, hold_out_from: date = HOLD_OUT_FROM
) -> DataFrame:
    """Train on sessions before `hold_out_from` and return the scores of the held-out sessions.

    The model is saved to `model_dir`, which must not exist yet. Evaluation metrics are published as a
    table under `<model_dir>/reports`.
    """
    features = materialise(build_session_features(raw), "features")
    is_held_out = col("session_date") >= hold_out_from
    model = train(features.filter(~is_held_out))
    model.save(model_dir)
    scored = materialise(score(model, features.filter(is_held_out)), "scores")
    publish_report(PROPENSITY_QUALITY, evaluate_scores(scored), f"{model_dir}/reports")
    return scored


def score_new_sessions(raw: DataFrame, model_dir: str, first_day: date) -> DataFrame:
    """Score sessions from `first_day` onwards with a saved model. `raw` must include the visitors' earlier sessions."""
    return score(
        PipelineModel.load(model_dir),
        build_session_features(raw).filter(col("session_date") >= first_day),
    )


def purchase_propensity(
    spark: SparkSession, source_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a purchase propensity model on the earlier sessions and score the later ones."""
    model_dir = model_dir or f"{create_scratch_folder(spark, 'propensity')}/model"
    return train_and_evaluate(WEB_SESSIONS.read(spark, source_dir), model_dir)


def _log2_bucket(column: ColumnOrName) -> Column:
    return floor(log2(as_column(column) + 1.0)).cast("string")
