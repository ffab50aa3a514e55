"""K-means segmentation of visitors by browsing and purchase behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from millrace.plans.layers.sessions import VISITOR_KEY, read_complete_sessions, sales
from millrace.plans.models.evaluation import publish_report
from millrace.sources.scratch import materialise
from millrace.sources.store import Table

SEGMENT_SUMMARY = Table("segment_summary")

SEGMENTS = 6
FEATURE_COLUMNS = ("sessions", "views", "carts", "purchases", "revenue_usd")


def build_visitor_features(sessions: DataFrame) -> DataFrame:
    """Aggregate complete sessions into `FEATURE_COLUMNS` per visitor."""
    return sessions.groupBy(VISITOR_KEY).agg(
        count("*").alias("sessions"),
        F.sum("view_item_count").alias("views"),
        F.sum("add_to_cart_count").alias("carts"),
        *sales(),
    )


def assign_segments(
    visitor_features: DataFrame, num_segments: int = SEGMENTS, seed: int = 0
) -> DataFrame:
    """Add each visitor's standardised, log-transformed features as `point` and k-means cluster as `segment`."""
    visitor_features = materialise(visitor_features, "habits")
    standardised = visitor_features.withColumn(
        "point", _standardise_features(visitor_features)
    )
    if visitor_features.isEmpty():
        return standardised.withColumn("segment", lit(0).cast("bigint"))
    vectorised = standardised.withColumn("features", array_to_vector("point"))
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01).fit(vectorised)
    return model.transform(vectorised).select(
        *standardised.columns, F.col("prediction").cast("bigint").alias("segment")
    )


def describe_segments(assignments: DataFrame) -> DataFrame:
    """Return each segment's size, centroid and mean feature values."""
    return assignments.groupBy("segment").agg(
        count("*").alias("visitors"),
        array(*(avg(F.col("point")[i]) for i in range(len(FEATURE_COLUMNS)))).alias(
            "centre"
        ),
        *(avg(name).alias(f"mean_{name}") for name in FEATURE_COLUMNS),
    )


def visitor_segments(
    spark: SparkSession, source_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Return every visitor with their features and one of six segments that marketing can target."""
    assignments = assign_segments(
        build_visitor_features(read_complete_sessions(spark, source_dir))
    )
    publish_report(SEGMENT_SUMMARY, describe_segments(assignments), report_dir)
    return assignments.drop("point")


def _standardise_features(visitor_features: DataFrame) -> Column:
    log_features = [log1p(greatest(name, lit(0))) for name in FEATURE_COLUMNS]
    stats = visitor_features.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in log_features
        )
    )
    features_with_stats = zip(log_features, stats.first(), strict=True)
    return array(
        *(
            (value - mean) / stddev if has_variance else lit(0.0)
            for value, (mean, stddev, has_variance) in features_with_stats
        )
    )
