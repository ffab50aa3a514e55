"""Evaluate predictions against observed outcomes and persist the metrics."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame

from millrace.functions import ColumnOrName, as_column
from millrace.sources.store import Table, TableStore

log = logging.getLogger(__name__)

# Default train/test cutoff: models train on earlier dates and are tested from this date onwards.
HOLD_OUT_FROM = date(2017, 5, 1)


def area_under_roc(
    predictions: DataFrame, score_col: str, label_col: ColumnOrName
) -> float:
    """Return the ROC AUC: the probability that a positive row scores above a negative one, with ties counting half."""
    labelled = predictions.select(
        score_col, as_column(label_col).cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(
        rawPredictionCol=score_col, numBins=0
    ).evaluate(labelled)


def publish_report(table: Table, metrics: DataFrame, report_dir: str | None) -> None:
    """Publish and log a small table of model metrics, under `report_dir` if given or in scratch space otherwise."""
    spark = metrics.sparkSession
    store = TableStore(spark, report_dir) if report_dir else TableStore.temporary(spark)
    store.publish(table, metrics)
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", table.name, store.read(table).collect())
