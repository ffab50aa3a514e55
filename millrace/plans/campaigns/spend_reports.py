"""Ad network spend reports, deduplicated to the latest report per ad group and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import dayofmonth, desc, unix_micros

from millrace.functions.dates import month_start, to_utc_date
from millrace.operators.dedupe import deduplicate_by_key
from millrace.operators.upsert import upsert
from millrace.sources.exports import CAMPAIGN_SPEND
from millrace.sources.store import Table, TableStore

CURRENT_REPORTS = Table(
    "current_campaign_spend", partition_by="month", cluster_by=("spend_date",)
)

_REPORT_KEYS = ("ad_group_id", "spend_date")


def current_reports(reports: DataFrame) -> DataFrame:
    return deduplicate_by_key(reports, _REPORT_KEYS, desc("reported_at"))


def upsert_reports(store: TableStore, reports: DataFrame) -> DataFrame:
    """Upsert reports into the stored table, keeping the latest per key. Return the inserted or updated reports."""
    batch = reports.withColumn("month", month_start("spend_date"))
    return upsert(
        store,
        CURRENT_REPORTS,
        batch,
        (*_REPORT_KEYS, "month"),
        rank=-unix_micros("reported_at"),
    )


def read_current_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_reports(CAMPAIGN_SPEND.read(spark, source_dir))


def campaign_spend_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return current campaign spend after upserting reports in two out-of-order batches and replaying the first."""
    store = TableStore.temporary(spark)
    reports = CAMPAIGN_SPEND.read(spark, source_dir)
    late_in_month = dayofmonth(to_utc_date("reported_at")) >= 16
    for batch_filter in (late_in_month, ~late_in_month, late_in_month):
        upsert_reports(store, reports.filter(batch_filter))
        store.commit()
    return store.read(CURRENT_REPORTS).select(*reports.columns)
