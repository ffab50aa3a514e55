"""Load the current campaign list from CSV files and snapshot it into the version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from millrace.operators.frames import union_by_name
from millrace.plans.campaigns.history import (
    CAMPAIGN_HISTORY,
    VERSION_COLUMNS,
    merge_extracts,
)
from millrace.sources.campaign_files import FIELDS, parse_campaign_lines
from millrace.sources.exports import CAMPAIGN_CSV_LINES, CAMPAIGN_EXTRACTS
from millrace.sources.store import Table, TableStore

CAMPAIGNS = Table("campaigns")
REJECTED_LINES = Table("rejected_campaign_lines")


def load_campaigns(store: TableStore, lines: DataFrame) -> None:
    """Overwrite the campaign table with the valid records, and the rejects table with the malformed lines."""
    parsed = parse_campaign_lines(lines)
    store.replace(
        CAMPAIGNS, parsed.filter("valid").select("file_name", "line_no", *FIELDS)
    )
    store.replace(
        REJECTED_LINES,
        parsed.filter("NOT valid").select("file_name", "line_no", "line"),
    )
    store.commit()


def to_undated_extract(campaigns: DataFrame) -> DataFrame:
    """Convert the campaign table to an undated extract, which is merged into the history after all dated ones."""
    return campaigns.select(*FIELDS, lit(None).cast("date").alias("extract_date"))


def campaign_csv_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the campaign files and return each line, either as a typed record or flagged as malformed."""
    store = TableStore.temporary(spark)
    load_campaigns(store, CAMPAIGN_CSV_LINES.read(spark, source_dir))
    lines = union_by_name(
        store.read(CAMPAIGNS).withColumn("valid", lit(True)),
        store.read(REJECTED_LINES).withColumn("valid", lit(False)),
    )
    return lines.select("file_name", "line_no", "valid", *FIELDS)


def campaign_csv_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the stored history after merging the campaign files twice, simulating two days without changes."""
    store = TableStore.temporary(spark)
    load_campaigns(store, CAMPAIGN_CSV_LINES.read(spark, source_dir))
    current_extract = to_undated_extract(store.read(CAMPAIGNS))
    for extracts in (
        CAMPAIGN_EXTRACTS.read(spark, source_dir),
        current_extract,
        current_extract,
    ):
        merge_extracts(store, extracts)
        store.commit()
    return store.read(CAMPAIGN_HISTORY).select(
        *VERSION_COLUMNS, isnull("extract_date").alias("from_csv")
    )
