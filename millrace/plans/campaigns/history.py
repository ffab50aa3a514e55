"""The version history of the manually maintained campaign list (a type 2 slowly changing dimension).

Each extract is deduplicated to the row with the latest `updated_at` per campaign name. That row opens a
version if the campaign is new or the row is newer than the open version, which is then closed. Nothing else
changes the history: edits that leave `updated_at` unchanged and campaign deletions are both ignored.

Deduplication runs before any window function, so a campaign's window has at most one row per extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    expr,
    first,
    isnull,
    lead,
    lit,
    row_number,
    stack,
    struct,
    unix_date,
    when,
)

from millrace.functions.keys import version_id
from millrace.operators.frames import union_by_name
from millrace.sources.exports import CAMPAIGN_EXTRACTS
from millrace.sources.store import Table, TableStore

TRACKED_COLUMNS = ("channel", "owner", "budget_tier")
VERSION_COLUMNS = ("campaign_name", "valid_from", "valid_to", *TRACKED_COLUMNS)

# Closed versions never change, so a merge reads and rewrites only the open partition.
CAMPAIGN_HISTORY = Table(
    "campaign_history", partition_by="is_open", cluster_by=("campaign_name",)
)
_OPEN_PARTITIONS = {"true"}


def deduplicate_extracts(extracts: DataFrame) -> DataFrame:
    """Keep the latest row per campaign and extract, breaking ties by the tracked columns (descending, nulls last)."""
    valid_rows = extracts.filter("campaign_name IS NOT NULL AND updated_at IS NOT NULL")
    latest_rows = valid_rows.groupBy("campaign_name", "extract_date").agg(
        F.max(struct("updated_at", *TRACKED_COLUMNS)).alias("entry")
    )
    return latest_rows.select("campaign_name", "extract_date", "entry.*")


def build_scd2_versions(
    extracts: DataFrame, open_versions: DataFrame | None = None
) -> DataFrame:
    """Build SCD2 versions from `extracts` on top of `open_versions`, which are also returned, closed if superseded.

    Rows with a null `extract_date` come from the current campaign files and are applied after every dated extract.
    """
    entries = deduplicate_extracts(extracts).withColumnRenamed(
        "updated_at", "valid_from"
    )
    candidates = entries.withColumn("version_no", lit(None).cast("bigint"))
    if open_versions is not None:
        candidates = union_by_name(
            open_versions.select(*candidates.columns), candidates
        )

    campaign_window = Window.partitionBy("campaign_name")
    merge_window = campaign_window.orderBy(
        asc_nulls_last("version_no"), asc_nulls_last("extract_date")
    )
    open_since = F.max("valid_from").over(
        merge_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    versions = candidates.withColumn("open_since", open_since).filter(
        "open_since IS NULL OR valid_from > open_since"
    )

    version_window = campaign_window.orderBy("valid_from")
    first_version_no = coalesce(first("version_no").over(version_window), lit(1))
    return versions.select(
        version_id("campaign_name", "valid_from").alias("version_id"),
        "campaign_name",
        "valid_from",
        lead("valid_from").over(version_window).alias("valid_to"),
        *TRACKED_COLUMNS,
        (first_version_no + row_number().over(version_window) - 1).alias("version_no"),
        "extract_date",
    ).withColumn("is_open", isnull("valid_to"))


def merge_extracts(store: TableStore, extracts: DataFrame) -> None:
    """Merge any number of extracts into the stored history. The merge is idempotent."""
    open_versions = (
        store.read(CAMPAIGN_HISTORY, _OPEN_PARTITIONS)
        if store.has(CAMPAIGN_HISTORY)
        else None
    )
    store.replace_partitions(
        CAMPAIGN_HISTORY, _OPEN_PARTITIONS, build_scd2_versions(extracts, open_versions)
    )


def find_untracked_changes(extracts: DataFrame) -> DataFrame:
    """Find edits with an unchanged `updated_at`, stale timestamps and deletions, per extract and campaign."""
    # One row per extract date, so small enough for an unpartitioned window and a broadcast join.
    dates = extracts.select("extract_date").distinct()
    next_dates = dates.withColumn(
        "next_extract", lead("extract_date").over(Window.orderBy("extract_date"))
    )

    campaign_window = Window.partitionBy("campaign_name").orderBy("extract_date")
    # Among the rows with the latest `updated_at`, the one from the earliest extract opened the version.
    open_version = F.max(
        struct("updated_at", -unix_date("extract_date"), "details")
    ).over(campaign_window)
    with_open_version = (
        deduplicate_extracts(extracts)
        .join(broadcast(next_dates), "extract_date")
        .withColumn("details", struct(*TRACKED_COLUMNS))
        .withColumns(
            {
                "opened": open_version,
                "next_entry": lead("extract_date").over(campaign_window),
            }
        )
    )
    edit_finding = when(expr("updated_at < opened.updated_at"), "stale").when(
        expr("details != opened.details"), "silent_edit"
    )
    removal_finding = when(expr("next_entry IS DISTINCT FROM next_extract"), "removed")
    findings = with_open_version.select(
        stack(
            lit(2), "extract_date", edit_finding, "next_extract", removal_finding
        ).alias("found_on", "finding"),
        "campaign_name",
        col("opened.updated_at").alias("open_valid_from"),
    )
    return findings.filter("finding IS NOT NULL").selectExpr(
        "found_on AS extract_date", "campaign_name", "finding", "open_valid_from"
    )


def campaign_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the version history from all campaign extracts, then read it back."""
    store = TableStore.temporary(spark)
    merge_extracts(store, CAMPAIGN_EXTRACTS.read(spark, source_dir))
    store.commit()
    return store.read(CAMPAIGN_HISTORY).select(*VERSION_COLUMNS, "version_no")


def campaign_untracked_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the edits and deletions in the campaign list that its version history does not record."""
    return find_untracked_changes(CAMPAIGN_EXTRACTS.read(spark, source_dir))
