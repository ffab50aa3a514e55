"""Input tables and their declared schemas. Each is stored in a source folder as `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.errors import SchemaMismatchError
from millrace.sources.folders import Folder
from millrace.sources.schemas import validate_file_schemas


@dataclass(frozen=True)
class Export:
    """An input table stored as a single Parquet file or an optionally partitioned folder of them.

    `arrival_day` is a SQL expression that orders rows by delivery date.
    """

    name: str
    schema: str
    arrival_day: str = "NULL"

    def path(self, source_dir: str) -> str:
        return f"{source_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, source_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(source_dir))

    def read_verified(self, spark: SparkSession, source_dir: str) -> DataFrame:
        """Read the export and validate the schema of every input file with `verify`."""
        df = self.read(spark, source_dir)
        self.verify(spark, df.inputFiles())
        return df

    def verify(
        self,
        spark: SparkSession,
        files: Collection[str],
        columns: Collection[str] | None = None,
    ) -> None:
        """Raise if a declared field, at any nesting level, is missing or has the wrong type in any file.

        If `columns` is given, only those are validated. Partition columns present in every file path are skipped.
        """
        expected_fields = [
            field
            for field in StructType.fromDDL(self.schema)
            if columns is None or field.name in columns
        ]
        data_fields = [
            field
            for field in expected_fields
            if not all(f"/{field.name}=" in file for file in files)
        ]
        validate_file_schemas(spark, files, StructType(data_fields))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from `df`, raising if any is missing or has a different type."""
        expected_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.schema)
        }
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{name} must be {expected_type} but is {actual_types.get(name, 'missing')}"
            for name, expected_type in expected_types.items()
            if actual_types.get(name) != expected_type
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self.name}: {'; '.join(mismatches)}")
        return df.select(*expected_types)

    def stream(
        self, spark: SparkSession, landing_dir: str, max_batch_bytes: int | None
    ) -> DataFrame:
        """Stream this export's files from `landing_dir`, with a soft limit of `max_batch_bytes` per micro-batch.

        Without a limit, each micro-batch reads all available files.
        """
        Folder(spark, self.path(landing_dir)).make()
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        reader = spark.readStream.schema(self.schema).option("maxFileAge", "36500d")
        if max_batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        return self.conform(reader.parquet(self.path(landing_dir)))


_SESSION_SCHEMA = """
    full_visitor_id string,
    visit_id bigint,
    visit_number bigint,
    visit_start_time bigint,
    date_text string,
    channel_grouping string,
    totals struct<pageviews: bigint, time_on_site: bigint, transactions: bigint, transaction_revenue: bigint>,
    traffic_source struct<
        source: string, medium: string, campaign: string, keyword: string, referral_path: string>,
    device struct<device_category: string, operating_system: string, browser: string>,
    hits array<struct<
        hit_number: bigint, time_ms: bigint, hit_type: string,
        page: struct<page_path: string>, ecommerce_action: struct<action_type: string>>>,
    account_id bigint,
    geo_network struct<country: string>,
    shard_suffix string
"""

# The daily session export: one row per visit and day, delivered in one shard per day.
WEB_SESSIONS = Export("web_sessions", _SESSION_SCHEMA, arrival_day="shard_suffix")

# The same export pruned to the fields the streaming tables need, to reduce I/O during a replay.
LEAN_WEB_SESSIONS = replace(
    WEB_SESSIONS,
    schema="""
        full_visitor_id string,
        visit_id bigint,
        visit_start_time bigint,
        date_text string,
        channel_grouping string,
        totals struct<transactions: bigint, transaction_revenue: bigint>,
        traffic_source struct<source: string, medium: string, campaign: string>,
        device struct<device_category: string, operating_system: string>,
        hits array<struct<time_ms: bigint, ecommerce_action: struct<action_type: string>>>,
        shard_suffix string
    """,
)

# Full shards re-exported with corrections.
RESTATED_SESSIONS = Export("restated_sessions", _SESSION_SCHEMA)

# Billing lines, several per day and channel.
AD_SPEND = Export(
    "ad_spend",
    "spend_date date, channel string, daily_spend_usd double",
    arrival_day="spend_date",
)

# Ad network reports per ad group and day, which may be restated later.
CAMPAIGN_SPEND = Export(
    "campaign_spend",
    "ad_group_id bigint, spend_date date, campaign_name string, channel string, spend_usd double,"
    " reported_at timestamp",
    arrival_day="date(reported_at)",
)

# A full snapshot of the campaign list for each extract date.
CAMPAIGN_EXTRACTS = Export(
    "campaign_extracts",
    "campaign_name string, channel string, owner string, budget_tier string, updated_at timestamp,"
    " extract_date date",
    arrival_day="extract_date",
)

# The current campaign list, as raw lines from the manually maintained CSV files.
CAMPAIGN_CSV_LINES = Export(
    "campaign_csv_lines", "file_name string, line_no bigint, line string"
)

# Regional markets and their arm in a geo holdout test that paused one ad type in some of them.
MARKETS = Export("markets", "market_id bigint, market_name string, test_arm string")

# Daily revenue per market across all channels; null means unknown.
MARKET_SALES = Export(
    "market_sales", "market_id bigint, sales_date date, revenue_usd double"
)

# Billing lines per market, day and channel.
MARKET_SPEND = Export(
    "market_spend",
    "market_id bigint, spend_date date, channel string, spend_usd double",
)

# A flat export with one row per event. Timestamps are timezone-naive and read as UTC.
EVENTS = Export(
    "events",
    "event_id bigint, ts timestamp, user_id bigint, event_type string, value double",
)
