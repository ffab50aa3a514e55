"""The raw layer: session shards and spend records, ingested as delivered."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    expr,
    spark_partition_id,
)

from millrace.errors import MalformedValueError, ScanBudgetExceededError
from millrace.functions import ColumnOrName
from millrace.functions.dates import parse_date_strict
from millrace.functions.hits import ACTIONS, hit_count
from millrace.functions.measures import zero_if_null
from millrace.operators.frames import create_small_dataframe
from millrace.sources.exports import AD_SPEND, WEB_SESSIONS
from millrace.sources.store import Table, TableStore, small_scans, without_large_sorts

log = logging.getLogger(__name__)

RAW_SESSIONS = Table("raw_sessions", partition_by="event_date")
RAW_SPEND = Table("raw_spend")

_SCALAR_COLUMNS = (
    "date_text",
    "full_visitor_id",
    "visit_id",
    "visit_number",
    "visit_start_time",
    "channel_grouping",
)
_NESTED_COLUMNS = ("totals", "traffic_source", "device", "hits")

# At or above this row count, a separate file is several times smaller than the same rows as shuffle data.
_MIN_ROWS_PER_FILE = 1_000


@dataclass(frozen=True)
class ShardRange:
    """An inclusive range of shard suffixes in lexicographic order, which excludes intraday shards."""

    first: str
    last: str

    def holds(self) -> Column:
        return col("shard_suffix").between(self.first, self.last)


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    @classmethod
    def looking_back(cls, last: date, days: int) -> DayRange:
        if days < 1:
            raise ValueError("the look-back must cover at least one day")
        return cls(last - timedelta(days=days - 1), last)

    def holds(self, date_col: str) -> Column:
        return col(date_col).between(self.first, self.last)

    def partitions(self) -> set[str]:
        """Return the range as partition values for a date-partitioned table."""
        return {
            str(self.first + timedelta(days=offset))
            for offset in range((self.last - self.first).days + 1)
        }


# The reporting year loaded by default.
REPORTED_SHARDS = ShardRange("20160801", "20170801")
LAST_SPEND_DAY = date(2017, 7, 31)
SPEND_LOOKBACK_DAYS = 365
REPORTED_SPEND_DAYS = DayRange.looking_back(LAST_SPEND_DAY, SPEND_LOOKBACK_DAYS)

DEFAULT_SCAN_BUDGET_BYTES = 10**15


def is_on_time() -> Column:
    """Return a predicate that is true when an export row's shard suffix matches its date."""
    return expr("shard_suffix <=> date_text")


def raw_rows(export: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Project export rows to the raw table schema. A malformed date fails the job."""
    return export.select(
        parse_date_strict("date_text").alias("event_date"),
        *_SCALAR_COLUMNS,
        *_NESTED_COLUMNS,
        *extra_cols,
    )


def read_shards(
    spark: SparkSession, source_dir: str, shards: ShardRange | None
) -> DataFrame:
    """Read a shard range of the session export, or all of it. Partition pruning applies if it is partitioned by shard."""
    export = WEB_SESSIONS.read(spark, source_dir)
    return export if shards is None else export.filter(shards.holds())


def get_file_sizes(df: DataFrame) -> dict[str, int]:
    """Return the size of each file with rows in `df`, from Spark's existing listing. Only filter columns are read."""
    return dict(
        df.select("_metadata.file_path", "_metadata.file_size").distinct().collect()
    )


def is_clustered_by_shard(df: DataFrame) -> bool:
    """Check whether the scan has enough parallelism and can be written without a shuffle, one file per task and shard.

    The output files must be either few or large, so a shard may be delivered in any number of large splits.
    """
    spark = df.sparkSession
    keys = ("task", "shard_suffix")
    splits = (
        df.select(spark_partition_id().alias("task"), "shard_suffix")
        .groupBy(*keys)
        .count()
    )
    totals = splits.agg(
        zero_if_null(F.sum("count")), count("*"), *map(count_distinct, keys)
    )
    with small_scans(spark):
        row_count, split_count, task_count, shard_count = totals.first()
    max_splits = max(2 * (task_count + shard_count), row_count // _MIN_ROWS_PER_FILE)
    return (
        2 * task_count >= spark.sparkContext.defaultParallelism
        and split_count <= max_splits
    )


def write_by_day(
    store: TableStore,
    table: Table,
    export: DataFrame,
    *extra_cols: str,
    append: bool = False,
) -> None:
    """Write the `raw_rows` of an export with few files per date partition, reading its hits once.

    Hits are most of the data, and many times larger in a shuffle than in Parquet. If the input is clustered by shard,
    on-time rows are already grouped by date and are written without a shuffle. Late-arriving rows are staged
    in the null partition, and only that partition is then repartitioned by date.
    """
    write = store.append if append else store.replace
    if not is_clustered_by_shard(export):
        write(table, raw_rows(export, *extra_cols))
        return
    raw = raw_rows(export, *extra_cols, is_on_time().alias("on_time"))
    routed_rows = raw.withColumn(
        "event_date", expr("if(event_date IS NOT NULL AND on_time, event_date, NULL)")
    )
    with without_large_sorts(export):
        write(table, routed_rows.drop("on_time"), rebalance=False)
    store.replace_partitions(
        table, {None}, raw_rows(store.read(table, {None}), *extra_cols)
    )


def load_sessions(
    store: TableStore, export: DataFrame, budget_bytes: int = DEFAULT_SCAN_BUDGET_BYTES
) -> int:
    """Overwrite the raw session table with the result of `read_shards`, and return the bytes scanned.

    Input is rejected before any write if it exceeds the budget, or if a required field is missing or has the wrong
    type in any file. A malformed date fails the load during the write. On failure, the stored table is unchanged.
    """
    file_sizes = get_file_sizes(export)
    scan_bytes = sum(file_sizes.values())
    if scan_bytes > budget_bytes:
        raise ScanBudgetExceededError(scan_bytes, budget_bytes)
    WEB_SESSIONS.verify(store.spark, file_sizes, (*_SCALAR_COLUMNS, *_NESTED_COLUMNS))
    try:
        write_by_day(store, RAW_SESSIONS, export)
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise MalformedValueError(
            error.getMessageParameters()["errorMessage"]
        ) from error
    store.commit()
    return scan_bytes


def load_spend(
    store: TableStore,
    spend: DataFrame,
    date_range: DayRange | None = REPORTED_SPEND_DAYS,
) -> int:
    """Overwrite the raw spend table with the records in `date_range` (all if None), and return the row count."""
    conformed = AD_SPEND.conform(spend)
    store.publish(
        RAW_SPEND,
        (
            conformed
            if date_range is None
            else conformed.filter(date_range.holds("spend_date"))
        ),
    )
    row_count = store.read(RAW_SPEND).count()
    log.info("loaded %d rows into %s", row_count, RAW_SPEND.name)
    return row_count


def compute_control_totals(raw: DataFrame, *keys: str) -> DataFrame:
    """Compute control totals of raw rows for reconciliation with the source system."""
    return raw.groupBy(*keys).agg(
        count("*").alias("row_count"),
        F.sum(hit_count()).alias("hit_count"),
        zero_if_null(F.sum("totals.transaction_revenue")).alias("revenue_micros"),
    )


def raw_sessions_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the reporting year's shards, and return the stored rows with one scalar from each nested column."""
    store = TableStore.temporary(spark)
    load_sessions(store, read_shards(spark, source_dir, REPORTED_SHARDS))
    return store.read(RAW_SESSIONS).select(
        "event_date",
        *_SCALAR_COLUMNS,
        "totals.transaction_revenue",
        "traffic_source.source",
        "device.device_category",
        array_size(ACTIONS).cast("bigint").alias("hit_count"),
    )


def raw_sessions_reload(
    spark: SparkSession,
    source_dir: str,
    reload_range: ShardRange = ShardRange("20170101", "20170630"),
) -> DataFrame:
    """Load the reporting year, then overwrite it with `reload_range`. The daily totals cover only the reload."""
    store = TableStore.temporary(spark)
    for shards in (REPORTED_SHARDS, reload_range):
        load_sessions(store, read_shards(spark, source_dir, shards))
    return compute_control_totals(store.read(RAW_SESSIONS), "event_date")


def raw_load_scan_budget(
    spark: SparkSession, source_dir: str, budgets: tuple[int, ...] = (1, 8_000_000_000)
) -> DataFrame:
    """Attempt the raw load under each byte budget, and report whether it was accepted and how many rows it wrote."""
    export = read_shards(spark, source_dir, REPORTED_SHARDS)
    input_row_count = export.count()
    attempts = []
    for budget in budgets:
        store = TableStore.temporary(spark)
        try:
            scan_bytes = load_sessions(store, export, budget)
        except ScanBudgetExceededError as error:
            log.warning("refused: %s", error)
            scan_bytes = error.scan_bytes
        accepted = store.has(RAW_SESSIONS)
        attempts.append(
            (
                budget,
                input_row_count,
                scan_bytes,
                accepted,
                store.read(RAW_SESSIONS).count() if accepted else 0,
            )
        )
    schema = "budget_bytes bigint, selected_rows bigint, scan_bytes bigint, accepted boolean, rows_written bigint"
    return create_small_dataframe(spark, attempts, schema)


def spend_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all spend records, overwrite them with the last 365 days, and return the resulting raw table."""
    store = TableStore.temporary(spark)
    spend = AD_SPEND.read_verified(spark, source_dir)
    for date_range in (None, REPORTED_SPEND_DAYS):
        load_spend(store, spend, date_range)
    return store.read(RAW_SPEND)
