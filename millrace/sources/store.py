"""Atomic publishing of Parquet tables, so that readers never see a partial write.

Every write goes to a new folder, `<root>/<table>/load=<id>/[<column>=<value>/]`. A journal lists the
folders that make up each table, and a commit atomically updates that list for all written tables. Data
files are never modified or deleted, so a failed job leaves the published tables unchanged.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import ExitStack, contextmanager, nullcontext
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, isnull, lit, spark_partition_id
from pyspark.sql.types import StructType

from millrace.errors import TableNotFoundError
from millrace.functions import ColumnOrName, as_column
from millrace.session import get_setting_as_bytes, setting
from millrace.sources.folders import Folder
from millrace.sources.journal import Journal
from millrace.sources.scratch import create_scratch_folder

# Partition column values as strings, with None for the null partition.
Partitions = Collection[str | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MIN_PARTITION_SIZE_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

# A partition spread across this many load folders is worth compacting.
_MOST_FOLDERS = 16

# With only a byte limit, row groups of narrow rows hold too many rows for effective data skipping or task splitting.
_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": 200_000}

# Corrections rewrite whole days and the old files are retained. Snappy cannot compress their hex keys and digits.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}

# Both are one eighth of Spark's defaults, so a task still reads the same number of small files.
_SMALL_SCAN_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.files.openCostInBytes": 2**19,
}

# Tasks with more rows than a small scan yields use concurrent writers instead of sorting. Each takes a few MB of heap.
MOST_SORTED_ROWS = 400_000
_MAX_OPEN_FILES = 64
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class Table:
    """A table's name and physical layout.

    The values of `partition_by` must be valid in a folder name without escaping. Rows are sorted by
    `cluster_by` within each file, so that filters on those columns can skip row groups.
    """

    name: str
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()


class TableStore:
    """A snapshot of the tables under one root as of the last commit, plus this instance's uncommitted writes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Folder(spark, root)
        self._journal = Journal(spark, f"{self._root.path}/_journal")
        self._tables: dict[str, dict[str, Any]] = dict(
            self._journal.state.get("tables", {})
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> TableStore:
        """Create an empty store that lasts for the lifetime of the Spark application."""
        return cls(spark, create_scratch_folder(spark, "store"))

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata recorded by earlier commits, such as the ID of the last applied micro-batch."""
        return self._journal.state.get("notes", {})

    @property
    def table_names(self) -> list[str]:
        return list(self._tables)

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def folders(self, table: Table) -> list[str]:
        """Return the table's data folders, relative to its base path."""
        return list(self._tables[table.name]["folders"]) if self.has(table) else []

    def last_load(self, table: Table) -> str | None:
        """Return the timestamp-prefixed name of the table's latest load, or None if it was never written."""
        return self._tables.get(table.name, {}).get("load")

    def partitions(self, table: Table) -> set[str | None]:
        """Return the non-empty partitions from metadata, without reading any data files."""
        return (
            {_parse_partition_value(folder) for folder in self.folders(table)}
            if table.partition_by
            else set()
        )

    def fragmented(self, table: Table) -> set[str | None]:
        """Return the partitions that have enough small files to need compaction."""
        folder_counts = Counter(map(_parse_partition_value, self.folders(table)))
        return {
            partition
            for partition, count in folder_counts.items()
            if count >= _MOST_FOLDERS
        }

    def read(self, table: Table, partitions: Partitions | None = None) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Later writes do not affect the result."""
        if not self.has(table):
            raise TableNotFoundError(
                f"{table.name} has not been published in {self._root.path}"
            )
        schema = StructType.fromJson(self._tables[table.name]["schema"])
        folders = [
            f
            for f in self.folders(table)
            if partitions is None or _parse_partition_value(f) in partitions
        ]
        if not folders:
            return (
                self.spark.range(0)
                .select(inline(array(lit(None).cast(schema.simpleString()))))
                .limit(0)
            )
        base_path = f"{self._root.path}/{table.name}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        # By default, Spark launches one task per folder just for file listing.
        with setting(
            self.spark,
            _LISTING_PARALLELISM_SETTING,
            self.spark.sparkContext.defaultParallelism,
        ):
            return reader.parquet(
                *(f"{base_path}/{folder}" for folder in folders)
            ).select(*schema.names)

    def declare(self, table: Table, like: DataFrame) -> None:
        """Create an empty table with the schema of `like` if the table does not exist."""
        if not self.has(table):
            self._tables[table.name] = {
                "schema": like.schema.jsonValue(),
                "folders": [],
            }

    def replace(self, table: Table, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the table with `df`. Data that is already grouped by partition needs no `rebalance`."""
        self._add(table, df, kept=[], rebalance=rebalance)

    def append(self, table: Table, df: DataFrame, rebalance: bool = True) -> None:
        self._add(table, df, kept=self.folders(table), rebalance=rebalance)

    def drop_partitions(self, table: Table, partitions: Partitions) -> None:
        """Drop partitions from an existing table. DataFrames previously read from them remain valid."""
        retained = [
            folder
            for folder in self.folders(table)
            if _parse_partition_value(folder) not in partitions
        ]
        self._tables[table.name] = {**self._tables[table.name], "folders": retained}

    def replace_partitions(
        self, table: Table, partitions: Partitions, df: DataFrame
    ) -> None:
        """Drop the given partitions, then append `df`. Existing files in other partitions are unchanged."""
        self._add(
            table,
            df,
            kept=[
                f
                for f in self.folders(table)
                if _parse_partition_value(f) not in partitions
            ],
        )

    def commit(self, **notes: Any) -> None:
        """Atomically publish all pending writes together with the `notes` metadata."""
        self._journal.record(tables=dict(self._tables), notes={**self.notes, **notes})

    def publish(self, table: Table, df: DataFrame) -> None:
        """Overwrite one table and commit."""
        self.replace(table, df)
        self.commit()

    def unused_folders(self) -> list[str]:
        """Return the unreferenced load and partition folders, which can be deleted once no job is running."""
        used = {
            f"{name}/{folder}"
            for name, entry in self._tables.items()
            for folder in entry["folders"]
        }
        used_loads = {_get_load_folder(folder) for folder in used}
        loads = [
            load for load in self._root.names("*/load=*") if load not in used_loads
        ]
        partitions = [
            f
            for f in self._root.names("*/load=*/*=*")
            if f not in used and _get_load_folder(f) in used_loads
        ]
        return [f"{self._root.path}/{folder}" for folder in sorted(loads + partitions)]

    def _add(
        self, table: Table, df: DataFrame, kept: list[str], rebalance: bool = True
    ) -> None:
        load = f"load={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        target = Folder(self.spark, f"{self._root.path}/{table.name}/{load}")
        _write(df, table, target, rebalance)
        if table.partition_by is None:
            new_folders = [load]
        else:
            new_folders = [
                f"{load}/{name}" for name in target.names(f"{table.partition_by}=*")
            ]
        self._tables[table.name] = {
            "schema": df.schema.jsonValue(),
            "folders": kept + new_folders,
            "load": load,
        }


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so that each task can sort its input in memory.

    Nested rows are about twenty times larger in memory than in Parquet. Settings already below the cap are kept.
    """
    with ExitStack() as stack:
        for name, max_bytes in _SMALL_SCAN_BYTES.items():
            stack.enter_context(
                setting(spark, name, min(max_bytes, get_setting_as_bytes(spark, name)))
            )
        yield


@contextmanager
def without_large_sorts(df: DataFrame) -> Iterator[None]:
    """Within this context, avoid sorts that could spill when `df` is written without a shuffle.

    A scan cannot split a row group, and the producer controls their size. If one is too large, tasks use concurrent
    writers, one per output partition. Only a task that exceeds the writer limit sorts its remaining rows.
    """
    spark = df.sparkSession
    with small_scans(spark):
        fits_in_memory = (
            df.groupBy(spark_partition_id())
            .count()
            .filter(col("count") > MOST_SORTED_ROWS)
            .isEmpty()
        )
    with setting(
        spark, _OPEN_FILES_SETTING, None if fits_in_memory else _MAX_OPEN_FILES
    ):
        yield


def _write(df: DataFrame, table: Table, target: Folder, rebalance: bool) -> None:
    """Write sorted, evenly sized files. Rebalancing co-locates each partition's rows and splits large partitions."""
    partition_by = [table.partition_by] if table.partition_by else []
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    # Without clustering columns, Spark adds its own sort on the partition column where needed.
    if table.cluster_by:
        df = df.sortWithinPartitions(*partition_by, *table.cluster_by)
    scan_context = (
        small_scans(df.sparkSession)
        if partition_by and not rebalance
        else nullcontext()
    )
    # By default, AQE would coalesce a small table into one task, which then writes hundreds of files sequentially.
    with scan_context, setting(
        df.sparkSession, _MIN_PARTITION_SIZE_SETTING, "8k" if partition_by else None
    ):
        writer = df.write.options(
            **_ROW_GROUP_OPTIONS, **_COMPRESSION_OPTIONS, **target.write_options
        )
        writer.parquet(target.path, partitionBy=partition_by)


def collect_partition_values(df: DataFrame, column: ColumnOrName) -> set[str | None]:
    """Collect a partition column's distinct values. There is one per day, week or month, regardless of row count."""
    return {
        row[0]
        for row in df.select(as_column(column).cast("string")).distinct().collect()
    }


def in_partitions(column_name: str, partitions: Partitions) -> Column:
    """Build a predicate on partition values, for data that is not physically partitioned by the column."""
    predicate = col(column_name).isin(
        sorted(partition for partition in partitions if partition is not None)
    )
    return predicate | isnull(column_name) if None in partitions else predicate


def _get_load_folder(folder: str) -> str:
    return "/".join(folder.split("/")[:2])


def _parse_partition_value(folder: str) -> str | None:
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else value
