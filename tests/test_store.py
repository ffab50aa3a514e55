"""Tests for table publishing and the scratch directory shared by executors."""

from __future__ import annotations

from datetime import date
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, md5, sha2

from millrace.errors import ConcurrentWriteError, TableNotFoundError, InvalidInputError
from millrace.operators.frames import create_small_dataframe
from millrace.operators.keysets import KeySet
from millrace.operators.removal import delete_rows
from millrace.session import setting
from millrace.sources.scratch import materialise, create_scratch_folder
from millrace.sources.store import Table, TableStore
from tests.support import collect_sorted_tuples

DAILY = Table("daily", partition_by="day", cluster_by=("name",))
MONDAY = date(2017, 1, 2)
TUESDAY = date(2017, 1, 3)


@pytest.fixture
def rows(spark):
    return lambda *records: create_small_dataframe(
        spark, records, "day date, name string"
    )


@pytest.fixture
def reader(spark, tmp_path):
    return lambda: TableStore(spark, str(tmp_path / "store"))


def test_write_is_visible_to_readers_only_after_commit(store, reader, rows):
    store.replace(DAILY, rows((MONDAY, "a")))
    with pytest.raises(TableNotFoundError):
        reader().read(DAILY)
    store.commit(batch=7)
    assert collect_sorted_tuples(reader().read(DAILY)) == [(MONDAY, "a")]
    assert reader().notes == {"batch": 7}


def test_reader_keeps_snapshot_when_table_is_replaced(store, reader, rows):
    store.publish(DAILY, rows((MONDAY, "old")))
    snapshot_df = reader().read(DAILY)
    store.publish(DAILY, rows((TUESDAY, "new")))
    assert collect_sorted_tuples(snapshot_df) == [(MONDAY, "old")]
    assert collect_sorted_tuples(reader().read(DAILY)) == [(TUESDAY, "new")]
    assert len(store.unused_folders()) == 1


def test_replace_partitions_does_not_rewrite_other_partitions(store, rows):
    store.publish(DAILY, rows((MONDAY, "a"), (TUESDAY, "b"), (None, "c")))
    files = store.read(DAILY, {str(MONDAY)}).inputFiles()
    store.replace_partitions(DAILY, {str(TUESDAY), None}, rows((None, "d")))
    assert collect_sorted_tuples(store.read(DAILY)) == [(None, "d"), (MONDAY, "a")]
    assert store.partitions(DAILY) == {str(MONDAY), None}
    assert store.read(DAILY, {str(MONDAY)}).inputFiles() == files


def test_replaced_partitions_of_active_load_are_listed_as_unused(store, rows):
    store.publish(DAILY, rows((MONDAY, "a"), (TUESDAY, "b")))
    (replaced_file,) = store.read(DAILY, {str(TUESDAY)}).inputFiles()
    store.replace_partitions(DAILY, {str(TUESDAY)}, rows((TUESDAY, "c")))
    (unused_dir,) = store.unused_folders()
    assert (
        unused_dir.endswith(f"day={TUESDAY}")
        and unused_dir.removeprefix("file:") in replaced_file
    )


def test_second_concurrent_writer_fails(store, reader, rows):
    concurrent_writer = reader()
    store.publish(DAILY, rows((MONDAY, "first")))
    with pytest.raises(ConcurrentWriteError):
        concurrent_writer.publish(DAILY, rows((MONDAY, "second")))
    assert collect_sorted_tuples(reader().read(DAILY)) == [(MONDAY, "first")]


def test_empty_table_preserves_schema(store, reader, rows):
    store.publish(DAILY, rows())
    assert reader().read(DAILY).dtypes == [("day", "date"), ("name", "string")]
    assert reader().read(DAILY).isEmpty()


def test_small_partition_is_written_as_one_sorted_file(store, rows):
    store.publish(DAILY, rows(*((MONDAY, name) for name in "dbeac")).repartition(4))
    (file,) = store.read(DAILY).inputFiles()
    assert pq.ParquetFile(file.removeprefix("file://")).read()[
        "name"
    ].to_pylist() == list("abcde")


def test_large_partition_is_written_by_multiple_tasks(spark, store):
    single_day_df = spark.range(0, 50_000, numPartitions=8).select(
        lit(MONDAY).alias("day"), F.hex("id").alias("name")
    )
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k"):
        store.publish(DAILY, single_day_df)
    assert len(store.read(DAILY).inputFiles()) > 2
    assert store.read(DAILY).count() == 50_000


def test_write_without_rebalance_uses_small_input_splits(spark, store, tmp_path):
    name_col = concat(
        *(sha2(concat(F.hex("id"), lit(salt)), 512) for salt in "wxyz")
    ).alias("name")
    input_40mb_df = spark.range(80_000, numPartitions=1).select(
        lit(MONDAY).alias("day"), name_col
    )
    input_40mb_df.write.option("parquet.block.size", 2**21).parquet(
        path := str(tmp_path / "in"), compression="none"
    )
    original_max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with setting(spark, "spark.sql.files.minPartitionNum", 1):
        store.replace(DAILY, spark.read.parquet(path), rebalance=False)
    rows_per_file = [
        count
        for _, count in store.read(DAILY)
        .groupBy("_metadata.file_path")
        .count()
        .collect()
    ]
    assert sum(rows_per_file) == 80_000 and max(rows_per_file) < 40_000
    assert (
        spark.conf.get("spark.sql.files.maxPartitionBytes")
        == original_max_partition_bytes
    )


def test_partition_rewritten_by_delete_is_compressed(spark, store):
    keyed_df = spark.range(20_000).select(
        lit(MONDAY).alias("day"), md5(F.hex("id")).alias("name")
    )
    store.replace(DAILY, keyed_df)
    delete_rows(store, DAILY, KeySet(keyed_df.filter("name = md5('0')"), ["name"]))
    file_stats = (
        store.read(DAILY)
        .groupBy("_metadata.file_path", "_metadata.file_size")
        .count()
        .collect()
    )
    assert sum(count for *_, count in file_stats) == 19_999
    assert sum(size for _, size, _ in file_stats) < 0.6 * 32 * 20_000


def test_root_path_supports_spaces_and_commas(spark, tmp_path, rows):
    root = str(tmp_path / "shop data, 2017")
    TableStore(spark, root).publish(DAILY, rows((MONDAY, "a"), (TUESDAY, "b")))
    assert collect_sorted_tuples(TableStore(spark, root).read(DAILY)) == [
        (MONDAY, "a"),
        (TUESDAY, "b"),
    ]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialise(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(InvalidInputError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "anything")
