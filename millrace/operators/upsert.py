"""Upserts into a partitioned table without a full rewrite."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from millrace.functions import ColumnOrName, as_column
from millrace.operators.dedupe import deduplicate_by_key, join_null_safe
from millrace.operators.keysets import KeySet
from millrace.operators.removal import delete_rows
from millrace.sources.scratch import materialise
from millrace.sources.store import Table, TableStore


def upsert(
    store: TableStore,
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    rank: ColumnOrName,
    *extra_cols: str,
) -> DataFrame:
    """Upsert `batch` into the table, keeping the row with the lowest `rank` for each key.

    Returns the result of `find_rows_to_upsert`. The final table does not depend on batch order, and
    replaying a batch writes nothing.
    """
    store.declare(table, like=batch)
    upserts = find_rows_to_upsert(store, table, batch, keys, rank, *extra_cols)
    if not upserts.isEmpty():
        delete_and_insert_rows(
            store, table, keys, outgoing=get_replaced_rows(upserts), incoming=upserts
        )
    return upserts


def find_rows_to_upsert(
    store: TableStore,
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    rank: ColumnOrName,
    *extra_cols: str,
) -> DataFrame:
    """Return the batch rows, at most one per key, that have a new key or a lower rank than the existing row.

    Null ranks lowest. The `displaced` struct holds the existing row's keys, partition column and `extra_cols`, and
    is null for a new key. Apart from the rank, no other table column is read. If the table is partitioned by one
    of the keys, only the partitions present in the batch are scanned.
    """
    if not store.folders(table):
        existing = store.read(table)
    else:
        batch_keys = KeySet(batch, keys, table.partition_by)
        existing = batch_keys.within_range(
            store.read(
                table, batch_keys.partitions if table.partition_by in keys else None
            )
        )
    rank_struct = struct(as_column(rank).alias("rank"))
    existing_row = struct(*dict.fromkeys((*keys, table.partition_by, *extra_cols)))
    existing_ranks = existing.select(
        *keys, existing_row.alias("displaced"), rank_struct.alias("_to_beat")
    )
    joined = join_null_safe(
        deduplicate_by_key(batch, keys, rank), existing_ranks, keys, "left"
    )
    should_upsert = coalesce(rank_struct < col("_to_beat"), lit(True))
    return materialise(joined.filter(should_upsert).drop("_to_beat"), "winners")


def get_replaced_rows(upserts: DataFrame) -> DataFrame:
    """Extract the captured columns of the replaced rows from a `find_rows_to_upsert` result."""
    return upserts.filter("displaced IS NOT NULL").select("displaced.*")


def delete_and_insert_rows(
    store: TableStore,
    table: Table,
    keys: Sequence[str],
    outgoing: DataFrame,
    incoming: DataFrame,
) -> None:
    """Delete the rows that `outgoing` identifies by key and partition, then insert `incoming`.

    Inserts add one file to a partition, and deletes rewrite it without the deleted rows. Retained rows are
    shuffled only to compact a partition that has accumulated too many files.
    """
    delete_keys = KeySet(outgoing, keys, table.partition_by)
    fragmented_partitions = store.fragmented(table)
    delete_rows(store, table, delete_keys, within=delete_keys.partitions)
    to_compact = store.read(table, fragmented_partitions)
    store.replace_partitions(
        table,
        fragmented_partitions,
        to_compact.union(incoming.select(*to_compact.columns)),
    )
