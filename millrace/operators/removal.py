"""Row-level deletes that do not shuffle the retained rows.

Only keys are shuffled for matching. This gives the file and row position of each row to delete, and the positions
are aggregated into bitmasks. The files are then rewritten without the marked rows. Any number of rows can be
deleted: files are processed in as many passes as needed for each pass's masks to fit in a broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col

from millrace.operators.keysets import KeySet
from millrace.sources.scratch import materialise, scratch_scope
from millrace.sources.store import Partitions, Table, TableStore

# This many masks take about 100 MB as a hash table and cover at least 64 million stored rows.
MASKS_PER_PASS = 1_000_000

_ROW_BLOCK_KEYS = ["_file", "_stretch"]
_LEAST_HASH, _GREATEST_HASH = -(2**63), 2**63 - 1


def delete_rows(
    store: TableStore,
    table: Table,
    delete_keys: KeySet,
    within: Partitions | None = None,
    masks_per_pass: int = MASKS_PER_PASS,
) -> set[str | None]:
    """Delete rows by key from a partitioned table, optionally only `within` some partitions.

    Returns the affected partitions. Other partitions are not rewritten, and only their key columns are read.
    If no row matches, nothing is written.
    """
    candidate_partitions = {
        partition
        for partition in store.partitions(table)
        if within is None or partition in within
    }
    if delete_keys.is_empty or not candidate_partitions:
        return set()
    with scratch_scope():
        matched = delete_keys.keep_in(
            _with_row_positions(store.read(table, candidate_partitions))
        )
        masks = matched.groupBy(
            col(table.partition_by).cast("string").alias("_partition"), *_ROW_BLOCK_KEYS
        )
        masks = materialise(masks.agg(bit_or("_bit").alias("_mask")), "masks")
        # Collects one row per affected file, which is no more than Spark already listed to plan the scan.
        mask_counts = masks.groupBy("_file", "_partition").count().collect()
        affected_partitions = {partition for _, partition, _ in mask_counts}
        existing = store.read(table, affected_partitions)
        store.drop_partitions(table, affected_partitions)
        for start, end in _split_file_hash_ranges(
            ((file_hash, count) for file_hash, _, count in mask_counts), masks_per_pass
        ):
            in_range = col("_file").between(start, end)
            marked = (
                _with_row_positions(existing)
                .filter(in_range)
                .join(broadcast(masks.filter(in_range)), _ROW_BLOCK_KEYS, "left")
            )
            store.append(
                table,
                marked.filter("coalesce(_mask & _bit, 0) = 0").select(
                    *existing.columns
                ),
                rebalance=False,
            )
    return affected_partitions


def _with_row_positions(df: DataFrame) -> DataFrame:
    """Add each row's file path hash (`_file`), 64-row block index (`_stretch`) and bit in that block (`_bit`)."""
    return df.selectExpr(
        "*",
        "xxhash64(_metadata.file_path) AS _file",
        "_metadata.row_index DIV 64 AS _stretch",
        "shiftleft(1L, int(_metadata.row_index % 64)) AS _bit",
    )


def _split_file_hash_ranges(
    mask_counts: Iterable[tuple[int, int]], max_masks: int
) -> Iterator[tuple[int, int]]:
    """Yield ranges covering all file hashes, each with at most `max_masks` masks unless a single file has more."""
    start, masks_in_range = _LEAST_HASH, 0
    for file_hash, count in sorted(mask_counts):
        if masks_in_range and masks_in_range + count > max_masks:
            yield start, file_hash - 1
            start, masks_in_range = file_hash, 0
        masks_in_range += count
    if masks_in_range:
        yield start, _GREATEST_HASH
