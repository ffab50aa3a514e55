"""Skew-tolerant running aggregates over the preceding or following rows of a key.

A plain window would sort all sessions of a bot or a shared browser in a single task. Instead, skewed keys
are range-partitioned into slices. Boundaries depend on row counts rather than time intervals, so bursts
are split too. Each slice is its own window partition, and the aggregate of earlier slices is merged in from
a second window over one summary row per slice. Keys without skew are not split.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
)

from millrace.functions import ColumnOrName, as_column
from millrace.functions.measures import zero_if_null
from millrace.operators.skew import find_skewed_keys, get_shuffle_parallelism
from millrace.sources.scratch import materialise

# Added to every result. It increases with the sort order within a skewed key and is 0 for other keys.
# Grouping the result by the key and this column needs no further shuffle.
SLICE_COLUMN = "slice_no"

_SLICES_PER_TASK = 4


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial results can be merged. Null represents an empty range of rows."""

    value: Column
    fold: Callable[[ColumnOrName], Column]
    merge: Callable[[ColumnOrName, ColumnOrName], Column]

    def over(self, window: WindowSpec) -> Column:
        return self.merge(lit(None), self.fold(self.value).over(window))


def running_count_if(condition: ColumnOrName) -> RunningAggregate:
    """Build a running count of the rows that satisfy `condition`."""
    return RunningAggregate(
        as_column(condition).cast("int"),
        F.sum,
        lambda left, right: zero_if_null(left) + zero_if_null(right),
    )


def highest(value: ColumnOrName) -> RunningAggregate:
    """Build a running maximum, initially null. Pass a struct starting with the sort columns to get the latest row."""
    return RunningAggregate(as_column(value), F.max, greatest)


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Build a running minimum, initially null. Pass a struct starting with the sort columns to get the earliest row."""
    return RunningAggregate(as_column(value), F.min, least)


def look_back(
    rows: DataFrame, key: str, order: Sequence[str], **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows with the same key.

    `key` and `order` must be non-null and together identify a row; `order` should end with an ID. Rows
    with skewed keys are materialised, so select only the required columns first.
    """
    return _with_running_aggregates(rows, key, order, asc, aggregates)


def look_ahead(
    rows: DataFrame, key: str, order: Sequence[str], **aggregates: RunningAggregate
) -> DataFrame:
    """Like `look_back`, but aggregate over the following rows."""
    return _with_running_aggregates(rows, key, order, desc, aggregates)


def _with_running_aggregates(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    direction: Callable[[str], Column],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)

    def apply_aggregates(df: DataFrame, *partition_cols: str) -> DataFrame:
        row_window = preceding_frame.partitionBy(*partition_cols).orderBy(
            *map(direction, order)
        )
        return df.withColumns(
            {name: agg.over(row_window) for name, agg in aggregates.items()}
        )

    unsliced = rows.withColumn(SLICE_COLUMN, lit(0))
    skewed_keys = find_skewed_keys(rows, key, identity=(key, order[-1]))
    if not skewed_keys:
        return apply_aggregates(unsliced, key)

    is_skewed = col(key).isin(skewed_keys)
    repartitioned = rows.filter(is_skewed).repartitionByRange(
        _SLICES_PER_TASK * get_shuffle_parallelism(rows.sparkSession), key, *order
    )
    # Materialise because range boundaries are sampled and both uses below must see the same slices.
    sliced = materialise(
        repartitioned.withColumn(SLICE_COLUMN, spark_partition_id()), "slices"
    )

    # At most one row per range plus one per skewed key, so the broadcast size is bounded by the task count.
    slice_window = preceding_frame.partitionBy(key).orderBy(direction(SLICE_COLUMN))
    prefix_aggregates = (
        sliced.groupBy(key, SLICE_COLUMN)
        .agg(
            *(agg.fold(agg.value).alias(f"_{name}") for name, agg in aggregates.items())
        )
        .withColumns(
            {
                f"_{name}": agg.fold(f"_{name}").over(slice_window)
                for name, agg in aggregates.items()
            }
        )
    )
    return (
        apply_aggregates(unsliced.filter(~is_skewed).union(sliced), key, SLICE_COLUMN)
        .join(broadcast(prefix_aggregates), [key, SLICE_COLUMN], "left")
        .select(
            *unsliced.columns,
            *(
                agg.merge(f"_{name}", name).alias(name)
                for name, agg in aggregates.items()
            ),
        )
    )
