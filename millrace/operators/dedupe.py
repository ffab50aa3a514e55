"""Deduplication by key and null-safe joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from millrace.functions import ColumnOrName


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], *order: ColumnOrName
) -> DataFrame:
    """Return the first row per key in the given order. Null keys compare equal, and nulls sort first.

    Spark plans this as a window group limit on both sides of the shuffle. Each map task emits one row per
    key, so a reducer receives at most one row per key and map task, regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe left, semi or anti join, keeping the join key columns from `left`."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )
