"""Daily time series operators. Each key has at most one row per day, so the date range bounds its window size."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    sequence,
    unix_date,
    when,
)


def build_date_spine(spark: SparkSession, first: date, last: date) -> DataFrame:
    """Return one row per `day` from `first` to `last`, inclusive."""
    offsets = spark.range(0, (last - first).days + 1, numPartitions=1)
    return offsets.select(date_add(lit(first), col("id").cast("int")).alias("day"))


def fill_missing_days(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Add zero-filled rows so that every key has a row for each day from `first` to `last`, inclusive.

    The bounds default to the earliest and latest date across all keys; all rows must fall within them. Each row
    is exploded over the gap that follows it, which avoids building and joining a key-by-date grid.
    """
    global_window = Window.partitionBy()
    first = F.min(date_col).over(global_window) if first is None else first
    last = F.max(date_col).over(global_window) if last is None else last
    key_window = Window.partitionBy(*keys).orderBy(date_col)
    date_ranges = df.withColumns({"_first": first, "_last": last}).withColumns(
        {
            "_first": when(
                lag(date_col).over(key_window).isNull(), col("_first")
            ).otherwise(col(date_col)),
            "_last": coalesce(date_sub(lead(date_col).over(key_window), 1), "_last"),
        }
    )
    is_original_row = col("_day") == col(date_col)
    measure_cols = [name for name in df.columns if name not in (*keys, date_col)]
    return date_ranges.withColumn("_day", explode(sequence("_first", "_last"))).select(
        *keys,
        col("_day").alias(date_col),
        *(
            when(is_original_row, col(name)).otherwise(0).alias(name)
            for name in measure_cols
        ),
    )


def trailing_days_window(
    keys: Sequence[str], date_col: str, num_days: int, ending: int = 0
) -> WindowSpec:
    """Return a range window of `num_days` calendar days that ends `ending` days after the current row's date."""
    return (
        Window.partitionBy(*keys)
        .orderBy(unix_date(date_col))
        .rangeBetween(ending - num_days + 1, ending)
    )
