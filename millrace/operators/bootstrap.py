"""Exact bootstrap of group sums that distributes large groups across tasks.

Sampling n of n rows with replacement is a multinomial draw, which can be done in two stages: first allocate
the draws to buckets of values, then sample values within each bucket. Each bucket's task recomputes the
first stage from a shared seed and runs the second independently. Equal values are pre-aggregated into counts,
so the cost scales with the number of distinct values rather than the number of rows.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

VALUES_PER_BUCKET = 1_024
MAX_BUCKETS = 1_024

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def bootstrap_sums(
    counts: DataFrame,
    key: str,
    replicates: int,
    seed: int = 0,
    values_per_bucket: int = VALUES_PER_BUCKET,
) -> DataFrame:
    """Resample each group with replacement at its original size and return the `total` per group and `replicate`.

    `counts` must be a materialised table with the row `count` per grouping key and `value`. The result depends
    on those counts and the seed, not on the input partitioning.
    """
    num_buckets = min(MAX_BUCKETS, counts.count() // values_per_bucket + 1)
    counts = counts.select(
        key, "value", "count", pmod(xxhash64("value"), lit(num_buckets)).alias("bucket")
    )

    ordered_window = Window.partitionBy(key).orderBy("bucket")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_params = (
        counts.groupBy(key, "bucket")
        .agg(F.sum("count").alias("size"))
        .select(
            key,
            "bucket",
            (row_number().over(ordered_window) - 1).alias("place"),
            collect_list("size").over(unbounded_window).alias("sizes"),
            shiftrightunsigned(xxhash64(lit(seed), key), 1).alias("seed"),
        )
    )

    def resample(values: pd.DataFrame, params_pdf: pd.DataFrame) -> pd.DataFrame:
        params = params_pdf.iloc[0]
        totals = _resample_bucket_totals(
            values.sort_values("value"),
            params.sizes,
            params.place,
            params.seed,
            replicates,
        )
        return pd.DataFrame(
            {key: params[key], "replicate": range(replicates), "total": totals}
        )

    schema = (
        counts.select(key).schema.add("replicate", "integer").add("total", "double")
    )
    partial_sums = (
        counts.groupBy(key, "bucket")
        .cogroup(bucket_params.groupBy(key, "bucket"))
        .applyInPandas(resample, schema)
    )
    return partial_sums.groupBy(key, "replicate").agg(F.sum("total").alias("total"))


def _resample_bucket_totals(
    values: pd.DataFrame, sizes: np.ndarray, place: int, seed: int, replicates: int
) -> list[float]:
    sample_sizes = np.random.default_rng(seed).multinomial(
        sizes.sum(), sizes / sizes.sum(), replicates
    )[:, place]
    bucket_rng = np.random.default_rng([seed, place + 1])
    distinct_values = values["value"].to_numpy(float)
    probs = values["count"].to_numpy() / sizes[place]
    return [
        bucket_rng.multinomial(sample_size, probs) @ distinct_values
        for sample_size in sample_sizes
    ]
