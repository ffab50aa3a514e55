"""Skewed key detection and salted joins.

Skew is estimated from a sample. The estimate only affects how rows are partitioned; every row is still processed.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, log2

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from millrace.functions.keys import draw

# A key with fewer rows than this is not treated as skewed, regardless of its share of the rows.
MIN_SKEWED_ROWS_SETTING = "spark.millrace.leastHeavyRows"
DEFAULT_MIN_SKEWED_ROWS = 20_000

_MIN_SAMPLED_ROWS = 50


def get_shuffle_parallelism(spark: SparkSession) -> int:
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def find_skewed_keys(df: DataFrame, key: str, identity: Sequence[str]) -> list[object]:
    """Return the non-null keys with over half an average task's rows: at most twice as many keys as tasks."""
    return list(_estimate_skewed_key_shares(df, key, identity))


def compute_salt_counts(
    df: DataFrame, key: str, identity: Sequence[str]
) -> dict[object, int]:
    """Return a power-of-two salt count per key, so that no salt bucket has more rows than an average task.

    Keys that need no salting are omitted. The counts sum to less than twice the number of tasks.
    """
    num_tasks = get_shuffle_parallelism(df.sparkSession)
    shares = _estimate_skewed_key_shares(df, key, identity)
    return {
        value: 2 ** ceil(log2(share * num_tasks))
        for value, share in shares.items()
        if share * num_tasks > 1
    }


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    identity: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join `df`, whose join key may be skewed, to a `lookup` with one row per key.

    Skewed keys are salted by a hash of the `identity` columns, and only their lookup rows are replicated per salt.
    Spark's size estimate for the lookup ignores this replication, so a salted lookup is never broadcast.
    """
    salt_counts = compute_salt_counts(df, key, identity)
    if not salt_counts:
        return df.join(lookup, key, how)
    keys_by_count = {
        count: [value for value in salt_counts if salt_counts[value] == count]
        for count in set(salt_counts.values())
    }
    num_salts = coalesce(
        *(
            when(col(key).isin(values), count)
            for count, values in keys_by_count.items()
        ),
        lit(1),
    )
    salted_df = df.withColumn("_salt", pmod(F.hash(*identity), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def _estimate_skewed_key_shares(
    df: DataFrame, key: str, identity: Sequence[str]
) -> dict[object, float]:
    """Estimate each skewed key's share of all rows.

    Rows are sampled by a hash of the `identity` columns, which should be unique within a key. Spark
    pushes that filter below a deduplication on the same columns, so the estimate needs one narrow scan.
    """
    spark = df.sparkSession
    max_keys = 2 * get_shuffle_parallelism(spark)
    min_rows = int(
        spark.conf.get(MIN_SKEWED_ROWS_SETTING, str(DEFAULT_MIN_SKEWED_ROWS))
    )
    sample_rate = _MIN_SAMPLED_ROWS / max(min_rows, _MIN_SAMPLED_ROWS)
    key_counts = df.filter(draw(*identity) < sample_rate).rollup(key).count()
    top_counts = (
        key_counts.filter(f"count >= {min_rows * sample_rate}")
        .orderBy(desc("count"))
        .take(max_keys + 1)
    )
    # The rollup's grand total is the largest count, so it sorts first.
    total = top_counts[0]["count"] if top_counts else 0
    return {
        value: count / total
        for value, count in top_counts
        if value is not None and count * max_keys > total
    }
