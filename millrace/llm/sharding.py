"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998), using only built-in Spark functions.

Each shard is scored by hashing the record's key with the shard id, and the record goes to the highest-scoring shard.
Scores are independent of the other shards, so adding a shard or increasing its weight only moves records into it, and
removing one only moves its own records. The fraction of records moved is the minimum that the new weights allow.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    col,
    expr,
    lit,
    log,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from millrace.functions import ColumnOrName, as_column
from millrace.llm.frames import (
    nest_columns,
    hash_slice,
    exclusive_running_sum,
    unnest_columns,
)

# Maps shard id to weight. A shard's expected fraction of the keys equals its fraction of the total weight.
Weights = Mapping[int, float]


def equal_weights(num_shards: int) -> dict[int, float]:
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key: ColumnOrName, weights: Weights) -> Column:
    """Return the shard id for a key. Keys are hashed as strings, so 7 and '7' share a shard; null is a valid key."""
    if not weights or not all(0 < weight < inf for weight in weights.values()):
        raise ValueError(
            "there must be a shard, and every weight must be positive and finite"
        )
    # Maximising log(uniform) / weight selects each shard with probability proportional to its weight.
    shards = expr(
        f"array({', '.join(f'struct({n} AS shard, {float(w)}D AS weight)' for n, w in weights.items())})"
    )
    key_hashes = array_repeat(xxhash64(as_column(key).cast("string")), len(weights))

    def score_shard(shard: Column, key_hash: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key_hash, shard["shard"]), 12) + 0.5
        ) / 2**52
        return struct(
            (log(uniform) / shard["weight"]).alias("bid"), shard["shard"].alias("shard")
        )

    return array_max(zip_with(shards, key_hashes, score_shard))["shard"]


def assign_slots(
    records: DataFrame, weights: Weights, key: ColumnOrName = "doc_id"
) -> DataFrame:
    """Return `records` with their key's `shard` and a `slot`, a contiguous 0-based index within that shard.

    Slots are ordered by a hash of `doc_id` and numbered per hash bucket, so no task sorts an entire shard or all
    records of a hot key. Rows with a duplicate or null id get adjacent slots in unspecified order. No other column is
    read; existing `shard` and `slot` columns are replaced. Empty input produces an empty result.
    """
    sort_hash = xxhash64(lit("slot"), col("doc_id").cast("string"))
    sharded = nest_columns(
        records, shard_for_key(key, weights).alias("shard"), sort_hash.alias("draw")
    )
    sharded = sharded.withColumns(
        {"slice": hash_slice(records.sparkSession, "draw"), "count": lit(1)}
    )
    buckets = sharded.groupBy("shard", "slice").count()
    buckets = buckets.select(
        "shard",
        "slice",
        exclusive_running_sum("count", ["shard"], "slice").alias("first_slot"),
    )
    numbered = sharded.withColumn(
        "within", exclusive_running_sum("count", ["shard", "slice"], "draw")
    )
    with_slots = numbered.join(buckets, ["shard", "slice"]).withColumn(
        "slot", col("first_slot") + col("within")
    )
    return unnest_columns(with_slots, "shard", "slot")


def moves(
    records: DataFrame,
    old_weights: Weights,
    new_weights: Weights,
    key: ColumnOrName = "doc_id",
) -> DataFrame:
    """Return records that change shard under `new_weights`, with `from_shard` and `to_shard`. Needs no shuffle."""
    assignments = records.withColumns(
        {
            "from_shard": shard_for_key(key, old_weights),
            "to_shard": shard_for_key(key, new_weights),
        }
    )
    return assignments.filter("from_shard != to_shard")


def write_shards(
    records: DataFrame, path: str, weights: Weights, key: ColumnOrName = "doc_id"
) -> None:
    """Write Parquet to a new path, partitioned as `shard=<number>`. Large shards are written by multiple tasks."""
    records.withColumn("shard", shard_for_key(key, weights)).hint(
        "rebalance", "shard"
    ).write.parquet(path, partitionBy="shard")
