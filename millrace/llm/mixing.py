"""Source mixing to target weights, using a multivariate hypergeometric splitting tree.

Each source forms a stream: its documents in hash order, repeated until the target is reached and split into
fixed-size blocks. This gives each source an exact block quota. A binary tree over the output shards splits the quotas
recursively, with each node sampling its left child's blocks without replacement. Each leaf gets a range of draw
indices per source, which a keyed permutation maps to blocks unique to that leaf. Shuffling each shard independently
is then equivalent to a global shuffle of the blocks, while each task only evaluates its own root-to-leaf path.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from millrace.errors import InvalidInputError
from millrace.functions import ColumnOrName, as_column
from millrace.llm.arrays import mix, make_hash_multipliers, concat_ranges
from millrace.llm.frames import (
    MOST_TASKS,
    nest_columns,
    hash_slice,
    exclusive_running_sum,
    unnest_columns,
    word_count,
)
from millrace.operators.frames import create_small_dataframe
from millrace.operators.skew import get_shuffle_parallelism
from millrace.sources.scratch import materialise

Source = str | None

# A recipe maps source sizes to target amounts. Sources are passed in code point order, nulls last.
Recipe = Callable[[Mapping[Source, int]], Mapping[Source, float]]

# Each splitting tree task holds one count per source, so a corpus with more sources than this is rejected.
MAX_SOURCES = 1_000_000

# NumPy's hypergeometric sampler requires fewer than 10^9 items; the block size is increased to stay under that limit.
_MAX_BLOCKS = 500_000_000
_FEISTEL_ROUNDS = 4


@dataclass(frozen=True)
class Mixture:
    """Mixing result. `rows` holds the documents; `sources` lists each `source` with its `source_size` and `target`."""

    rows: DataFrame
    sources: DataFrame


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    most_epochs: float,
) -> dict[Source, float]:
    """Allocate `total` by weight, capping each source at `most_epochs` times its size and redistributing the excess.

    Sources without a weight get a target of 0. If every source is capped, the targets sum to less than `total`.
    """
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, 0.0)
    remaining_budget = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        target = min(
            remaining_budget * positive_weights[source] / remaining_weight,
            Fraction(most_epochs) * sizes[source],
        )
        targets[source] = float(target)
        remaining_budget = remaining_budget - target
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def mix_sources(
    docs: DataFrame,
    recipe: Recipe,
    size: ColumnOrName | None = None,
    whole_documents: bool = True,
    block_size: int = 2048,
    shard_size: int = 4_000_000,
    seed: int = 0,
) -> Mixture:
    """Sample each `source` up to its target. Amounts are in units of `size`, by default the word count of `text`.

    Each row of `docs` appears once per draw, with `epoch` (zero-based), `taken` (the amount of the document used),
    `shard` and `shuffle_key` added, replacing any columns of the same name. Each shard is held in a single partition,
    sorted by `shuffle_key`. With `whole_documents`, each source is within half a document of its target. Otherwise,
    only the first `taken` units of its last document count, and the rounded target is met exactly.

    The result depends on the rows and the seed, not on partitioning or row order. Null is treated as its own source.
    Documents with a null or zero size, such as those with null or empty text, are never sampled. Rows with a duplicate
    or null ID count as separate documents; rows with the same ID and size are interchangeable. Empty input returns an
    empty mixture.
    """
    spark = docs.sparkSession
    rows = nest_columns(
        docs,
        col("source").cast("string").alias("source"),
        greatest(
            word_count() if size is None else as_column(size).cast("bigint"), lit(0)
        ).alias("size"),
    )
    sample_key = xxhash64(lit(seed), col("row.doc_id").cast("bigint"), "size")
    rows = rows.withColumns(
        {
            "stream": xxhash64("source"),
            "draw": sample_key,
            "slice": hash_slice(spark, sample_key),
        }
    )
    slices = materialise(
        rows.groupBy("source", "stream", "slice").agg(F.sum("size").alias("size")),
        "slices",
    )

    source_sizes = _collect_source_sizes(slices)
    targets = recipe({source: source_size for source, _, source_size in source_sizes})
    source_rows = [
        (*row, float(targets.get(row[0], 0)), round(targets.get(row[0], 0)))
        for row in source_sizes
    ]
    sources = create_small_dataframe(
        spark,
        source_rows,
        "source string, stream long, source_size long, target double, quota long",
    )

    quotas = {
        stream: quota
        for _, stream, source_size, _, quota in source_rows
        if source_size and quota > 0
    }
    total = sum(quotas.values())
    block_size = max(block_size, ceil(total / _MAX_BLOCKS))
    tree = SplittingTree(
        streams=np.array(list(quotas), np.int64),
        quotas=np.array(
            [-(-quota // block_size) for quota in quotas.values()], np.int64
        ),
        shards=max(1, ceil(total / shard_size)),
        seed=seed,
    )
    shard_ids = spark.range(
        tree.shards, numPartitions=min(tree.shards, get_shuffle_parallelism(spark))
    )
    blocks = shard_ids.mapInArrow(
        partial(_generate_shard_blocks, tree=tree),
        "stream bigint, block bigint, shard int",
    )

    position = col("start") + col("within")
    remaining_quota = col("quota") - position
    sampled = (
        rows.withColumn(
            "within", exclusive_running_sum("size", ["stream", "slice"], "draw")
        )
        .join(
            _plan_slice_epochs(slices, sources, blocks, block_size), ["stream", "slice"]
        )
        .filter(
            (col("size") > 0)
            & (
                2 * remaining_quota >= col("size")
                if whole_documents
                else remaining_quota > 0
            )
        )
        .withColumns(
            {
                "taken": (
                    col("size") if whole_documents else least("size", remaining_quota)
                ),
                "shard": expr(
                    f"shards[int((start + within) DIV {block_size} - start DIV {block_size})]"
                ),
                "shuffle_key": xxhash64(lit(seed), "stream", position),
            }
        )
    )
    mixed = (
        unnest_columns(sampled, "epoch", "taken", "shard", "shuffle_key")
        .repartitionById(min(tree.shards, MOST_TASKS), col("shard"))
        .sortWithinPartitions("shard", "shuffle_key")
    )
    return Mixture(mixed, sources.select("source", "source_size", "target"))


def _collect_source_sizes(slices: DataFrame) -> list[tuple[Source, int, int]]:
    """Collect (source, stream, size) tuples to the driver, sorted by source in code point order, nulls last."""
    rows = (
        slices.groupBy("source", "stream")
        .agg(F.sum("size"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(rows) > MAX_SOURCES:
        raise InvalidInputError(
            f"there are more than {MAX_SOURCES:,} sources; group them before mixing"
        )
    return sorted(map(tuple, rows), key=lambda row: (row[0] is None, row[0] or ""))


def _plan_slice_epochs(
    slices: DataFrame, sources: DataFrame, blocks: DataFrame, block_size: int
) -> DataFrame:
    """Return one row per stream, slice and epoch, with its `start` offset and the `shards` assigned to its blocks.

    Documents are already sorted by the join key, so the shard lookup does not shuffle them again.
    """
    return (
        slices.filter("size > 0")
        .select(
            "stream",
            "slice",
            "size",
            exclusive_running_sum("size", ["stream"], "slice").alias("before"),
        )
        .join(sources, "stream")
        .filter("before < quota")
        .withColumn(
            "epoch",
            expr("explode(sequence(0, int((quota - before - 1) DIV source_size)))"),
        )
        .withColumn("start", expr("epoch * source_size + before"))
        .withColumn("last", expr("least(start + size, quota) - 1"))
        .withColumn(
            "block",
            expr(f"explode(sequence(start DIV {block_size}, last DIV {block_size}))"),
        )
        .join(blocks.hint("shuffle_hash"), ["stream", "block"])
        .groupBy("stream", "slice", "epoch", "start", "quota")
        .agg(
            sort_array(collect_list(struct("block", "shard")))["shard"].alias("shards")
        )
        .hint("merge")
    )


@dataclass(frozen=True)
class SplittingTree:
    """Distributes each stream's block quota across shards so that shard sizes differ by at most one block."""

    streams: np.ndarray
    quotas: np.ndarray
    shards: int
    seed: int

    def share_of(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first draw index and the number of draws assigned to `shard` for each stream."""
        total = int(self.quotas.sum())
        starts = np.zeros_like(self.quotas)
        counts = self.quotas
        low, high = 0, self.shards
        while high - low > 1:
            middle = (low + high) // 2
            # Seed by node so that every leaf in its subtree computes the same split.
            rng = np.random.default_rng([self.seed, low, high])
            left_blocks = total * middle // self.shards - total * low // self.shards
            left_counts = rng.multivariate_hypergeometric(counts, left_blocks)
            if shard < middle:
                counts, high = left_counts, middle
            else:
                starts = starts + left_counts
                counts = counts - left_counts
                low = middle
        return starts, counts

    def blocks_of(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the stream ID and block index of each block assigned to `shard`."""
        starts, counts = self.share_of(shard)
        streams = np.repeat(self.streams, counts)
        return streams, _feistel_permute(
            concat_ranges(starts, counts),
            np.repeat(self.quotas, counts),
            streams,
            self.seed,
        )


def _generate_shard_blocks(
    batches: Iterator[pa.RecordBatch], tree: SplittingTree
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch["id"].to_pylist():
            streams, blocks = tree.blocks_of(shard)
            yield pa.record_batch(
                {
                    "stream": streams,
                    "block": blocks,
                    "shard": np.full(len(blocks), shard, np.int32),
                }
            )


def _feistel_permute(
    values: np.ndarray, limits: np.ndarray, keys: np.ndarray, seed: int
) -> np.ndarray:
    """Map each value through a keyed permutation of [0, limit), using its own key and limit.

    The Feistel network's domain size is a power of four, so it is reapplied to out-of-range results (cycle walking).
    """
    values = values.astype(np.uint64)
    keys = keys.view(np.uint64)
    half_bits = ((np.frexp(limits)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_constant in make_hash_multipliers(_FEISTEL_ROUNDS, seed):
            left, right = right, left ^ (
                mix(mix(right + round_constant) ^ keys[pending]) & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= limits[pending]]
    return values.astype(np.int64)
