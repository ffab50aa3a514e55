"""DataFrame helpers shared across operators, implemented with built-in Spark functions only."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    inline,
    lit,
    pmod,
    regexp_count,
    shiftright,
    struct,
    xxhash64,
)

from millrace.functions import ColumnOrName
from millrace.operators.components import connected_components
from millrace.operators.dedupe import deduplicate_by_key
from millrace.operators.skew import get_shuffle_parallelism

# Spark's scheduler slows down beyond about this many tasks in a stage.
MOST_TASKS = 200_000
_SLICES_PER_TASK = 4

# Maximum number of 64-bit words in a prefilter bitmap, regardless of corpus size.
BITMAP_WORDS = 2**18


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def text_bytes(column: str = "text") -> Column:
    return text_or_empty(column).cast("binary")


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace. Returns 0 for null."""
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def document_key() -> list[Column]:
    """Return the composite key (`doc_id`, `text_hash`), which distinguishes documents even if an id is reused."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_bytes()).alias("text_hash"),
    ]


def with_texts(keys_df: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Join binary `text` onto `keys_df` by document key, after deduplicating `docs_df`."""
    join_keys = ["doc_id", "text_hash"]
    texts_df = deduplicate_by_key(
        docs_df.select(*document_key(), text_bytes().alias("text")), join_keys, "doc_id"
    )
    return texts_df.join(keys_df.hint("merge"), join_keys)


def prefilter_by_ids(
    docs_df: DataFrame, ids_df: DataFrame, num_words: int = BITMAP_WORDS
) -> DataFrame:
    """Return `doc_id` and `text` for a superset of the documents in `ids_df`, without shuffling any text.

    Each id sets one bit in a broadcast bitmap (a single-hash Bloom filter). False positives increase as the bitmap
    fills, so an exact join must follow.
    """
    id_hash = xxhash64(col("doc_id").cast("bigint"))
    word_idx = pmod(shiftright(id_hash, 6), lit(num_words))
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(id_hash, lit(64)).cast("int")
    )
    bitmap_df = ids_df.groupBy(word_idx.alias("place")).agg(bit_or(bit).alias("mask"))
    might_contain = (word_idx == col("place")) & (col("mask").bitwiseAND(bit) != 0)
    return docs_df.select("doc_id", "text").join(
        broadcast(bitmap_df), might_contain, "left_semi"
    )


def nest_columns(df: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with `extra_cols`."""
    return df.select(struct("*").alias("row"), *extra_cols)


def unnest_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Restore the columns nested by `nest_columns` and append `extra_cols`, replacing same-named columns in place."""
    original_names = df.schema["row"].dataType.names
    replaced = {name.lower() for name in original_names}.intersection(extra_cols)
    restored_cols = [
        col(name.lower()) if name.lower() in replaced else col("row")[name].alias(name)
        for name in original_names
    ]
    return df.select(
        *restored_cols, *(name for name in extra_cols if name not in replaced)
    )


def flatten_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` as a top-level column, replacing any column of the same name."""
    expanded_df = nest_columns(df, struct_col.alias("found")).select("row", "found.*")
    return unnest_columns(expanded_df, *expanded_df.columns[1:])


def estimate_num_partitions(
    spark: SparkSession, total_size: float, target_size: float
) -> int:
    """Return a partition count giving about `target_size` each, and at least the session's shuffle parallelism."""
    return max(
        get_shuffle_parallelism(spark), min(MOST_TASKS, ceil(total_size / target_size))
    )


def hash_slice(spark: SparkSession, hash_col: ColumnOrName) -> Column:
    """Range-partition a 64-bit hash into a few slices per task, numbered in hash order.

    A running total in hash order is the total of the preceding slices plus the running total within the slice.
    Neither window has to hold an entire group, and their sum is independent of the number of slices.
    """
    return shiftright(
        hash_col, 64 - (_SLICES_PER_TASK * get_shuffle_parallelism(spark)).bit_length()
    )


def exclusive_running_sum(
    value_col: str, partition_cols: list[str], *order_cols: ColumnOrName
) -> Column:
    """Sum `value_col` over the preceding rows of the window partition, excluding the current row."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - col(value_col)


def join_skewed_to_aggregate(
    skewed_df: DataFrame, agg_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to an aggregate with one or a few rows per key.

    Spark's skew join optimisation requires both sides to come directly from a shuffle, but Spark skips the shuffle for
    a side already partitioned by the key. Passing the aggregate through a generator hides that partitioning from the
    planner. The aggregate grows with the corpus, so it is never broadcast.
    """
    return skewed_df.join(
        agg_df.select(inline(array(struct("*")))).hint("merge"), join_key, how
    )


def assign_component_ids(edges_df: DataFrame) -> DataFrame:
    """Return the minimum connected node id as `component_id` for each linked `node` in `edges_df` (node, neighbour)."""
    components_df = connected_components(edges_df.select("node", "neighbour"))
    min_ids_df = components_df.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    return join_skewed_to_aggregate(components_df, min_ids_df, "component").select(
        "node", "component_id"
    )
