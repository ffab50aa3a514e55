"""Near-duplicate embedding detection using E8 lattice LSH, verified by exact cosine similarity.

Identical vectors are deduplicated first. Each distinct vector is assigned to its home cell and probed cells in every
hash table (see `lattice`). A task then compares each cell's home vectors with all vectors in that cell. A pair may
collide in many cells but is counted only at its first collision, which the task derives from the two vectors. Tasks
can therefore emit one count and one link per vector instead of materialising every pair.

Cells become skewed when a vector has many near-duplicates. Vectors within half the threshold angle of their centroid
form a ball, whose members all match by the triangle inequality and need no pairwise comparison. The rest of a skewed
cell is split into tiles, which are compared with each other and with the ball's tiles in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from millrace.llm.arrays import to_list_array, run_bounds, rebatch_by_key
from millrace.llm.frames import (
    join_skewed_to_aggregate,
    assign_component_ids,
    estimate_num_partitions,
)
from millrace.llm.lattice import LatticeTables, probes_home_cell
from millrace.operators.components import find_component_labels
from millrace.operators.dedupe import deduplicate_by_key
from millrace.operators.frames import union_by_name
from millrace.sources.scratch import materialise

TILE_VECTORS = 1024

# Unrelated vectors can also fill a few tiles, so only search for balls in cells larger than this.
_SKEW_THRESHOLD_TILES = 8

_PROBES_PER_TASK = 100_000
_FLOAT_TOLERANCE = 1e-9
_PROBE_COLUMNS = ("node", "copies", "ball", "slot")
_VALID_EMBEDDING_SQL = "exists(embedding, x -> x != 0) AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"


def embedding_duplicates(
    vectors_df: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    tile_vectors: int = TILE_VECTORS,
) -> DataFrame:
    """Return `n_links`, `component_id` (minimum connected id) and `kept` per row of `vectors_df` (vec_id, embedding).

    Pairs with a double-precision cosine similarity below `threshold` are never linked. Pairs at the threshold are found
    with probability `recall`, and closer pairs more often. `tile_vectors` caps task memory without changing the result.

    Null, empty and zero vectors, and those with null or non-finite values, are never linked; nor are vectors of
    different dimensions. Rows with the same `vec_id` are deduplicated to the greatest vector. Every row with a null id
    is kept, with a null component. Other columns are ignored, and empty input returns an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    spark = vectors_df.sparkSession
    # Keep single-precision input as is to halve the shuffle size.
    if vectors_df.select("embedding").dtypes[0][1] != "array<float>":
        vectors_df = vectors_df.withColumn(
            "embedding", col("embedding").cast("array<double>")
        )
    cleaned_df = vectors_df.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"if({_VALID_EMBEDDING_SQL}, embedding, NULL) AS vector",
    )
    deduped_df = deduplicate_by_key(
        cleaned_df.filter("vec_id IS NOT NULL"), ["vec_id"], desc("vector")
    )
    digest = struct(xxhash64("vector"), xxhash64(lit(1), "vector"))
    hashed_df = materialise(
        deduped_df.withColumn("digest", when(isnotnull("vector"), digest)), "vectors"
    )

    num_vectors = hashed_df.count()
    tables = LatticeTables.tuned(threshold, recall, num_vectors)
    num_partitions = estimate_num_partitions(
        spark, num_vectors * tables.tables * (1 + tables.probes), _PROBES_PER_TASK
    )
    distinct_df = (
        hashed_df.filter("vector IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
    )
    distinct_df = materialise(
        distinct_df.withColumn("cells", _cells_udf(tables)("vector")), "cells"
    )
    distinct_df = _assign_balls(distinct_df, threshold, tile_vectors)
    cell_links_df = (
        _visits(distinct_df, tile_vectors)
        .repartition(num_partitions, "room")
        .sortWithinPartitions("room", "node")
        .mapInArrow(
            partial(_compare_candidates, tables=tables, threshold=threshold),
            "node long, neighbour long, links long",
        )
    )
    ball_links_df = distinct_df.filter("ball_copies > copies").selectExpr(
        "node", "ball", "ball_copies - copies"
    )
    links_df = materialise(cell_links_df.union(ball_links_df), "links")

    summary_df = (
        distinct_df.join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(assign_component_ids(links_df), "node", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component_id, node) AS component",
        )
    )
    return union_by_name(
        join_skewed_to_aggregate(hashed_df, summary_df, "digest", "left"),
        cleaned_df.filter("vec_id IS NULL"),
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "coalesce(component = vec_id, true) AS kept",
    )


def _cells_udf(tables: LatticeTables):
    def compute_cell_keys(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        keys = np.empty((len(vectors), tables.tables * (1 + tables.probes)), np.int64)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            keys[rows] = tables.keys(
                _l2_normalise_rows(_to_scaled_matrix(vectors.take(rows)))
            ).reshape(len(rows), -1)
        return to_list_array(keys.ravel(), keys.shape[1] * np.arange(len(keys) + 1))

    return arrow_udf(compute_cell_keys, "array<bigint>")


def _assign_balls(
    distinct_df: DataFrame, threshold: float, tile_vectors: int
) -> DataFrame:
    """Add each vector's `ball` (the ball's minimum node id) and `ball_copies` (its size). Most balls are singletons."""
    probes_df = distinct_df.select("node", explode("cells").alias("cell"))
    skewed_cells_df = (
        probes_df.groupBy("cell")
        .count()
        .filter(col("count") > _SKEW_THRESHOLD_TILES * tile_vectors)
    )
    skewed_cells_df = materialise(skewed_cells_df, "crowded")
    if skewed_cells_df.isEmpty():
        return distinct_df.withColumns(
            {"ball": col("node"), "ball_copies": col("copies")}
        )

    largest_cell_df = (
        probes_df.join(skewed_cells_df, "cell")
        .groupBy("node")
        .agg(F.max(struct("count", "cell"))["cell"].alias("crowd"))
    )
    members_df = materialise(
        distinct_df.join(largest_cell_df, "node").select(
            "node", "copies", "crowd", _l2_normalise("vector")
        ),
        "crowds",
    )
    centroids_df = (
        members_df.select("crowd", posexplode("vector").alias("axis", "value"))
        .groupBy("crowd", "axis")
        .agg(F.sum(col("value").cast("decimal(8, 6)")).cast("double").alias("value"))
        .groupBy("crowd")
        .agg(sort_array(collect_list(struct("axis", "value")))["value"].alias("centre"))
    )
    cosine = expr(
        "aggregate(zip_with(vector, centre, (x, y) -> x * y), 0D, (total, term) -> total + term)"
    )
    in_ball_df = join_skewed_to_aggregate(
        members_df, centroids_df.select("crowd", _l2_normalise("centre")), "crowd"
    )
    in_ball_df = in_ball_df.filter(
        cosine >= sqrt((1 + threshold) / 2) + _FLOAT_TOLERANCE
    ).select("node", "copies", "crowd")
    in_ball_df = materialise(in_ball_df, "balls")
    balls_df = in_ball_df.groupBy("crowd").agg(
        F.min("node").alias("ball"), F.sum("copies").alias("ball_copies")
    )
    assigned_df = distinct_df.join(
        join_skewed_to_aggregate(in_ball_df, balls_df, "crowd").drop("copies", "crowd"),
        "node",
        "left",
    )
    singleton_defaults = {
        "ball": coalesce("ball", "node"),
        "ball_copies": coalesce("ball_copies", "copies"),
    }
    return materialise(assigned_df.withColumns(singleton_defaults), "cells")


def _l2_normalise(column: str) -> Column:
    norm_sql = f"aggregate({column}, 0D, (so_far, x) -> hypot(so_far, x))"
    scaled_sql = f"zip_with({column}, array_repeat({norm_sql}, size({column})), (x, length) -> try_divide(x, length))"
    return expr(scaled_sql).alias(column)


def _visits(distinct_df: DataFrame, tile_vectors: int) -> DataFrame:
    """Return one row per vector and comparison group (`room`), which is either a cell or a pair of its tiles.

    `side` distinguishes the two tiles of a pair and is otherwise 0. The tiles of an oversized cell's largest ball are
    numbered last and are never compared with each other.
    """
    probes_df = distinct_df.select(
        "node", "copies", "ball", "vector", posexplode("cells").alias("slot", "cell")
    )
    oversized_cells_df = (
        probes_df.groupBy("cell", "ball")
        .count()
        .groupBy("cell")
        .agg(
            F.sum("count").alias("all"), F.max(struct("count", "ball")).alias("largest")
        )
        .filter(col("all") > tile_vectors)
        .selectExpr(
            "cell",
            "largest.ball AS main_ball",
            f"ceil(largest.count / {tile_vectors}) AS ball_tiles",
            f"ceil((all - largest.count) / {tile_vectors}) AS other_tiles",
        )
    )
    # Materialise so that Spark knows this side of the join is small without first shuffling all the vectors.
    tiled_df = probes_df.join(
        materialise(oversized_cells_df, "crowded"), "cell", "left"
    ).fillna({"ball_tiles": 0, "other_tiles": 1})
    tile_sql = "if(ball = main_ball, other_tiles + pmod(xxhash64(node), ball_tiles), pmod(xxhash64(node), other_tiles))"
    num_paired_tiles_sql = "other_tiles + if(ball = main_ball, 0, ball_tiles)"
    return (
        tiled_df.filter("other_tiles > 0")
        .selectExpr(
            "*",
            f"{tile_sql} AS tile",
            f"explode(sequence(0, {num_paired_tiles_sql} - 1)) AS met",
        )
        .selectExpr(
            "xxhash64(cell, least(tile, met), greatest(tile, met)) AS room",
            "tinyint(sign(tile - met)) AS side",
            *_PROBE_COLUMNS,
            "vector",
        )
    )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each by a power of two so squares do not overflow or underflow."""
    matrix = (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compare_candidates(
    batches: Iterable[pa.RecordBatch], tables: LatticeTables, threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "room"):
        nodes, copies, balls, slots, sides = (
            batch[name].to_numpy() for name in (*_PROBE_COLUMNS, "side")
        )
        link_counts = np.zeros_like(nodes)
        neighbours = nodes.copy()
        for start, end in pairwise(run_bounds(batch["room"].to_numpy()).tolist()):
            table_idx, probe_idx = np.divmod(slots[start:end], 1 + tables.probes)
            if end - start == 1 or probe_idx.all():
                continue
            matrix = _to_scaled_matrix(batch["vector"][start:end])
            side = sides[start:end]
            ball = balls[start:end]
            home_idx = np.flatnonzero(probe_idx == 0)
            squared_norms = np.einsum("ij,ij->i", matrix, matrix)
            is_match = (
                matrix[home_idx]
                @ matrix.T
                / np.sqrt(squared_norms[home_idx, None] * squared_norms)
                >= threshold
            )
            is_match &= (side[home_idx, None] == -side) & (ball[home_idx, None] != ball)
            if is_match.any():
                left, right = _deduplicate_pairs(
                    is_match, home_idx, matrix, table_idx[0], tables
                )
                np.add.at(link_counts[start:end], left, copies[start:end][right])
                np.add.at(link_counts[start:end], right, copies[start:end][left])
                neighbours[start:end] = nodes[start:end][
                    find_component_labels(len(matrix), left, right)
                ]
        yield pa.record_batch(
            {"node": nodes, "neighbour": neighbours, "links": link_counts}
        ).filter(link_counts > 0)


def _deduplicate_pairs(
    is_match: np.ndarray,
    home_idx: np.ndarray,
    matrix: np.ndarray,
    table_idx: int,
    tables: LatticeTables,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matching (home row, candidate row) pairs that did not collide in an earlier hash table.

    If both vectors probe each other's home cell in this table, the pair is counted in the earlier row's home cell.
    """
    rows, right = np.nonzero(is_match)
    left = home_idx[rows]
    matched_idx = np.union1d(
        home_idx[is_match.any(axis=1)], np.flatnonzero(is_match.any(axis=0))
    )
    keys = np.zeros((tables.tables, len(matrix), 1 + tables.probes), np.int64)
    keys[:, matched_idx] = tables.keys(
        _l2_normalise_rows(matrix[matched_idx])
    ).swapaxes(0, 1)
    for prev_keys in keys[:table_idx]:
        is_new = ~(
            probes_home_cell(prev_keys[left], prev_keys[right])
            | probes_home_cell(prev_keys[right], prev_keys[left])
        )
        left, right = left[is_new], right[is_new]
    keep_mask = (left < right) | ~probes_home_cell(
        keys[table_idx][left], keys[table_idx][right]
    )
    return left[keep_mask], right[keep_mask]
