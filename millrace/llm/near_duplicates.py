"""Cluster near-duplicate texts using tensored MinHash LSH, without enumerating the candidate pairs in a bucket.

1. Compute sketches in a single pass over the texts, then deduplicate texts with identical shingle sets.
2. Build LSH bucket keys from pairs of half keys, using only half keys shared with at least one other text.
3. Merge buckets with the same central text into a group, so each text is shuffled roughly once instead of once per
   hash table. Every bucket is fully contained in one group.
4. Cluster each group in one task, verifying matches against the full shingle sets, and emit one edge per text.

A group may be too large for one task. If the skew comes from shared boilerplate, regrouping by rare shingles (prefix
filtering) splits it. Groups that are still oversized consist of true near-duplicates and are split into tiles, with the
central text replicated to each tile. Texts connected to the centre need no comparison with each other, so only the
unmatched texts are compared with the rest of their buckets. As a result, no step drops a pair that collides in a hash
table, and the output does not depend on the tile size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from millrace.llm.arrays import (
    to_list_array,
    lengths_to_bounds,
    mix,
    run_bounds,
    segment_sums,
    rebatch_by_key,
)
from millrace.llm.frames import (
    nest_columns,
    document_key,
    join_skewed_to_aggregate,
    prefilter_by_ids,
    assign_component_ids,
    unnest_columns,
    with_texts,
)
from millrace.llm.minhash import SimilarityConfig, cluster_similar_texts
from millrace.llm.texts import SLICE_BYTES, TextBatch, apply_text_udf
from millrace.operators.dedupe import deduplicate_by_key
from millrace.operators.frames import union_by_name
from millrace.operators.skew import get_shuffle_parallelism
from millrace.sources.scratch import materialise

DEFAULT_SIMILARITY = SimilarityConfig()
TILE_WORDS = 500_000

# Per-text overhead, in words, added when sizing tiles so that the number of texts per tile is also bounded.
_WORDS_PER_TEXT = 100
_REACH_CLASS_RATIO = 1.01

_KEY_COLUMNS = ["doc_id", "text_hash"]
_TEXT_METADATA_COLUMNS = [*_KEY_COLUMNS, "n_shingles", "n_words", "rank"]


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    tile_words: int = TILE_WORDS,
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns one row per document with `doc_id`, `n_shingles`, `component_id` (the smallest id in the component),
    `kept` and `text_hash`.

    Texts are tokenised on ASCII whitespace, and only A-Z are lowercased. A text shorter than the shingle size yields
    one shingle. A null text, or one with no words, has no shingles and matches nothing. `tile_words` limits memory
    use per task and does not affect the result.

    If several rows share a `doc_id`, only the one with the most shingles is used. Every row with a null id is kept,
    with a null `component_id`. Other columns are ignored, and empty input produces an empty result.
    """
    schema = "n_words bigint, n_shingles bigint, digest binary, halves array<bigint>"
    sketch = apply_text_udf(
        partial(_compute_sketches, similarity=similarity), schema
    ).alias("sketch")
    sketches = materialise(
        docs.select(*document_key(), sketch).select(*_KEY_COLUMNS, "sketch.*"),
        "sketches",
    )
    unique_docs = deduplicate_by_key(
        sketches.filter("doc_id IS NOT NULL"),
        ["doc_id"],
        desc("n_shingles"),
        "text_hash",
    )
    distinct_sketches = materialise(
        deduplicate_by_key(unique_docs.filter("n_shingles > 0"), ["digest"], "doc_id"),
        "sets",
    )

    components = assign_component_ids(
        _links(distinct_sketches, docs, similarity, tile_words)
    )

    digest_components = distinct_sketches.join(
        components, col("doc_id") == col("node"), "left"
    )
    digest_components = digest_components.select(
        "digest", coalesce("component_id", "doc_id").alias("component_id")
    )
    labelled = union_by_name(
        join_skewed_to_aggregate(unique_docs, digest_components, "digest", "left"),
        sketches.filter("doc_id IS NULL"),
    )
    return labelled.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(component_id = doc_id, true) AS kept",
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return the rows of `docs` that `near_duplicates` marks as kept, deduplicated and with columns unchanged."""
    kept_keys = near_duplicates(docs, similarity).filter("kept").select(*_KEY_COLUMNS)
    nested_docs = nest_columns(docs, *document_key())
    deduplicated = deduplicate_by_key(
        nested_docs, _KEY_COLUMNS, xxhash64(col("row").cast("string"))
    ).join(kept_keys, _KEY_COLUMNS, "left_semi")
    return unnest_columns(
        union_by_name(deduplicated, nested_docs.filter("doc_id IS NULL"))
    )


def _compute_sketches(
    texts: TextBatch, similarity: SimilarityConfig
) -> dict[str, object]:
    words = texts.lowered().words()
    shingles = similarity.hashed_shingles(words)
    half_keys = similarity.halves(shingles)
    digests = np.column_stack(
        [
            segment_sums(hashes, shingles.bounds)
            for hashes in (shingles.values, mix(shingles.values))
        ]
    )
    return {
        "n_words": np.diff(words.bounds),
        "n_shingles": shingles.sizes,
        "digest": [digest.tobytes() for digest in digests],
        "halves": to_list_array(
            half_keys.ravel(), half_keys.shape[1] * np.arange(len(texts) + 1)
        ),
    }


def _links(
    distinct_sketches: DataFrame,
    docs: DataFrame,
    similarity: SimilarityConfig,
    tile_words: int,
) -> DataFrame:
    """Return enough (node, neighbour) edges to preserve the connected components of the similarity graph."""
    groups = _group_buckets(
        _build_lsh_buckets(distinct_sketches, similarity), tile_words
    )
    cells = groups.filter("tiles = 1").withColumn("cell", xxhash64("group"))
    oversized_lsh_groups = groups.filter("tiles > 1")
    if oversized_lsh_groups.isEmpty():
        return _join_cells(cells, docs, similarity)

    buckets = _build_prefix_filter_buckets(oversized_lsh_groups, docs, similarity)
    groups = _group_buckets(buckets, tile_words)
    oversized_prefix_groups = groups.filter("tiles > 1")
    centres = (
        oversized_prefix_groups.selectExpr("group", "group AS doc_id", "tile")
        .distinct()
        .join(groups.select(*_TEXT_METADATA_COLUMNS).distinct(), "doc_id")
    )
    tiles = union_by_name(groups, centres).withColumn("cell", xxhash64("group", "tile"))
    edges = _join_cells(union_by_name(cells, tiles), docs, similarity)
    if oversized_prefix_groups.isEmpty():
        return edges
    return edges.union(
        _join_cells(
            _build_unmatched_cells(buckets, oversized_prefix_groups, edges, tile_words),
            docs,
            similarity,
        )
    )


def _build_lsh_buckets(
    distinct_sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per text and LSH `bucket` where a collision is possible.

    Texts with the most frequent half keys get the lowest `rank`.
    """
    half_keys = distinct_sketches.select(
        "doc_id", posexplode("halves").alias("place", "half")
    )
    half_keys = half_keys.select(
        "doc_id", "half", (col("place") < similarity.collection_size).alias("is_left")
    )
    shared_half_keys = join_skewed_to_aggregate(
        half_keys, half_keys.groupBy("half").count().filter("count > 1"), "half"
    )
    half_keys_by_doc = shared_half_keys.groupBy("doc_id").agg(
        (-F.sum("count")).alias("rank"),
        expr("collect_list(half) FILTER (WHERE is_left) AS lefts"),
        expr("collect_list(half) FILTER (WHERE NOT is_left) AS rights"),
    )
    half_keys_by_doc = half_keys_by_doc.filter(
        "size(lefts) > 0 AND size(rights) > 0"
    ).hint("merge")
    return (
        materialise(
            half_keys_by_doc.join(distinct_sketches.drop("digest", "halves"), "doc_id"),
            "halves",
        )
        .repartition(get_shuffle_parallelism(distinct_sketches.sparkSession), "doc_id")
        .withColumn("left", explode("lefts"))
        .withColumn("right", explode("rights"))
        .select(*_TEXT_METADATA_COLUMNS, xxhash64("left", "right").alias("bucket"))
    )


def _build_prefix_filter_buckets(
    oversized_groups: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Bucket the texts of oversized groups by their rarest shingles, so that every similar pair shares a bucket.

    The rarest shingle that two texts share must be followed in both by enough others to reach the threshold (the
    positional filter of Xiao, Wang, Lin and Yu, 2008). Boilerplate shingles sort last, so they rarely form a bucket.
    A text's `reach` in a bucket is the size of the largest shingle set it could match if they share no rarer shingle.
    """

    def compute_shingles(texts: TextBatch) -> dict[str, pa.Array]:
        shingles = similarity.hashed_shingles(texts.lowered().words())
        return {"all": to_list_array(shingles.values.view(np.int64), shingles.bounds)}

    texts = materialise(
        oversized_groups.select(*_TEXT_METADATA_COLUMNS).distinct(), "crowded"
    )
    shingle_sets = with_texts(texts, prefilter_by_ids(docs, texts))
    shingle_sets = shingle_sets.select(
        "doc_id",
        apply_text_udf(compute_shingles, "all array<bigint>")["all"].alias("all"),
    )
    shingles = materialise(shingle_sets, "shingles").select(
        "doc_id", explode("all").alias("bucket")
    )
    percent = similarity.percent
    shingles_by_frequency_desc = sort_array(
        collect_list(struct("count", "bucket")), asc=False
    )["bucket"]
    entries = (
        join_skewed_to_aggregate(
            shingles, shingles.groupBy("bucket").count().filter("count > 1"), "bucket"
        )
        .groupBy("doc_id")
        .agg(shingles_by_frequency_desc.alias("shared"))
        .join(texts, "doc_id")
        .select(
            *_TEXT_METADATA_COLUMNS, posexplode("shared").alias("commoner", "bucket")
        )
        .withColumn(
            "reach",
            expr(f"(commoner + 1L) * {100 + percent} DIV {percent} - n_shingles"),
        )
        .filter(f"100 * reach >= {percent} * n_shingles")
    )
    entries = materialise(entries, "prefixes")
    entries = join_skewed_to_aggregate(
        entries,
        entries.groupBy("bucket").agg(F.min("n_shingles").alias("smallest")),
        "bucket",
    )
    return materialise(
        entries.filter("reach >= smallest").select(
            *_TEXT_METADATA_COLUMNS, "bucket", "reach"
        ),
        "buckets",
    )


def _group_buckets(buckets: DataFrame, tile_words: int) -> DataFrame:
    """Merge buckets into groups and assign each member to a tile.

    A bucket's leader is its text with the lowest `rank`. The bucket's `group` is the id of the lowest-ranked leader
    across all buckets containing that text.
    """
    leaders = buckets.groupBy("bucket").agg(
        F.min(struct("rank", "doc_id")).alias("leader"), count("*").alias("n")
    )
    doc_leaders = (
        join_skewed_to_aggregate(buckets, leaders.filter("n > 1").drop("n"), "bucket")
        .select(*_TEXT_METADATA_COLUMNS, "leader")
        .distinct()
    )
    doc_leaders = materialise(doc_leaders, "leaders")
    centres = doc_leaders.groupBy(col("doc_id").alias("leader_id")).agg(
        F.min("leader")["doc_id"].alias("group")
    )
    members = join_skewed_to_aggregate(
        doc_leaders.withColumn("leader_id", col("leader.doc_id")), centres, "leader_id"
    )
    members = members.select("group", *_TEXT_METADATA_COLUMNS).distinct()
    tiled = join_skewed_to_aggregate(
        members,
        members.groupBy("group").agg(_tile_count(tile_words).alias("tiles")),
        "group",
    )
    return materialise(tiled.withColumn("tile", _tile_id("tiles")), "groups")


def _build_unmatched_cells(
    buckets: DataFrame, oversized_groups: DataFrame, edges: DataFrame, tile_words: int
) -> DataFrame:
    """Build comparison cells for texts in oversized groups that share a bucket but are not connected via a centre.

    The unmatched texts in a bucket are binned by `reach`, and each bin is compared only with texts within that size
    limit. Otherwise, a single short text would force every unmatched text that can match only it to be compared with
    the entire group.
    """
    matches = edges.selectExpr(
        "node AS doc_id", "neighbour AS group", "true AS is_reached"
    )
    centres = (
        oversized_groups.join(matches, ["doc_id", "group"], "left")
        .groupBy("doc_id")
        .agg(expr("min(group) FILTER (WHERE is_reached OR doc_id = group) AS centre"))
    )
    entries = buckets.join(centres, "doc_id").withColumn(
        "class", floor(log(_REACH_CLASS_RATIO, "reach"))
    )
    reach_bins = (
        entries.groupBy("bucket", "centre", "class")
        .agg(
            F.min("doc_id").alias("first"),
            F.max("reach").alias("furthest"),
            F.min("n_shingles").alias("smallest"),
        )
        .withColumn("main_centre", F.min("centre").over(Window.partitionBy("bucket")))
        .filter("(centre = main_centre) IS NOT TRUE")
        .selectExpr(
            "bucket",
            "struct(centre, class) AS strays",
            "first AS group",
            "furthest",
            "smallest",
        )
    )
    members = (
        join_skewed_to_aggregate(entries, reach_bins, "bucket")
        .withColumn(
            "is_stray", expr("centre <=> strays.centre AND class = strays.class")
        )
        .filter(
            "is_stray OR n_shingles <= furthest AND reach >= smallest AND (centre = strays.centre) IS NOT TRUE"
        )
        .groupBy("group", *_TEXT_METADATA_COLUMNS)
        .agg(bool_or("is_stray").alias("is_stray"))
    )
    members = materialise(members, "strays")
    counts = members.groupBy("group").agg(
        count("*").alias("n"),
        _tile_count(tile_words).alias("tiles"),
        _tile_count(tile_words, "is_stray").alias("stray_tiles"),
    )

    def explode_tile_ids(count_column: str) -> Column:
        return explode(sequence(lit(0), col(count_column) - 1))

    tiled = join_skewed_to_aggregate(members, counts.filter("n > 1"), "group")
    replicated_members = tiled.withColumns(
        {"tile": _tile_id("tiles"), "stray_tile": explode_tile_ids("stray_tiles")}
    )
    replicated_unmatched = tiled.filter("is_stray").withColumns(
        {"tile": explode_tile_ids("tiles"), "stray_tile": _tile_id("stray_tiles")}
    )
    return replicated_members.union(replicated_unmatched).withColumn(
        "cell", xxhash64("group", "tile", "stray_tile")
    )


def _tile_count(tile_words: int, predicate: str = "true") -> Column:
    """Return an aggregate expression for the number of tiles needed by a group's texts that match `predicate`."""
    total_words_sql = f"sum(n_words + {_WORDS_PER_TEXT}) FILTER (WHERE {predicate})"
    return expr(
        f"least(ceil({total_words_sql} / {tile_words}), ceil(count_if({predicate}) / 2))"
    )


def _tile_id(count_column: str) -> Column:
    return pmod(xxhash64("doc_id"), count_column)


def _join_cells(
    members: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    cells_by_doc = materialise(
        members.groupBy(*_KEY_COLUMNS, "rank").agg(collect_set("cell").alias("cells")),
        "cells",
    )
    edges = (
        with_texts(cells_by_doc, prefilter_by_ids(docs, cells_by_doc))
        .select(explode("cells").alias("cell"), "rank", "doc_id", "text")
        .repartition(get_shuffle_parallelism(docs.sparkSession), "cell")
        .sortWithinPartitions("cell", "rank", "doc_id")
        .mapInArrow(
            partial(_link_cells, similarity=similarity), "node bigint, neighbour bigint"
        )
    )
    return materialise(edges, "links")


def _link_cells(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "cell"):
        cell_bounds = run_bounds(batch["cell"].to_numpy())
        byte_offsets = lengths_to_bounds(pc.binary_length(batch["text"]).to_numpy())[
            cell_bounds[:-1]
        ]
        for start, end in pairwise(run_bounds(byte_offsets // SLICE_BYTES)):
            rows = batch[cell_bounds[start] : cell_bounds[end]]
            words = TextBatch.of(rows["text"]).lowered().words()
            nodes = rows["doc_id"].to_numpy()
            neighbours = nodes[
                cluster_similar_texts(
                    words, cell_bounds[start : end + 1] - cell_bounds[start], similarity
                )
            ]
            yield pa.record_batch({"node": nodes, "neighbour": neighbours}).filter(
                nodes != neighbours
            )
