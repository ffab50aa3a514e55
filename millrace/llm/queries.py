"""Queries that run each operator on a full stored corpus with production settings and return per-document results.

The source directory contains `documents.parquet` (doc_id, text, lang, source, n_chars), `labels.parquet`
(doc_id, toxic) and `embeddings.parquet` (vec_id, embedding).
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    size,
)

from millrace.llm.embedding_duplicates import embedding_duplicates
from millrace.llm.frames import text_bytes, word_count
from millrace.llm.licences import scan_licences
from millrace.llm.mixing import Source, compute_capped_targets, mix_sources
from millrace.llm.near_duplicates import near_duplicates
from millrace.llm.packing import pack, explode_pieces
from millrace.llm.quality import fit_label_model, score_quality, add_quality_metrics
from millrace.llm.repeats import remove_duplicate_spans
from millrace.llm.secret_scan import fit_secret_forest, scan_secrets
from millrace.llm.sharding import assign_slots, equal_weights, shard_for_key
from millrace.llm.starter_findings import generate_synthetic_findings
from millrace.llm.toxicity import fit_toxicity, score_toxicity
from millrace.sources.scratch import materialise

SHARDS = 8


def read_table(
    spark: SparkSession, source_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table_name}.parquet")


def standard_recipe(sizes: Mapping[Source, int]) -> dict[Source, float]:
    """Allocate 1.5x the corpus size across sources, cycling through weights 5, 2 and 1, capped at two epochs each."""
    weights = dict(zip(sizes, cycle((5, 2, 1))))
    return compute_capped_targets(
        sizes, weights, total=1.5 * sum(sizes.values()), most_epochs=2
    )


def minhash_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.75 on five-word shingles."""
    return near_duplicates(read_table(spark, source_dir)).drop("text_hash")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity probability. Labels for 20% of the documents are held out for evaluation."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, source_dir).select("doc_id", "text")
    model = fit_toxicity(
        docs, read_table(spark, source_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "top_term",
    )


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's detected secrets and masked text, using the `source` column as the file path."""
    forest = fit_secret_forest(generate_synthetic_findings(spark))
    return scan_secrets(
        read_table(spark, source_dir), forest, path="source"
    ).selectExpr(
        "doc_id",
        "n_candidates",
        "bigint(size(secrets)) AS n_secrets",
        "to_json(secrets) AS secrets",
        "masked_text",
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return per-document statistics after removing spans of 50 bytes or more that occur in an earlier document."""
    return remove_duplicate_spans(
        read_table(spark, source_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        length(text_bytes()).cast("bigint").alias("n_bytes"),
        (length(text_bytes()) - length("kept_bytes")).cast("bigint").alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under `standard_recipe`, including repeats."""
    docs = read_table(spark, source_dir).select(
        "doc_id", col("source").cast("string"), word_count().alias("size")
    )
    # Materialise so that the generated row ids are stable and can distinguish duplicate rows.
    doc_sizes = materialise(
        docs.withColumn("row_no", monotonically_increasing_id()), "sizes"
    )
    mixture = mix_sources(
        doc_sizes, standard_recipe, size="size", whole_documents=False
    )
    sample_counts = mixture.rows.groupBy("row_no").agg(
        F.sum("taken").alias("taken"), count("*").alias("times_drawn")
    )
    sources = mixture.sources.withColumnRenamed("source", "name")
    return (
        doc_sizes.join(sample_counts, "row_no", "left")
        .join(sources, col("source").eqNullSafe(col("name")))
        .select(
            "doc_id", "size", "source_size", "target", "taken", "times_drawn", "source"
        )
        .fillna(0, ["taken", "times_drawn"])
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's basic metrics, filter result and quality score from the label model."""
    metrics_df = materialise(
        add_quality_metrics(
            read_table(spark, source_dir).select("doc_id", "text")
        ).drop("text"),
        "measures",
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return score_quality(metrics_df, fit_label_model(metrics_df)).select(
        "doc_id", *metric_cols, "base_failed", "kept", "quality"
    )


def rendezvous_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's shard and slot across eight equally weighted shards, and its shard if a ninth is added."""
    docs = read_table(spark, source_dir).select(
        "doc_id",
        (octet_length(text_bytes()).cast("bigint") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assignments = assign_slots(docs, equal_weights(SHARDS))
    return assignments.withColumn(
        "grown_shard", shard_for_key("doc_id", equal_weights(SHARDS + 1))
    )


def licence_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's licences from key phrases only (`base_labels`) and from phrases and notices (`labels`)."""
    return scan_licences(
        read_table(spark, source_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.word) AS first_word",
        "array_max(phrases.word) AS last_word",
        "array_join(sort_array(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(phrases.label, notices.label)), ',') AS labels",
        "score",
    )


def lattice_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each embedding's neighbour count at cosine similarity >= 0.9 and its connected component."""
    return embedding_duplicates(read_table(spark, source_dir, "embeddings"))


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 1,024-token sequences, with a checksum of its token ids."""
    return explode_pieces(pack(read_table(spark, source_dir))).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


QUERIES = {
    query.__name__: query
    for query in (
        quality_verdicts,
        toxicity_scores,
        minhash_near_duplicates,
        lattice_near_duplicates,
        repeated_passages,
        secret_findings,
        licence_labels,
        source_mix,
        rendezvous_shards,
        packed_pieces,
    )
}
