"""Build training sequences from raw documents: filter, deduplicate, mask secrets, mix and pack.

Each stage consumes the previous stage's output. Results are materialised as Parquet in the shared scratch directory,
so losing an executor recomputes at most part of one stage. All stages except the last preserve their input columns,
including arbitrary extra ones. Every stage processes texts without truncation and returns empty output for empty input.

    spark-submit corpus_pipeline.py --source FOLDER --output FOLDER
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from millrace.llm.frames import nest_columns, unnest_columns, word_count
from millrace.llm.mixing import mix_sources
from millrace.llm.near_duplicates import drop_near_duplicates
from millrace.llm.packing import pack, explode_pieces
from millrace.llm.quality import filter_by_quality
from millrace.llm.queries import read_table, standard_recipe
from millrace.llm.secret_scan import fit_secret_forest, scan_secrets
from millrace.llm.starter_findings import generate_synthetic_findings
from millrace.session import build_spark_session, get_setting_as_bytes, setting
from millrace.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    materialise_to_path,
)

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 1024**2


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules.

    Null and empty texts are dropped as too short. Nulls in other columns are ignored. Duplicates get the same result.
    """
    _limit_arrow_batch_size(spark)
    return filter_by_quality(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Texts that are null or have no words never match and are kept, as are all rows with a null id. Among rows that
    share an id, only the one with the most shingles can be kept, with ties broken by hash.
    """
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute `n_chars` for the masked texts. Other documents are unchanged and none are dropped.

    Null and empty texts pass through, a null source is treated as an empty path, and duplicates are masked identically.
    """
    forest = fit_secret_forest(generate_synthetic_findings(spark))
    scanned = scan_secrets(
        nest_columns(docs, "text", "source", "n_chars"), forest, path="source"
    )
    n_chars = expr("if(size(secrets) > 0, length(masked_text), n_chars)")
    return unnest_columns(
        scanned.withColumns({"text": col("masked_text"), "n_chars": n_chars}),
        "text",
        "n_chars",
    )


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that each source meets its target. Copies keep their `doc_id`.

    Null is treated as a separate source. Texts that are null or have no words are never sampled. Each row counts as a
    document, even if its id is null or duplicated.
    """
    sized_docs = nest_columns(docs, "doc_id", "source", word_count().alias("size"))
    return unnest_columns(mix_sources(sized_docs, standard_recipe, size="size").rows)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return one row per piece, with its token ids and their checksum.

    A null or empty text yields only the end token. Every row is packed, even if its id is null or duplicated.
    """
    _limit_arrow_batch_size(spark)
    return explode_pieces(pack(docs)).withColumn("ids_crc32", crc32("ids"))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size, since sending a batch to Python holds several copies of it in off-heap memory.

    Spark reads the setting only when a stage is evaluated, so it must stay set after this call. `run` restores it.
    """
    spark.conf.set(
        _BATCH_BYTES_SETTING,
        min(_BATCH_BYTES, get_setting_as_bytes(spark, _BATCH_BYTES_SETTING)),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", drop_copies),
    ("secret_scan", mask_credentials),
    ("source_mixing", mix_by_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in a source directory."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        path = f"{create_scratch_folder(spark, name)}/documents.parquet"
        # Clean up each stage's scratch tables as soon as its output is materialised.
        with scratch_scope(), setting(spark, _BATCH_BYTES_SETTING, None):
            docs = materialise_to_path(stage(spark, docs, sf_dir), path)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--source", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a new Parquet folder for the pieces of the sequences",
    )
    args = parser.parse_args()
    run(build_spark_session(), args.source).write.parquet(args.output)
