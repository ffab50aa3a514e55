"""Tests for the queries on stored corpora and for each pipeline stage. The credential used here is fake."""

from __future__ import annotations

import subprocess
import sys
from collections import Counter
from random import Random

import duckdb
import pyarrow as pa
import pytest
from pyspark import cloudpickle

import corpus_pipeline
from millrace.llm import licences, packing, queries, repeats, toxicity
from millrace.llm.__main__ import main
from millrace.operators.frames import create_small_dataframe
from millrace.session import setting
from millrace.sources.scratch import materialise
from millrace.specs import get_query_spec
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    apply_random_edits,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_tuples

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
LEADING_TYPES = {
    queries.minhash_near_duplicates: "bigint bigint bigint boolean",
    queries.toxicity_scores: "bigint boolean double int",
    queries.secret_findings: "bigint bigint bigint string string",
    queries.repeated_passages: "bigint bigint bigint bigint string",
    queries.source_mix: "bigint bigint bigint double bigint",
    queries.quality_verdicts: "bigint bigint bigint bigint bigint bigint boolean boolean",
    queries.rendezvous_shards: "bigint bigint bigint string int bigint int",
    queries.licence_labels: "bigint bigint bigint bigint bigint string string double",
    queries.lattice_near_duplicates: "bigint bigint bigint boolean",
    queries.packed_pieces: "bigint bigint bigint bigint bigint bigint bigint",
}


def write_corpus(spark, source_dir, ids):
    """Write each source table with the given IDs and nulls in all other columns, and return the directory path."""
    for name, schema in SCHEMAS.items():
        rows = [(row_id, *[None] * schema.count(",")) for row_id in ids]
        create_small_dataframe(spark, rows, schema).write.parquet(
            f"{source_dir}/{name}.parquet"
        )
    return str(source_dir)


@pytest.fixture(scope="module", params=[0, 3], ids=["empty", "null"])
def blank_corpus(spark, tmp_path_factory, request):
    return (
        write_corpus(spark, tmp_path_factory.mktemp("blank"), range(request.param)),
        request.param,
    )


@pytest.mark.parametrize("query", queries.QUERIES.values())
def test_query_returns_one_row_per_blank_document(spark, blank_corpus, query):
    source_dir, n_docs = blank_corpus
    result_df = query(spark, source_dir)
    assert " ".join(dtype for _, dtype in result_df.dtypes).startswith(
        LEADING_TYPES[query]
    )
    assert [row[0] for row in collect_sorted_tuples(result_df)] == list(range(n_docs))


def test_pipeline_returns_no_rows_for_blank_documents(spark, blank_corpus):
    assert corpus_pipeline.run(spark, blank_corpus[0]).isEmpty()


@pytest.mark.parametrize(
    "query", [query for query in LEADING_TYPES if get_query_spec(query)]
)
def test_query_matches_duckdb_on_sample_corpus(spark, medium_dir, query):
    conn = duckdb.connect()
    for name in SCHEMAS:
        conn.sql(f"CREATE VIEW {name} AS FROM '{medium_dir}/{name}.parquet'")
    assert_same_rows(
        query(spark, medium_dir), conn.sql(get_query_spec(query)).to_arrow_table()
    )


def test_cli_writes_query_result(spark, small_dir, tmp_path):
    main(["licence_labels", "--source", small_dir, "--output", str(tmp_path / "out")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        queries.licence_labels(spark, small_dir),
    )


def test_each_pipeline_stage_applies_its_transformation(spark):
    rng, password = Random(0), "7fk2Qx91LmZ0"
    clean_texts = [generate_prose(rng) for _ in range(40)]
    texts = [
        *clean_texts,
        f"{generate_prose(rng)} password={password} here.",
        clean_texts[0],
        apply_random_edits(rng, clean_texts[1], 1),
    ]
    texts += [generate_prose(rng).replace(" ", "### "), *EDGE_CASE_TEXTS]
    rows = [
        (doc_id, text, None, (None, "a")[doc_id % 2 == 0], len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(
        create_small_dataframe(spark, rows + rows[:1], SCHEMAS["documents"])
    )

    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialise(stage(spark, results[-1], ""), name))
    _, filtered_df, deduplicated_df, masked_df, mixed_df, pieces_df = results
    assert all(df.dtypes == docs.dtypes for df in results[:-1])
    assert_input_columns_preserved(mixed_df)
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (0,),
        *((doc_id,) for doc_id in range(43)),
    ]
    assert (
        collect_sorted_tuples(deduplicated_df, "doc_id")
        == collect_sorted_tuples(masked_df, "doc_id")
        == [(doc_id,) for doc_id in range(41)]
    )
    assert collect_sorted_tuples(masked_df.subtract(deduplicated_df), "doc_id") == [
        (40,)
    ]
    assert masked_df.filter(
        f"contains(text, '{password}') OR n_chars != length(text)"
    ).isEmpty()
    assert collect_sorted_tuples(mixed_df.groupBy("source").count()) == [
        (None, 19),
        ("a", 42),
    ]
    assert collect_sorted_tuples(
        pieces_df.filter("start = 0"), "doc_id"
    ) == collect_sorted_tuples(mixed_df, "doc_id")


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Return edge-case texts (IDs from 0), a very long text (ID 20), a duplicated row (ID 21) and a null-ID row."""
    rng = Random(1)
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_prose(rng, 60_000)),
        *[(21, generate_prose(rng))] * 2,
        (None, generate_prose(rng)),
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts]
    return materialise(
        with_conflicting_columns(
            create_small_dataframe(spark, rows, SCHEMAS["documents"])
        ),
        "odd",
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.filter_quality, [None, 20, 21, 21]),
        (corpus_pipeline.drop_copies, [None, 0, 1, 2, 3, 5, 7, 8, 9, 10, 20, 21]),
        (
            corpus_pipeline.mask_credentials,
            [None, *range(len(EDGE_CASE_TEXTS)), 20, 21, 21],
        ),
    ],
)
def test_stage_leaves_retained_edge_case_rows_unchanged(
    spark, odd_documents, stage, kept
):
    rows_by_id = {row[0]: row for row in collect_sorted_tuples(odd_documents)}
    assert collect_sorted_tuples(stage(spark, odd_documents, "")) == [
        rows_by_id[doc_id] for doc_id in kept
    ]


def test_mixing_stage_samples_each_nonblank_edge_case_row_once_or_twice(
    spark, odd_documents
):
    nonblank_counts = Counter(
        row for row in collect_sorted_tuples(odd_documents) if split_words(row[1])
    )
    assert (
        nonblank_counts
        <= Counter(
            collect_sorted_tuples(
                corpus_pipeline.mix_by_weight(spark, odd_documents, "")
            )
        )
        <= nonblank_counts + nonblank_counts
    )


def test_packing_stage_includes_every_edge_case_row(spark, odd_documents):
    first_pieces = collect_sorted_tuples(
        corpus_pipeline.pack_sequences(spark, odd_documents, "").filter("start = 0"),
        "doc_id",
        "doc_tokens",
    )
    empty_flags = collect_sorted_tuples(
        odd_documents.selectExpr("doc_id", "coalesce(text, '') = ''")
    )
    assert [(doc_id, n_tokens == 1) for doc_id, n_tokens in first_pieces] == empty_flags


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.filter_quality, corpus_pipeline.pack_sequences]
)
def test_stage_limits_arrow_batch_size_for_long_texts(spark, stage):
    docs = spark.range(2_000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat(concat(id, ' '), 2500) AS text"
    )
    with setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "64m"):
        stage(spark, docs, "")
        batch_sizes_df = docs.mapInArrow(
            lambda batches: (
                pa.record_batch({"n": [batch.nbytes]}) for batch in batches
            ),
            "n bigint",
        )
        assert max(size for (size,) in batch_sizes_df.collect()) < 5 * 1024**2


@pytest.mark.parametrize(
    "task",
    [
        repeats._find_shard_duplicates,
        packing._pack_partition,
        toxicity._score_texts,
        licences._LicenceScanner,
    ],
)
def test_python_tasks_unpickle_without_millrace_installed(task):
    executor_script = "import pickle, sys; sys.modules['millrace'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", executor_script],
        input=cloudpickle.dumps(task),
        check=True,
    )
