"""Tests for per-source targets, the splitting tree and source mixing."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from millrace.llm.mixing import SplittingTree, compute_capped_targets, mix_sources
from millrace.llm.queries import source_mix, standard_recipe
from millrace.operators.frames import create_small_dataframe
from millrace.session import setting
from tests.llm.support import assert_input_columns_preserved, with_conflicting_columns
from tests.support import collect_sorted_tuples

SCHEMA = "doc_id bigint, source string, text string"


@pytest.fixture
def docs(spark):
    rng = Random(0)
    sources = ("hot", "hot", "hot", "Z", "é", "\U0001f600", "", None)
    rows = [
        (doc_id, rng.choice(sources), "w " * rng.randrange(40))
        for doc_id in range(2_000)
    ]
    return create_small_dataframe(spark, rows, SCHEMA)


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 30, "c": 500, "d": 500, "e": 9}
    weights = {"a": 5, "b": 2, "c": 1, "d": 2}
    assert compute_capped_targets(sizes, weights, 260, most_epochs=2) == {
        "a": 20,
        "b": 60,
        "c": 60,
        "d": 120,
        "e": 0,
    }
    assert compute_capped_targets({"a": 10, "b": 0}, weights, 100, most_epochs=2) == {
        "a": 20,
        "b": 0,
    }


@pytest.mark.parametrize("shards", [1, 7, 300])
def test_splitting_tree_assigns_each_block_once_and_balances_shards(shards):
    quotas = {-3: 1, 8: 64, 5: 137}
    tree = SplittingTree(
        np.array(list(quotas)), np.array(list(quotas.values())), shards, seed=0
    )
    shard_blocks = [
        list(zip(*tree.blocks_of(shard), strict=True)) for shard in range(shards)
    ]
    assert sorted(sum(shard_blocks, [])) == sorted(
        (stream, block) for stream in quotas for block in range(quotas[stream])
    )
    assert np.ptp(list(map(len, shard_blocks))) <= 1


def test_shard_allocation_matches_sampling_without_replacement():
    trees = [
        SplittingTree(np.array([1, 2]), np.array([300, 700]), 5, seed)
        for seed in range(2_000)
    ]
    counts = [tree.share_of(3)[1][0] for tree in trees]
    assert np.mean(counts) == pytest.approx(60, abs=0.5)
    assert np.var(counts) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)
    assert np.mean([tree.blocks_of(0)[1][0] for tree in trees[:300]]) == pytest.approx(
        150, abs=15
    )


def test_each_source_meets_its_target_word_count(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result_pdf = source_mix(spark, str(tmp_path)).toPandas().fillna({"source": "null"})
    assert (
        sorted(result_pdf.doc_id) == list(range(2_000))
        and (result_pdf.taken <= 2 * result_pdf["size"]).all()
    )
    sources = result_pdf.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    assert (
        sources["size"].equals(sources.source_size)
        and ((sources.taken - sources.target).abs() <= 0.5).all()
    )
    assert sources.target.sum() == pytest.approx(1.5 * result_pdf["size"].sum())
    sorted_sources = sources.loc[["", "Z", "hot", "é", "\U0001f600", "null"]]
    uncapped_targets = sorted_sources.target["hot"] * np.array([5, 2, 1, 5, 2, 1])
    assert sorted_sources.target.tolist() == pytest.approx(
        np.minimum(uncapped_targets, 2 * sorted_sources["size"]).tolist()
    )


def test_shards_are_balanced_mixes_of_whole_documents_regardless_of_partitioning(
    spark, docs
):
    def run_mix(df):
        return mix_sources(df, standard_recipe, block_size=20, shard_size=10_000)

    mixture = run_mix(docs)
    rows = (
        mixture.rows.withColumn("partition", spark_partition_id())
        .toPandas()
        .fillna({"source": "null"})
    )
    targets = (
        mixture.sources.toPandas().fillna({"source": "null"}).set_index("source").target
    )
    assert rows.taken.equals(rows.text.str.count("w")) and rows.partition.equals(
        rows.shard
    )
    assert ((rows.groupby("source").taken.sum() - targets).abs() <= 20).all()
    shards = rows.groupby("shard")
    assert (
        shards.taken.sum().between(9_000, 10_500).all()
        and (shards.source.nunique() == 6).all()
    )
    assert shards.shuffle_key.is_monotonic_increasing.all()
    with setting(spark, "spark.sql.shuffle.partitions", 17):
        assert run_mix(docs.repartition(5)).rows.collect() == mixture.rows.collect()


def test_handles_empty_and_long_texts_duplicate_and_null_ids_and_conflicting_columns(
    spark,
):
    rows = [(1, "a", "x y")] * 2 + [
        (None, "a", "z"),
        (2, "a", None),
        (3, "b", " "),
        (4, None, "w " * 300_000),
    ]
    docs = with_conflicting_columns(create_small_dataframe(spark, rows, SCHEMA))
    mixed_df = mix_sources(
        docs, lambda sizes: {source: 2 * size for source, size in sizes.items()}
    ).rows
    assert collect_sorted_tuples(mixed_df, "doc_id", "epoch") == [
        (None, 0),
        (None, 1),
        (1, 0),
        (1, 0),
        (1, 1),
        (1, 1),
        (4, 0),
        (4, 1),
    ]
    assert_input_columns_preserved(mixed_df, "epoch", "taken", "shard")


def test_shards_share_partitions_with_unchanged_contents_above_task_limit(
    spark, monkeypatch
):
    docs = spark.range(500).selectExpr(
        "id AS doc_id", "string(id % 3) AS source", "1 + id % 7 AS size"
    )

    def collect_mixed_rows():
        mixed_df = mix_sources(
            docs, dict, size="size", block_size=10, shard_size=300
        ).rows
        return mixed_df.selectExpr(
            "spark_partition_id()", "shard", "shuffle_key", "doc_id"
        ).collect()

    baseline = collect_mixed_rows()
    monkeypatch.setattr("millrace.llm.mixing.MOST_TASKS", 2)
    assert len({row.shard for row in baseline}) == 7
    assert list(map(tuple, collect_mixed_rows())) == sorted(
        (row.shard % 2, *row[1:]) for row in baseline
    )
