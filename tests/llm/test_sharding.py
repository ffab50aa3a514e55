"""Tests for rendezvous hashing: shard sizes, slot assignment and data movement when resharding."""

from __future__ import annotations

import re
from zlib import crc32

import pytest

from millrace.llm.queries import rendezvous_shards
from millrace.llm.sharding import (
    assign_slots,
    equal_weights,
    moves,
    shard_for_key,
    write_shards,
)
from millrace.session import setting
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_corpus_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


@pytest.fixture
def records(spark):
    return spark.range(40_000).toDF("doc_id")


def test_shard_sizes_are_proportional_to_weights_and_slots_are_contiguous(
    spark, records
):
    weights = {0: 1, 1: 3, 7: 4}
    assigned_df = assign_slots(records, weights)
    for shard, slots in assigned_df.toPandas().groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
        assert len(slots) == pytest.approx(5_000 * weights[shard], rel=0.04)
    with setting(spark, "spark.sql.shuffle.partitions", 40):
        assert collect_sorted_tuples(
            assign_slots(records.repartition(5), weights)
        ) == collect_sorted_tuples(assigned_df)


@pytest.mark.parametrize(
    ("new", "side", "shard", "share"),
    [
        (equal_weights(9), "to_shard", 8, 1 / 9),
        (equal_weights(7), "from_shard", 7, 1 / 8),
        (equal_weights(8) | {2: 2}, "to_shard", 2, 2 / 9 - 1 / 8),
    ],
)
def test_resharding_causes_minimal_data_movement(records, new, side, shard, share):
    move_counts_df = moves(records, equal_weights(8), new).groupBy(side).count()
    assert collect_sorted_tuples(move_counts_df) == [
        (shard, pytest.approx(40_000 * share, rel=0.05))
    ]


def test_writes_each_record_to_its_assigned_shard(spark, records, tmp_path):
    write_shards(records, str(tmp_path / "shards"), equal_weights(3))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert (
        written_df.where(
            written_df.shard == shard_for_key("doc_id", equal_weights(3))
        ).count()
        == 40_000
    )


def test_computes_size_and_checksum_of_edge_case_texts_without_python_udfs(
    spark, tmp_path, plan_of
):
    texts = [*EDGE_CASE_TEXTS, "long " * 10**6]
    make_corpus_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = rendezvous_shards(spark, str(tmp_path))
    encoded = [(text or "").encode() for text in texts]
    assert collect_sorted_tuples(result_df, "doc_id", "size", "text_crc32") == [
        (doc_id, len(b) + 1, crc32(b)) for doc_id, b in enumerate(encoded)
    ]
    assert result_df.where("grown_shard NOT IN (shard, 8) OR law != 'key'").isEmpty()
    assert not re.search("Python|Arrow|Pandas|SinglePartition", plan_of(result_df))


def test_handles_duplicate_and_null_keys_and_conflicting_columns(spark):
    assigned_df = assign_slots(
        with_conflicting_columns(
            make_corpus_df(spark, "aabbc", [1, 1, None, None, None])
        ),
        equal_weights(1),
    )
    assert collect_sorted_tuples(assigned_df, "slot") == [(slot,) for slot in range(5)]
    assert_input_columns_preserved(assigned_df, "shard", "slot")


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: float("nan")}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weight"):
        shard_for_key("doc_id", weights)
