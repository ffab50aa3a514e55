"""Tests for the helpers that operators use to mitigate skew and keep groups intact across batches."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql.functions import count

from millrace.llm.arrays import rebatch_by_key
from millrace.llm.frames import join_skewed_to_aggregate
from millrace.llm.texts import TextBatch, slices
from millrace.session import setting


def test_aqe_splits_skewed_key_when_joining_to_own_aggregate(spark, plan_of):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "md5(string(id)) AS load"
    )
    with (
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k"),
    ):
        joined = join_skewed_to_aggregate(
            df, df.groupBy("key").agg(count("*").alias("rows")), "key"
        )
        assert len(joined.collect()) == 60_000
    assert "skew=true" in plan_of(joined)


@pytest.mark.parametrize("batch_rows", [1, 2, 3, 20])
def test_rebatch_by_key_never_splits_a_group_across_batches(batch_rows):
    keys = [1, 2, 2, 2, 2, 2, 3, 3, 4, 5, 5]
    batches = pa.table({"key": keys}).to_batches(batch_rows)
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert (
        sum(rebatched, []) == keys and sum(len(set(batch)) for batch in rebatched) == 5
    )


def test_words_respect_text_boundaries_and_hash_consistently_across_slices():
    column = pa.array([b"ab", b"", b"cd " + b"x" * 20, b"x" * 20 + b"\0 ab", b"x" * 20])
    all_words = TextBatch.of(column).words()
    assert all_words.to_arrow().to_pylist() == [
        b"ab",
        b"cd",
        b"x" * 20,
        b"x" * 20 + b"\0",
        b"ab",
        b"x" * 20,
    ]
    hashes = [
        word_hash
        for _, texts in slices(column, 10)
        for word_hash in texts.words().hashes().tolist()
    ]
    assert hashes == all_words.hashes().tolist() and len(set(hashes)) == 4
